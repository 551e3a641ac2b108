"""Conversations from mail-like messages: replies are linked to what they quote, and the quotes are taken out.

Lines that start with one or more ``>`` are quotes, nested as deep as they have
marks.  Every quoted line is normalised, hashed and linked to the latest earlier
message that wrote it itself.  A message replies to the one it quotes most at its
shallowest linked level.  Short lines recur, so a message whose whole text is quoted
together with what it quotes itself comes before any that only shares lines.  Following replies up to their first message gives the
conversation, and a message's distance from it the reply order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from salesmart.llm.ranges import led_ranges
from salesmart.session import materialize

QUOTE = StructType([StructField("level", IntegerType()), StructField("line", StringType())])
PARSED = StructType([StructField("own", StringType()), StructField("quotes", ArrayType(QUOTE)),
                     StructField("told", StringType()), StructField("cited", StringType())])


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted lines with their nesting level.

    A line ending in "wrote:" right above a quote introduces it and is no part of
    the own text.
    """
    own: list[str] = []
    quotes: list[tuple[int, str]] = []
    quoting = False
    for line in (text or "").split("\n"):
        level, rest = 0, line.lstrip()
        while rest.startswith(">"):
            level, rest = level + 1, rest[1:].lstrip()
        if level:
            if not quoting and own and own[-1].rstrip().endswith("wrote:"):
                own.pop()
            quotes.append((level, rest))
        else:
            own.append(line)
        quoting = level > 0
    return "\n".join(own).strip(), quotes


def quoted_text(quotes: list[tuple[int, str]], level: int) -> str:
    """The lines quoted at a level, without those that introduce deeper quotes."""
    after = [n for n, _ in quotes[1:]] + [0]
    return "\n".join(line for (n, line), deeper in zip(quotes, after, strict=False)
                     if n == level and not (deeper > n and line.rstrip().endswith("wrote:")))


def in_context(own: str, quoted: str) -> str | None:
    """A text together with what it answers; None if it is blank."""
    return f"{own}\0{quoted}" if own.strip() else None


@F.arrow_udf(PARSED)
def parse_message(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        own, quotes = split_quotes(text.as_py())
        first = quoted_text(quotes, 1)
        rows.append({"own": own, "quotes": [{"level": n, "line": line} for n, line in quotes],
                     "told": in_context(own, first), "cited": in_context(first, quoted_text(quotes, 2))})
    return pa.array(rows, pa.struct([("own", pa.string()), ("quotes", pa.list_(pa.struct([("level", pa.int32()), ("line", pa.string())]))),
                                     ("told", pa.string()), ("cited", pa.string())]))


def _passage(line: str) -> list[Column]:
    """Hashes of a line without regard to case and white space."""
    plain = F.regexp_replace(F.lower(line), r"\s+", "")
    return [F.xxhash64(plain).alias("h"), F.crc32(plain).alias("check"), (plain != "").alias("filled")]


def _latest_origins(wrote: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` passages with ``origin``, the latest message before the quoting one that wrote the passage, if any did."""
    passage = ["place", "h", "check"]
    both = quoted.withColumn("wrote", F.lit(False)).unionByName(wrote.distinct().withColumn("wrote", F.lit(True)), allowMissingColumns=True)
    order = [*passage, "when", "wrote"]  # what a message writes comes after what it quotes
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("wrote"), F.struct(*passage, "when")), ignorenulls=True).over(before)
    found = led_ranges(both, order, 1, F.col("wrote")).withColumn("last", last)
    same = [F.col(f"last.{c}") == F.col(c) for c in passage]
    return found.where(~F.col("wrote") & same[0] & same[1] & same[2]).select("id", "level", F.col("last.when").alias("origin"))


def _roots(parents: DataFrame) -> DataFrame:
    """(id, root, depth) from (id, parent), by doubling the distance every row looks up until all see their root."""
    up = materialize(parents.select("id", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth")), "up")
    while True:
        above = up.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        if up.join(above.where("more > 0"), "root", "left_semi").isEmpty():
            return up
        up = materialize(up.join(above, "root").select("id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth")), "up")


def link_quotations(messages: DataFrame, key: str = "message_id", sent: str = "sent", text: str = "text",
                    within: Sequence[str] = ()) -> DataFrame:
    """(key, conversation_id, depth, reply_to, sent, text, quoted_lines, linked_lines) in reply order.

    ``key`` is unique; rows without one are left out, and of rows that repeat one
    the first stays.  Quotes are looked up only among messages that agree in the
    ``within`` columns, such as a subject, and were sent earlier (by ``sent``, then
    key; NULL first).  ``text`` is the message without quotes; a NULL text is
    empty.  Quotes of unknown messages are dropped like any other, and a message
    that links to nothing starts a conversation.
    """
    place = F.xxhash64(*(F.col(c) for c in within)) if within else F.lit(0).cast("long")
    rows = messages.select(F.col(key).alias("id"), F.struct(F.col(sent).alias("sent"), F.col(key).alias("id")).alias("when"),
                           place.alias("place"), F.col(text).alias("body")).where("id IS NOT NULL")
    rows = rows.groupBy("id").agg(F.min(F.struct("when", "place", "body")).alias("m")).select("id", "m.*")
    rows = rows.select("id", "when", "place", parse_message("body").alias("p")).select("id", "when", "place", "p.*")
    rows = materialize(rows.withColumns({c: F.struct(*_passage(c)) for c in ("told", "cited")}), "parsed")

    wrote = (rows.select("place", "when", F.explode(F.split("own", "\n")).alias("line")).select("place", "when", *_passage("line"))
             .unionByName(rows.select("place", "when", "told.*")).where("filled"))
    quoted = (rows.select("id", "place", "when", F.explode("quotes").alias("q")).select("id", "place", "when", "q.level", *_passage("q.line"))
              .unionByName(rows.select("id", "place", "when", F.lit(0).alias("level"), "cited.*")).where("filled"))
    votes = _latest_origins(wrote, quoted).groupBy("id", "level", "origin").agg(F.count(F.lit(1)).alias("n"))
    lines = F.sum(F.when(F.col("level") > 0, F.col("n")))  # level 0 is the whole text
    chosen = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "n", "origin"))["origin"]["id"].alias("parent"), lines.alias("linked_lines"))
    chosen = materialize(rows.select("id").join(chosen, "id", "left"), "replies")
    return (rows.join(chosen, "id").join(_roots(chosen), "id")
            .select(F.col("id").alias(key), F.col("root").alias("conversation_id"), "depth", F.col("parent").alias("reply_to"),
                    F.col("when.sent").alias(sent), F.col("own").alias(text), F.size("quotes").alias("quoted_lines"),
                    F.coalesce("linked_lines", F.lit(0)).alias("linked_lines"))
            .orderBy("conversation_id", "depth", sent, key))
