"""Byte-level BPE encoding and decoding with DuckDB queries inside each Spark partition.

A text is cut into pieces by the tokenizer's split pattern, and every distinct
piece of a partition is encoded once.  A recursive DuckDB query does that: the
tokens of all pieces, one row per position, join the table of merges; each piece
contracts its leftmost pair of lowest rank; the query repeats until no piece has
a pair left to merge.  Decoding joins token ids with the vocabulary and puts the
pieces of each text together with an ordered aggregation.

The vocabulary (a few hundred kilobytes) travels with the functions, so only the
machine that starts the job needs the file.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import return_memory
from salesmart.session import spark_job

#: How the tokenizer cuts a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TEXT_BYTES = 2 << 20
TOKENS = 1 << 18
BLOCK_BYTES = 200_000
MOST_STRETCHES = 300_000
LONG_PART = 256
#: A space before more white space (as either of the two pattern engines sees it) or at the end.
ODD_SPACE = r" (?:[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|\z)"

# Pieces as token lists.  Each round spells out their positions, finds each piece's best pair and contracts it; only
# the newest list of a piece is kept.
CONTRACT = """
WITH RECURSIVE step(piece, toks) USING KEY (piece) AS (
  SELECT piece, list(tok ORDER BY pos) FROM start GROUP BY piece
  UNION ALL
  SELECT piece, toks[:hit - 1] || [merged] || toks[hit + 2:] FROM (
    SELECT piece, toks, (best >> 20)::INT AS merged, (best & 1048575)::INT AS hit FROM step JOIN (
      SELECT piece, min((merged::BIGINT << 20) | pos) AS best FROM (
        SELECT piece, unnest(range(1, len(toks))) AS pos, unnest(toks[:-2]) AS l, unnest(toks[2:]) AS r FROM step)
      JOIN merges ON pair = (l::BIGINT << 17) | r GROUP BY piece) USING (piece)))
SELECT piece, toks FROM step ORDER BY piece"""

# One round over a very long piece.  All pairs of the lowest rank contract at once, every other one where they
# overlap, unless the merged token could itself take part in a merge of lower rank; then only the leftmost does.
CONTRACT_LONG = """
CREATE OR REPLACE TABLE long AS
WITH pairs AS (
  SELECT pos, tok, merged, alone FROM (SELECT *, lead(tok) OVER (ORDER BY pos) AS r FROM long)
  LEFT JOIN merges ON pair = (tok::BIGINT << 17) | r),
best AS (SELECT *, coalesce(merged = min(merged) OVER (), false) AS low, row_number() OVER (ORDER BY pos) AS i FROM pairs),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY low ORDER BY pos) AS run FROM best),
hits AS (SELECT *, low AND CASE WHEN alone THEN row_number() OVER (PARTITION BY low ORDER BY pos) = 1
                                ELSE row_number() OVER (PARTITION BY low, run ORDER BY pos) % 2 = 1 END AS hit FROM runs)
SELECT pos, CASE WHEN hit THEN merged ELSE tok END AS tok
FROM hits QUALIFY NOT lag(hit, 1, false) OVER (ORDER BY pos)"""

DECODE = """
SELECT doc, array_to_string(list(chars ORDER BY pos), '') AS chars
FROM tokens JOIN vocabulary USING (tok) GROUP BY doc ORDER BY doc"""


def read_vocabulary(path: str) -> list[bytes]:
    """Token bytes by rank, from a file of base64 tokens and their ranks, or from the folder that holds it."""
    if os.path.isdir(path):
        path = os.path.join(path, VOCABULARY_FILE)
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    return [token for _, token in sorted(ranked)]


def merge_table(vocabulary: list[bytes]) -> pa.Table:
    """Every way to merge two tokens into one: (pair, merged, alone).

    ``alone`` marks merged tokens that also occur in a merge of lower rank.
    """
    rank = {token: i for i, token in enumerate(vocabulary)}
    found = [(rank[t[:i]], rank[t[i:]], m) for t, m in rank.items() for i in range(1, len(t))
             if t[:i] in rank and t[i:] in rank]
    left, right, merged = np.array(found, dtype=np.int64).reshape(-1, 3).T
    alone = np.zeros(len(vocabulary), dtype=bool)
    alone[left[merged < left]] = True
    alone[right[merged < right]] = True
    return pa.table({"pair": (left << 17) | right, "merged": merged.astype(np.int32), "alone": alone[merged]})


def _connect(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "200MB"})
    for name, rows in tables.items():
        db.register("given", rows)
        db.execute(f"CREATE TABLE {name} AS FROM given")
        db.unregister("given")
    return db


class RaggedInts:
    """Int lists by number, held end to end in one array."""

    def __init__(self) -> None:
        self.flat = np.empty(0, dtype=np.int32)
        self.starts, self.sizes = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def put(self, which: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> None:
        """Store lists, given end to end with their sizes, under the numbers ``which``."""
        room = max(0, int(which.max(initial=-1)) + 1 - len(self.sizes))
        self.starts, self.sizes = (np.concatenate((x, np.zeros(room, dtype=np.int64))) for x in (self.starts, self.sizes))
        self.starts[which] = len(self.flat) + np.cumsum(sizes) - sizes
        self.sizes[which] = sizes
        self.flat = np.concatenate((self.flat, flat))

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists numbered ``which``, end to end, and their sizes."""
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


class _Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key) -> int:
        self[key] = n = len(self)
        return n

    def of(self, keys: Iterable) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), dtype=np.int64)


class PieceEncoder:
    """Encodes texts, remembering the tokens of every piece and of every stretch between spaces seen so far."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.rank = {token: i for i, token in enumerate(vocabulary)}
        self.of_byte = np.array([self.rank[bytes([i])] for i in range(256)], dtype=np.int32)
        self.neighbours = np.zeros((256, 256), dtype=bool)
        together = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)
        inside = np.ones(len(together), dtype=bool)
        inside[np.cumsum(np.fromiter(map(len, vocabulary), dtype=np.int64)) - 1] = False  # a token's last byte
        self.neighbours[together[:-1][inside[:-1]], together[1:][inside[:-1]]] = True
        self.db = _connect(merges=merge_table(vocabulary))
        self.pattern = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.piece_tokens = _Numbers(), RaggedInts()
        self.stretches, self.stretch_tokens = _Numbers(), RaggedInts()

    def _contract(self, numbers: np.ndarray, pieces: list[bytes]) -> None:
        """Find and store the tokens of pieces.

        No merge crosses two neighbouring bytes that stand side by side in no token, so a piece is cut
        there and its parts are contracted by themselves: long words without spaces fall apart.
        """
        sizes = np.fromiter(map(len, pieces), dtype=np.int64)
        bytes_ = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        firsts = np.cumsum(sizes) - sizes
        cut = np.append(True, ~self.neighbours[bytes_[:-1], bytes_[1:]])
        cut[firsts] = True
        part, starts = np.cumsum(cut, dtype=np.int32) - np.int32(1), np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(bytes_)))
        tokens = self.of_byte[bytes_]
        long = np.flatnonzero(lengths > LONG_PART)
        short = ~np.isin(part, long) if len(long) else slice(None)
        self.db.register("start", pa.table({"piece": part[short], "pos": np.arange(len(part), dtype=np.int32)[short], "tok": tokens[short]}))
        toks = self.db.sql(CONTRACT).to_arrow_table()["toks"].combine_chunks()
        toks = toks.chunk(0) if isinstance(toks, pa.ChunkedArray) else toks
        flat, counts = toks.flatten().to_numpy(), np.diff(toks.offsets.to_numpy())
        if len(long):
            found = np.split(flat, np.cumsum(counts)[:-1]) if len(counts) else []
            for i in long.tolist():  # in ascending order, so that each goes to its place
                found.insert(i, self._contract_long(tokens[starts[i]:starts[i] + lengths[i]]))
            flat, counts = np.concatenate(found), np.fromiter(map(len, found), dtype=np.int64)
        self.piece_tokens.put(numbers, flat, np.add.reduceat(counts, part[firsts]))

    def _contract_long(self, tokens: np.ndarray) -> np.ndarray:
        """The tokens of one very long part, given its bytes' tokens."""
        self.db.register("start", pa.table({"pos": np.arange(len(tokens), dtype=np.int32), "tok": tokens}))
        self.db.execute("CREATE OR REPLACE TABLE long AS FROM start")
        left, before = len(tokens), len(tokens) + 1
        while left < before:
            self.db.execute(CONTRACT_LONG)
            before, left = left, self.db.execute("SELECT count(*) FROM long").fetchall()[0][0]
        return self.db.execute("SELECT tok FROM long ORDER BY pos").fetchnumpy()["tok"]

    def _learn(self, first: int, stretches: list[str]) -> None:
        """Find and store the tokens of new stretches, numbered from ``first`` on."""
        known = len(self.pieces)
        cut = list(map(self.pattern.findall, stretches))
        numbers = self.pieces.of(chain.from_iterable(cut))
        new = [(n, p.encode()) for n, p in enumerate(islice(self.pieces, known, None), known)]
        whole = [(n, self.rank[p]) for n, p in new if p in self.rank]
        if whole:
            at, tokens = np.array(whole).T
            self.piece_tokens.put(at, tokens.astype(np.int32), np.ones(len(at), dtype=np.int64))
        rest = [x for x in new if x[1] not in self.rank]
        if rest:
            at, pieces = np.array([n for n, _ in rest]), [p for _, p in rest]
            for rows in _runs(np.fromiter(map(len, pieces), dtype=np.int64), BLOCK_BYTES):
                self._contract(at[rows], pieces[rows])
        flat, sizes = self.piece_tokens.take(numbers)
        of = np.repeat(np.arange(len(cut)), np.fromiter(map(len, cut), dtype=np.int64))
        self.stretch_tokens.put(np.arange(first, first + len(cut)), flat,
                                np.bincount(of, weights=sizes, minlength=len(cut)).astype(np.int64))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text, as one list per text; a NULL text has none.

        A space followed by a character that is not white space always starts a
        piece, so texts are cut there first and equal stretches are looked up once.
        """
        if len(self.stretches) > MOST_STRETCHES:  # bounds the memory, whatever the size of a partition
            self._forget()
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        if pc.any(odd).as_py():  # few texts have a space before other white space or at their end
            parts = pa.array([re.split(r" (?=\S)", t) if o else t.split(" ")
                              for t, o in zip(texts.to_pylist(), odd.to_pylist(), strict=True)], pa.list_(pa.string()))
        else:
            parts = pc.split_pattern(texts, " ")
        ends = parts.offsets.to_numpy().astype(np.int64) - parts.offsets[0].as_py()
        stretches = parts.flatten()
        coded = stretches.dictionary_encode()
        known = len(self.stretches)
        numbers = self.stretches.of(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        # A text's first stretch has no space before it, so it is another key than the same word elsewhere.
        numbers[ends[:-1]] = self.stretches.of((s,) for s in stretches.take(pa.array(ends[:-1])).to_pylist())
        new = islice(self.stretches, known, None)
        self._learn(known, [s[0] if isinstance(s, tuple) else " " + s for s in new])
        flat, sizes = self.stretch_tokens.take(numbers)
        ends = np.concatenate(([0], np.cumsum(sizes)))[ends]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def _runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows of about ``most`` in total size, one row at least."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield slice(start, stop)
        start = stop


def _encode(encoder: PieceEncoder, texts: pa.Array) -> pa.Array:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    parts = []
    for rows in _runs(sizes, TEXT_BYTES):
        parts.append(encoder.encode(texts[rows]))
        return_memory()
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


class TokenDecoder:
    """Turns lists of token ids back into bytes.

    Bytes are held as the characters of the same number, so that parts of a
    character are valid text for the database.
    """

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.db = _connect(vocabulary=pa.table({"tok": np.arange(len(vocabulary), dtype=np.int32),
                                                "chars": [t.decode("latin-1") for t in vocabulary]}))

    def decode(self, lists: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        out = [b""] * len(lists)
        for rows in _runs(sizes, TOKENS):
            n = sizes[rows]
            self.db.register("tokens", pa.table({
                "doc": np.repeat(np.arange(rows.start, rows.stop), n), "pos": np.arange(n.sum(), dtype=np.int32),
                "tok": lists[rows].flatten()}))
            found = self.db.sql(DECODE).to_arrow_table()
            for doc, chars in zip(found["doc"].to_pylist(), found["chars"].to_pylist(), strict=True):
                out[doc] = chars.encode("latin-1")
        return pa.array(out, pa.binary())


def bpe_encode(text: Column | str, vocabulary: list[bytes]) -> Column:
    """Column with a text's token ids; a NULL or empty text has an empty list."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(vocabulary)
        yield from (_encode(encoder, texts) for texts in batches)

    return encode(text)


def bpe_decode(ids: Column | str, vocabulary: list[bytes]) -> Column:
    """Column with the bytes that a list of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(TokenDecoder(vocabulary).decode, batches)

    return decode(ids)


def bpe_round_trip(text: Column | str, vocabulary: list[bytes]) -> Column:
    """Struct column (ids, decoded): a text's token ids and what those decode to, in one Python worker per task."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = PieceEncoder(vocabulary), TokenDecoder(vocabulary)
        for texts in batches:
            ids = _encode(encoder, texts)
            yield pa.StructArray.from_arrays([ids, decoder.decode(ids)], ["ids", "decoded"])

    return both(text)


def tokenized(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and ``decoded``, the bytes they stand for.

    The vocabulary is read from ``vocabulary_path``, a file or its folder, or else
    from the folder that the environment variable TOKENIZER_DIR names.  Columns of
    ``docs`` with these two names are replaced.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.environ["TOKENIZER_DIR"])
    rows = docs.select(F.struct("*").alias("row"), bpe_round_trip(text, vocabulary).alias("tokens"))
    return rows.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("ids", "decoded")), "tokens.ids", "tokens.decoded")


@spark_job
def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return tokenized(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
