"""Byte-level BPE against a reference tokenizer, and quotation linking on made-up messages."""

from __future__ import annotations

import os
import random
import string

import pyarrow as pa
import tiktoken

from salesmart.llm import byte_bpe, quotations
from tests.llm.rows import odd_documents


def test_ids_equal_the_reference_and_decode_to_the_text(spark):
    vocabulary = byte_bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(vocabulary)})
    rnd = random.Random(3)
    noise = ["".join(rnd.choice(" \n\t'sretlm.,1²Ωßa\u3000\x1c\x85") for _ in range(40)) for _ in range(300)]
    texts = [" lead", "trail ", "a  b", "it's  'll \n x", "ab" * 400, "the" * 100 + "zq", "<|endoftext|>", *noise]
    for r in byte_bpe.tokenized(odd_documents(spark, texts)).collect():
        assert r["ids"] == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    apart = odd_documents(spark, texts[:6]).withColumn("ids", byte_bpe.bpe_encode("text", vocabulary))
    for r in apart.withColumn("bytes", byte_bpe.bpe_decode("ids", vocabulary)).collect():
        assert bytes(r["bytes"]) == (r["text"] or "").encode()


def test_no_rows_to_tokenize(spark):
    assert byte_bpe.tokenized(odd_documents(spark).where("false")).count() == 0


def test_replies_follow_their_quotes(spark):
    # Made-up messages: 2 and 3 answer 1, 4 answers 2 and quotes 1 below it.
    messages = [
        (1, 10, "Shall we meet?\nAt noon.", "s"), (2, 20, "Yes!\n\nAnn wrote:\n> shall  we MEET?\n> At noon.", "s"),
        (3, 30, "> At noon.\nToo early.", "s"), (4, 40, "Good.\nBob wrote:\n> Yes!\n> > Shall we meet?", "s"),
        (5, 50, "> Never sent by anyone\nHm.", "s"), (6, 60, None, "s"), (7, None, "At noon.", "other"), (None, 1, "At noon.", "s"),
        (4, 40, "Good.\nBob wrote:\n> Yes!\n> > Shall we meet?", "s")]
    frame = spark.createDataFrame(messages, "message_id long, sent int, text string, subject string")
    got = {r["message_id"]: (r["conversation_id"], r["depth"], r["reply_to"], r["text"]) for r in
           quotations.link_quotations(frame, within=["subject"]).collect()}
    assert got == {
        1: (1, 0, None, "Shall we meet?\nAt noon."), 2: (1, 1, 1, "Yes!"), 3: (1, 1, 1, "Too early."), 4: (1, 2, 2, "Good."),
        5: (5, 0, None, "Hm."), 6: (6, 0, None, ""), 7: (7, 0, None, "At noon.")}
    assert quotations.link_quotations(frame.where("false")).count() == 0


def test_recurring_short_replies_link_to_the_message_quoted(spark):
    # Made-up messages: 2 and 4 both say "Yes."; 5 answers 4, and 6 answers 2 later on.
    messages = [(1, "Tea?"), (2, "Yes.\n> Tea?"), (3, "Cake?"), (4, "Yes.\n> Cake?"), (5, "Fine.\n> Yes."), (6, "Green?\n> Yes.\n> > Tea?")]
    frame = spark.createDataFrame([(i, i, t) for i, t in messages], "message_id long, sent int, text string")
    got = {r["message_id"]: (r["reply_to"], r["depth"]) for r in quotations.link_quotations(frame).collect()}
    assert got == {1: (None, 0), 2: (1, 1), 3: (None, 0), 4: (3, 1), 5: (4, 2), 6: (2, 2)}


def test_a_long_word_of_random_letters():
    tokenizers = os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.read_vocabulary(tokenizers)
    reference = tiktoken.Encoding("bytes", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    rnd = random.Random(9)
    texts = ["".join(rnd.choice(string.ascii_letters) for _ in range(100_000)), "ha" * 400 + "Qz" + "no" * 300, None, "é漢" * 400]
    ids = byte_bpe._encode(byte_bpe.PieceEncoder(vocabulary), pa.array(texts)).to_pylist()
    assert ids == [reference.encode(t or "") for t in texts]
