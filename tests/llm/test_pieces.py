"""Encoding against the vocabulary's own encoder, and exact round trips."""

import hashlib
import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ticketflow.llm.pieces import decode, default_model, encode, encode_documents


def texts():
    pick = random.Random(9)
    word = lambda: "".join(pick.choice(["th", "er", "ing", "a", "e", "s", "tion", "ß", "ción", "é", "q", "Z", "7", ".", "-", "日本", "х"]) for _ in range(pick.randint(1, 9)))
    made = ["", None, " ", "  ", "a", " a  b   c ", "\n\n a\n", "\t\r\n", "don't   stop!!", "x" * 3000, " " * 75, "   leading", "The cat▁sat", "𝔘𝔫 🦉", "\x00\x01",
            "internationalization " * 50, "http://example.com/a_b?c=d&e=1234567890", "é", "def f(x):\n        return x\n"]
    return made + [" ".join(word() for _ in range(pick.randint(1, 80))) for _ in range(200)] + made[-3:]


def test_tokens_equal_the_encoder_and_decode_to_the_text(spark):
    docs = spark.createDataFrame([(i % 200, t, "x", 1) for i, t in enumerate(texts())], "doc_id long, text string, tokens string, n_tokens int")
    got = docs.select("text", encode(F.col("text")).alias("tokens")).withColumn("back", decode(F.col("tokens"))).collect()
    assert len(got) == len(texts())
    model = SentencePieceProcessor(model_file=default_model())
    for r in got:
        assert r.back == (r.text or "")
        if "▁" not in (r.text or ""):
            assert r.tokens == model.encode(r.text or ""), r.text
    out = encode_documents(docs).collect()
    sums = [hashlib.sha256((t or "").encode()).hexdigest() for t in texts()]
    assert sorted((r.doc_id, r.text_sha256) for r in out) == sorted((i % 200, x) for i, x in enumerate(sums))
    assert all(r.n_tokens == len(r.tokens) for r in out)
    assert encode_documents(docs.limit(0)).count() == 0


def test_the_vocabulary_is_an_argument(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).first().tokens
