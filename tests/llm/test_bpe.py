"""Ids and decoded text against the tokenizers library."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Library

from tallyspark.llm.bpe import Codec, Tokenizer, encode_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY, OURS = Library.from_file(FILE), Tokenizer(open(FILE, encoding="utf-8").read())


def same(text: str) -> None:
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    ids = OURS.encode_all([text]).values.to_numpy()
    assert ids.tolist() == expected
    assert OURS.decode(ids) == LIBRARY.decode(expected, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["the", "tion", "ANDing", "'s", "'LL", " ", "\n", "é", "é", "Σ", "İ", "ß", "12", "!!",
                                 "<|endoftext|>", "<|start", "\x1c", "\x85", "日本", "🙂", "_", "​"])).map("".join)
       | st.text(st.characters(max_codepoint=0x2FFF, categories=("L", "N", "P", "Z", "S"))))
def test_same_as_library(text):
    same(text)


def test_long_words():
    same("ab" * 5000 + " " + "!" * 3000 + " " + "thequickbrown" * 400)
    draw = random.Random(3)
    same("".join(draw.choice("etaoinshrdlu") for _ in range(1_000_000)))


def test_forgotten_words_are_learned_again():
    ours = Tokenizer(open(FILE, encoding="utf-8").read())
    text = "the cat can't see the other cats' tails"
    expected = ours.encode_all([text, "new words"]).to_pylist()
    for size in (7, 3, 0):
        ours.chunks.shorten(size)
        assert len(ours.chunks) == size
        assert ours.encode_all([text, "new words"]).to_pylist() == expected


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Hello <|endoftext|>"), (2, None), (3, ""), (4, "x")], "doc_id long, text string")
    got = {r.doc_id: (r.token_ids, r.decoded) for r in encode_documents(spark, docs, FILE).collect()}
    assert got == {1: ([3306, 49407], "hello</w> <|endoftext|>"), 2: ([], ""), 3: ([], ""), 4: ([343], "x</w>")}
    assert encode_documents(spark, docs.limit(0), FILE).count() == 0
    codec = Codec(spark, FILE)
    alone = docs.select("doc_id", codec.decode(codec.encode("text")).alias("decoded")).collect()
    assert {r.doc_id: r.decoded for r in alone} == {i: text for i, (_, text) in got.items()}


def test_ids_leave_a_few_texts_at_a_time(spark, monkeypatch):
    docs = spark.createDataFrame([(k, None if k % 7 == 3 else f"text {k}", k % 2) for k in range(450)], "doc_id long, text string, kind int")
    codec, batches = Codec(spark, FILE), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, made, schema: batches.extend(
        made(iter(rows.toArrow().combine_chunks().to_batches()))) or schema)
    assert codec.encode_rows(docs).names == ["doc_id", "kind", "token_ids"]
    monkeypatch.undo()
    assert [b.num_rows for b in batches] == [200, 200, 50]
    key = lambda r: r.doc_id
    assert sorted(codec.encode_rows(docs).collect(), key=key) == sorted(
        docs.select("doc_id", "kind", codec.encode("text").alias("token_ids")).collect(), key=key)
