"""Repeated passages and strings against brute-force versions on small texts."""

import hashlib
import re

import pytest

from tallyspark.llm import blocks as B
from tallyspark.llm.jaccard_join import near_duplicates
from tallyspark.llm.substring_dedup import remove_repeated_passages
from tallyspark.llm.suffix_dedup import remove_repeated_strings

SHARED = " ".join(f"word{i}" for i in range(40))
# Texts made up for the test: copies, partial copies, repeats inside a text,
# characters of several bytes, white space of every kind, nothing at all.
TEXTS = [
    SHARED, "before\t" + SHARED + " after", None, "", " \n ", SHARED + " " + SHARED,
    "ab" * 150, "é" * 120 + SHARED[:130], SHARED[50:260] + "é" * 110, "short", "short",
    "x " + " ".join(f"word{i}" for i in range(5, 18)), "word1 word2 " * 30, SHARED,
    " ".join(f"word{i}" for i in range(20)) + " other " + " ".join(f"word{i}" for i in range(20, 40)),
]


def brute_words(rows, window):
    seen, out = {}, {}
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, w in sorted(texts.items()):
        for k in range(len(w) - window + 1):
            seen.setdefault(tuple(w[k:k + window]), i)
    for i, w in texts.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] < i
                for j in range(k, k + window)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def brute_bytes(rows, length):
    seen, out = {}, {}
    for i, t in sorted(rows):
        b = (t or "").encode()
        gone = set()
        for k in range(len(b) - length + 1):
            if seen.setdefault(b[k:k + length], (i, k)) != (i, k):
                gone.update(range(k, k + length))
        spans = sum(j - 1 not in gone for j in gone)
        out[i] = (len(b), spans, hashlib.sha256(bytes(x for j, x in enumerate(b) if j not in gone)).hexdigest())
    return out


@pytest.mark.parametrize("parts", [1, 5])
def test_passages_match_brute_force(spark, parts):
    rows = [(i * 3 % 17, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(spark, docs).collect()}
    assert got == brute_words(rows, 13)


@pytest.mark.parametrize("parts", [1, 5])
def test_strings_match_brute_force(spark, parts):
    rows = [(i * 3 % 17, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = {r.doc_id: (r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_strings(spark, docs).collect()}
    assert got == brute_bytes(rows, 100)


def test_other_columns_stay_and_characters_stay_whole(spark):
    rows = [(1, "é" * 60, "a", 5), (2, "x" + "é" * 60 + "y", None, None), (None, "é" * 60, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, source int")
    got = remove_repeated_strings(spark, docs, min_bytes=99, keep_characters=True)
    assert got.columns == ["doc_id", "source", "n_bytes", "kept", "spans"]
    kept = {r.doc_id: (r.kept.decode(), r.source) for r in got.collect()}
    assert kept == {1: ("é", 5), 2: ("xy", None), None: ("", 7)}


def test_long_words_of_one_structure_stay_apart(spark):
    """Sequences of two letters on which polynomial hashes modulo a power of two collide."""
    signs = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = ("".join(letters[sign] for sign in signs) for letters in ("ab", "ba"))
    rows = [(k, f"{SHARED[:60]} {word} {SHARED[60:150]}") for k, word in enumerate((one, other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(spark, docs).collect()}
    assert got == brute_words(rows, 13)
    got = {r.doc_id: (r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_strings(spark, docs).collect()}
    assert got == brute_bytes(rows, 100)
    sets = near_duplicates(spark, spark.createDataFrame([(1, one), (2, other), (3, one)], docs.schema)).collect()
    assert {r.doc_id: r.component_id for r in sets} == {1: 1, 2: 2, 3: 1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(spark, docs).count() == 0
    assert remove_repeated_strings(spark, docs).count() == 0


def test_long_copies_with_edits_match_brute_force(spark):
    import random
    draw = random.Random(5)
    base = [f"{draw.choice('abcdefgh')}{draw.randrange(99)}" for _ in range(900)]
    rows = [(0, " ".join(base[200:260])), (1, " ".join(base)), (9, " ".join(base[::-1]))]
    for i in range(2, 9):  # near copies, each with a few words changed
        copy = base[i * 20:]
        for _ in range(i):
            copy[draw.randrange(len(copy))] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_strings(spark, docs).collect()}
    assert got == brute_bytes(rows, 100)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(spark, docs).collect()}
    assert got == brute_words(rows, 13)


def test_parts_of_a_block_send_their_keys_together(spark, monkeypatch):
    """The exchange has a row per block and range, however many parts a block has."""
    monkeypatch.setattr(B.write_blocks, "__defaults__", (300, 4))
    monkeypatch.setattr(B, "KEYS_PER_RANGE", 5)
    rows = [(i * 3 % 17, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    blocks = B.write_blocks(spark, docs, "doc_id", "text")
    parts = sum(len(list(B.open_block(r.rows, "doc_id", "text"))) for r in blocks.table.collect())
    sent = B.sent_keys(blocks, [], lambda texts: (texts.ids.astype("uint64") << 59, None), 16)
    assert parts >= 2 * blocks.table.count() > 2
    assert sent.count() == sent.select("block", "range").distinct().count()
    got = {r.doc_id: (r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_strings(spark, docs).collect()}
    assert got == brute_bytes(rows, 100)
