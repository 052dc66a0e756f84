"""Token files: the byte coding, and whole corpora against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspark.llm import token_files
from tallyspark.llm.token_files import (pack_ranks, read_token_files, token_file_digests, unpack_ranks, word_tokens,
                                        write_token_files)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
TOKENS = word_tokens(open(FILE, encoding="utf-8").read())


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.sampled_from([0, 255, 256, 65535, 65536, 2 ** 24 - 1, 2 ** 24, 2 ** 32 - 1]) | st.integers(0, 2 ** 32 - 1)))
def test_ranks_survive(ranks):
    ranks = np.array(ranks, np.uint32)
    control, data = pack_ranks(ranks)
    assert len(control) == -(-len(ranks) // 4)
    assert unpack_ranks(control, data, len(ranks)).tolist() == ranks.tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the", "Tion", "'s", "'LL", " ", "  ", "\n", "\t", "\r\n", "é", "é", "́", "Σ", "İ", "12", "!!",
                                 "<|endoftext|>", "<|EndOfText|>", "<|start", "\x1c", "\x85", "\xa0", "日本", "🙂", "\0"])
                | st.text(max_size=5), max_size=20).map("".join))
def test_chunks_give_the_same_ids_as_whole_texts(text):
    ids, ends = TOKENS([TOKENS.chunks(text), TOKENS.chunks("two words")])
    assert ids[:ends[0]].tolist() == library_ids(text)


def stored(spark, rows, path, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    write_token_files(spark, docs, path, FILE, **options)
    return sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)


@pytest.mark.parametrize("segment", [3, 1 << 20])
def test_documents_come_back_in_order(spark, work_dir, monkeypatch, segment):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", segment)
    texts = ["the end", None, "", " \n", "rare " * 400, "<|endoftext|> ünïcode", "the the the"]
    rows = [(k * 5 % 7, text, "clash") for k, text in enumerate(texts)]
    got = stored(spark, rows, f"{work_dir}/files", end_id=1)
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows), strict=True):
        ids = library_ids(text) + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_odd_rows(spark, work_dir):
    got = stored(spark, [(None, "a", None), (5, "b", None), (5, "b", None), (5, None, None)], f"{work_dir}/odd")
    assert [r.doc_id for r in got if r.n_tokens] == [None, 5, 5] and len(got) == 4
    assert stored(spark, [], f"{work_dir}/none") == []


def test_digests_of_the_small_tables(spark, small_dir):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: tuple(r)[1:] for r in token_file_digests(spark, small_dir).collect()}
    start = 0
    for doc_id, text in docs:
        ids = np.array(library_ids(text) + [1], "<u4")
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got
