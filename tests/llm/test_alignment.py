"""Alignment of two vocabularies against a byte-by-byte version over whole texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyspark.llm import alignment
from tallyspark.llm.alignment import Vocabularies, align_tokenizers, faults, merged
from tallyspark.llm.bpe import byte_letters
from tallyspark.llm.chunk_tokens import ChunkTokens

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
A, B = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True
VALUE = {letter: byte for byte, letter in enumerate(byte_letters())}
OURS = Vocabularies(open(A_FILE, encoding="utf-8").read(), open(B_FILE, "rb").read())


def whole_text(text):
    """Both lists of (id, bytes), from the libraries and the whole text at once."""
    if not text:
        return [], []
    ids = A.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(VALUE[c] for c in A.id_to_token(i))) for i in ids]
    b = [(i, bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode())
         for i in B.encode(text)]
    same = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b))
    return (a, b) if same else ([], [])


def owners(tokens):
    return [k for k, (_, data) in enumerate(tokens) for _ in data]


def expected(rows):
    sides = {key: whole_text(text) for key, text in rows}
    links = {key: [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(owners(a), owners(b)))] for key, (a, b) in sides.items()}
    docs = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    out = {}
    for key, (a, b) in sides.items():
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        groups = []
        for end in sorted(ends[0] & ends[1]):
            start = groups[-1][0] if groups else 0
            part = [",".join(str(i) for (i, x), stop in zip(side, np.cumsum([len(x) for _, x in side])) if start < stop <= end)
                    for side in (a, b)]
            groups.append((end, "|".join(part)))
        out[key] = (len(a), len(b), len(groups), len(links[key]), sum(docs[p] == best[p[0]] for p in links[key]),
                    sum(docs[p] for p in links[key]), ";".join(g for _, g in groups))
    return out


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["the", " ", "  ", "\n", " \n ", "\t", "tion", "é", "é", "▁", "　", "<s>", "<0x0A>", "</s>", "<unk>",
                                 "<|endoftext|>", "don't", "123", "日本", "🙂", "\0", "\r", "\xa0", "\x1c", "!!"])
                | st.text(max_size=4), max_size=15).map("".join))
@example(" leading")
@example("trailing ")
@example("a ▁b")
def test_chunks_give_the_same_ids_as_whole_texts(text):
    a, b = OURS.encode([text])[0]
    assert [a.tolist(), b.tolist()] == [[i for i, _ in side] for side in whole_text(text)]


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1 << 16])
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_pieces_of_the_merge_fit_together(piece, a, b):
    a, b = (np.array(sorted(x | {61}), np.int64) for x in (a, b))
    over_a, over_b, ends_a, ends_b = merged(a, b, piece)
    at = np.arange(61)
    pairs = dict.fromkeys(zip(np.searchsorted(a, at, side="right").tolist(), np.searchsorted(b, at, side="right").tolist()))
    assert list(zip(over_a.tolist(), over_b.tolist())) == list(pairs)
    both = sorted({*a.tolist()} & {*b.tolist()})
    assert a[ends_a - 1].tolist() == b[ends_b - 1].tolist() == both


TEXTS = ["the cat sat", "The Cat sat on the mat", None, "", " ", "a▁b", "internationalisation of tokenisers", "\n\n\tx  y",
         "naïve café 日本語", "the cat sat", "<|endoftext|> <s>", "word " * 300]


@pytest.mark.parametrize("block", [1, 2_000_000])
def test_documents(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", block)
    rows = [(k * 5 % 13, text) for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(spark, docs, A_FILE, B_FILE).collect()}
    assert got == expected(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x"), (1, "x"), (1, "x"), (1, None)], "doc_id long, text string")
    got = align_tokenizers(spark, docs, A_FILE, B_FILE)
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got.collect()) == [(0, 1, 3), (1, 0, 0), (1, 1, 3), (1, 1, 3)]
    assert align_tokenizers(spark, docs.limit(0), A_FILE, B_FILE).count() == 0
    empty = docs.where("text is null")
    assert [r.groups for r in align_tokenizers(spark, empty, A_FILE, B_FILE).collect()] == [""]


def test_each_chunk_is_looked_up_once_for_both_vocabularies():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        sizes = np.array([len(c) for c in chunks])
        return chunks, np.repeat(1, sizes.sum()), sizes, np.repeat(2, len(chunks)), np.ones(len(chunks), int)

    tokens = ChunkTokens(encode, kinds=2)
    for _ in range(2):
        found = [x.tolist() for x in tokens([["ab", "c"], [], ["ab"]])]
        assert found == [[1] * 5, [3, 3, 5], [2] * 3, [2, 2, 3]]
    assert sorted(asked) == ["ab", "c"]


def test_chunks_that_ids_do_not_give_back():
    made = [b" a", b"b", b" "]
    assert faults([b" ab", b" ac", b" a", b" "], made, np.array([0, 1, 0, 1, 0]), np.array([2, 2, 1, 0])).tolist() == [0, 1, 0, 1]
