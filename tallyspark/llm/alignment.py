"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut a text into runs of bytes.  Merging the two lists of token
ends shows every overlap, and where both end together a group is complete.  The
merge is cut along diagonals, found by binary search, into independent pieces of
equal work, however the texts are divided; the ends of groups that the pieces
find are put together afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.blocks import pack, unpack
from tallyspark.llm.bpe import byte_letters
from tallyspark.llm.chunk_tokens import ChunkTokens, Encoded, flat, slices
from tallyspark.llm.memory import return_free_memory
from tallyspark.session import new_work_dir

PIECE = 1 << 16
BLOCK_CHARACTERS = 1_000_000
JOINED = 128
PAIR_BASE = 1 << 32
MADE = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_level(definition: str) -> tuple[Callable[[list[str]], Encoded], list[bytes]]:
    """A byte-level vocabulary for the tokenizers library: ids of a chunk with a
    space before it, and the bytes of each id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True  # their names inside a text are ordinary text
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    strings = {i: token for token, i in library.get_vocab().items()}
    made = [bytes(value[c] for c in strings.get(i, "") if c in value) for i in range(max(strings) + 1)]
    size = np.array([len(x) for x in made], np.int64)

    def each(texts: list[str]) -> Encoded:
        return flat(texts, (e.ids for e in library.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)))

    def encode(chunks: list[str]) -> Encoded:
        # The library spends more on a text than on a word, so many chunks go as one text.
        # Chunks that begin or end with white space would run into their neighbours.
        inner = [c for c in chunks if c == c.strip()]
        _, ids, _ = each([" ".join(inner[k:k + JOINED]) for k in range(0, len(inner), JOINED)])
        ends = np.cumsum(size[ids])
        wanted = np.cumsum(np.fromiter((len(c.encode()) + 1 for c in inner), np.int64, len(inner)))
        last = np.searchsorted(ends, wanted)
        if len(ids) and not (ends[-1] == wanted[-1] and np.array_equal(ends[last], wanted)):
            return each(chunks)  # the vocabulary doesn't give all bytes back
        outer, more, sizes = each([c for c in chunks if c != c.strip()])
        return inner + outer, np.concatenate([ids, more]), np.concatenate([np.diff(last, prepend=-1), sizes])

    return encode, made


def sentence_pieces(model: bytes) -> tuple[Callable[[list[str]], Encoded], list[bytes]]:
    """A sentencepiece model, which puts a space before each chunk itself."""
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_proto=model)
    made = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
            else library.id_to_piece(i).replace("▁", " ").encode() for i in range(library.get_piece_size())]
    return lambda chunks: flat(chunks, library.encode(chunks, num_threads=1)), made


def faults(chunks: list[bytes], made: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1 for each chunk that its ids don't give back byte by byte."""
    parts = list(map(made.__getitem__, ids.tolist()))
    joined = b"".join(parts)
    stops = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])[np.cumsum(sizes)].tolist()
    return np.fromiter(map(ne, chunks, map(joined.__getitem__, map(slice, [0, *stops], stops))), np.int64, len(chunks))


def diagonal(a: np.ndarray, b: np.ndarray, d: int) -> tuple[int, int]:
    """How many of the first ``d`` merged ends come from each side; equal ends stay together."""
    low, high = max(0, d - len(b)), min(d, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[d - middle - 1]:
            low = middle + 1
        else:
            high = middle
    i, j = low, d - low
    if i and j < len(b) and b[j] == a[i - 1]:
        j += 1
    return i, j


def merged(a: np.ndarray, b: np.ndarray, piece: int = PIECE):
    """Overlaps and group ends of two rising lists of token ends.

    Returns the a and b token of each overlap, and how many tokens of each side
    lie before each common end, that end's own included.
    """
    total = len(a) + len(b)
    cuts = [diagonal(a, b, d) for d in range(0, total, piece)] + [(len(a), len(b))]
    over_a, over_b, ends_a, ends_b = ([np.empty(0, np.int64)] for _ in range(4))
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        # Ends in order, each with its side as the lowest bit; equal ends stand together, a first.
        order = np.sort(np.concatenate([a[i:i_end] * 2, b[j:j_end] * 2 + 1]), kind="stable")
        end, from_b = order >> 1, order & 1
        last = np.flatnonzero(np.append(end[1:] != end[:-1], True)[:len(end)])
        count_b = np.cumsum(from_b)[last]
        count_a = last + 1 - count_b
        both = np.diff(last, prepend=-1) == 2
        over_a.append(i + count_a - (both | (from_b[last] == 0)))
        over_b.append(j + count_b - from_b[last])
        ends_a.append(i + count_a[both])
        ends_b.append(j + count_b[both])
    return tuple(map(np.concatenate, (over_a, over_b, ends_a, ends_b)))


DIGITS = 10 ** np.arange(9, -1, -1)


def group_texts(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text; ``last`` numbers the final group of each."""
    size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(ends_b - size_b, size_a)] = a
    ids[np.arange(len(b)) + np.repeat(ends_a, size_b)] = b
    mark[ends_a + ends_b - size_b - 1] = ord("|")
    mark[ends_a + ends_b - 1] = ord(";")
    mark[(ends_a + ends_b)[last] - 1] = 0
    width = len(str(int(ids.max(initial=0))))
    letters = np.zeros((len(ids), width + 1), np.uint8)
    for k, unit in enumerate(DIGITS[-width:]):
        letters[:, k] = np.where((ids >= unit) | (unit == 1), ids // unit % 10 + ord("0"), 0)
    letters[:, width] = mark
    used = letters != 0
    stops = np.cumsum(used.sum(1))[(ends_a + ends_b)[last] - 1]
    return pa.Array.from_buffers(pa.large_string(), len(last), [
        None, pa.py_buffer(np.concatenate([[0], stops]).astype(np.int64)), pa.py_buffer(letters[used])])


def packed(ids: np.ndarray) -> bytes:
    return pack(ids) if len(ids) else bytes(8)


@dataclass(frozen=True)
class Vocabularies:
    """Both tokenizers' files, and the number of bytes of each id."""

    a: str
    b: bytes

    @property
    def tokenizers(self):
        return _tokenizers(self.a, self.b)

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return _sizes(self.a, self.b)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both lists of ids per text; empty where the tokens' bytes aren't the text's."""
        if not texts:
            return []
        tokens, bytes_a, bytes_b = self.tokenizers
        a, ends_a, b, ends_b, _, wrong = tokens([CUT.split(text) if text else [] for text in texts])
        none = np.empty(0, np.int32)
        out = []
        for text, a, b, doubt in zip(texts, np.split(a, ends_a[:-1]), np.split(b, ends_b[:-1]), np.diff(wrong, prepend=0).tolist()):
            # Chunks that all come back make a text that does; otherwise the whole text decides.
            same = text and (not doubt or all(
                b"".join(map(made.__getitem__, ids.tolist())) == b" " + text.encode() for made, ids in ((bytes_a, a), (bytes_b, b))))
            out.append((a, b) if same else (none, none))
        return out

    def links(self, a: np.ndarray, b: np.ndarray):
        """``merged`` for the ids of several texts, one after another."""
        size_a, size_b = self.sizes
        return merged(np.cumsum(size_a[a]), np.cumsum(size_b[b]))


@lru_cache(maxsize=1)
def _tokenizers(a: str, b: bytes) -> tuple[ChunkTokens, list[bytes], list[bytes]]:
    """Ids of chunks in both vocabularies and a 0 for each that either can't give back, and the bytes of all ids."""
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level(a), sentence_pieces(b)

    def encode(chunks: list[str]) -> tuple:
        chunks, *found_a = encode_a(chunks)
        _, *found_b = encode_b(chunks)
        spaced = [b" " + chunk.encode() for chunk in chunks]
        wrong = faults(spaced, bytes_a, *found_a) | faults(spaced, bytes_b, *found_b)
        return chunks, *found_a, *found_b, np.zeros(wrong.sum(), np.int32), wrong

    return ChunkTokens(encode, kinds=3), bytes_a, bytes_b


@lru_cache(maxsize=1)
def _sizes(a: str, b: bytes) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(x) for x in made], np.int64) for made in _tokenizers(a, b)[1:])


def pairs_by_text(a, b, over_a, over_b, texts_end_a):
    """Distinct id pairs, and per text: which of them it links, how often, and the text."""
    pairs, kind = np.unique(a[over_a].astype(np.int64) * PAIR_BASE + b[over_b], return_inverse=True)
    text = np.searchsorted(texts_end_a, over_a, side="right")
    each, times = np.unique(text * max(len(pairs), 1) + kind, return_counts=True)
    return pairs, each % max(len(pairs), 1), times, each // max(len(pairs), 1)


def encoded_blocks(docs: DataFrame, vocabularies) -> DataFrame:
    """Rows of about ``BLOCK_CHARACTERS`` of text: the documents' ids in both
    vocabularies, and in how many of the documents each id pair is linked."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts, BLOCK_CHARACTERS):
                ids = vocabularies.value.encode(texts[part])
                a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
                n_a, n_b = ([len(x[side]) for x in ids] for side in (0, 1))
                over_a, over_b, _, _ = vocabularies.value.links(a, b)
                pairs, used, _, _ = pairs_by_text(a, b, over_a, over_b, np.cumsum(n_a))
                rows = batch.select(["doc_id"]).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())), pa.array([n_a], pa.list_(pa.int64())),
                    pa.array([n_b], pa.list_(pa.int64())), pa.array([packed(a)]), pa.array([packed(b)]),
                    pa.ListArray.from_arrays([0, len(pairs)], pa.StructArray.from_arrays(
                        [pa.array(pairs), pa.array(np.bincount(used, minlength=len(pairs)))], ["pair", "docs"]))],
                    ["block", "doc_ids", "n_a", "n_b", "a", "b", "pairs"])
                number += 1
                return_free_memory()

    return docs.mapInArrow(encode, "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, a binary, b binary, "
                                   "pairs array<struct<pair:long,docs:long>>")


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_level_file: str, sentence_piece_file: str) -> DataFrame:
    """Align the tokens of two vocabularies over every text of ``docs(doc_id, text)``.

    A token overlaps another if they share a byte; such a link's count is the
    number of documents that link the same two ids.  Returns doc_id, the tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count is the
    highest of their first id), ``count_sum`` over the links, and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a vocabulary can't give back byte by byte,
    has no tokens, zeros and an empty ``groups``.  Rows that share a doc_id, or have
    none, stay separate; other columns are dropped.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(sentence_piece_file, "rb") as b:
        vocabularies = spark.sparkContext.broadcast(Vocabularies(a.read(), b.read()))
    work = new_work_dir(spark, "aligned-tokens")
    encoded_blocks(docs.select("doc_id", "text"), vocabularies).write.option("compression", "zstd").parquet(work)
    # A block names a pair once, so no pair has more rows than there are blocks.
    named = spark.read.parquet(work).select("block", F.inline("pairs"))
    first = F.shiftright("pair", 32)
    # One first id meets at most the other vocabulary's ids.
    counts = named.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn(
        "best", F.col("n") == F.max("n").over(Window.partitionBy(first)))
    answers = named.select("block", "pair").join(counts, "pair")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        made = pa.Table.from_batches([describe(vocabularies.value, row, right) for row in left.to_pylist()])
        return_free_memory()
        return made

    return (spark.read.parquet(work).drop("pairs").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(finish, f"doc_id long, {MADE}"))


def describe(vocabularies: Vocabularies, block: dict, answers: pa.Table) -> pa.RecordBatch:
    """The result rows of one block, given the corpus-wide count of each of its pairs."""
    a, b = (unpack(block[side], np.int32) for side in ("a", "b"))
    n_a, n_b = (np.array(block[name], np.int64) for name in ("n_a", "n_b"))
    over_a, over_b, ends_a, ends_b = vocabularies.links(a, b)
    stops = np.cumsum(n_a)
    _, used, times, text = pairs_by_text(a, b, over_a, over_b, stops)
    answers = answers.sort_by("pair")
    count, best = answers["n"].to_numpy()[used], answers["best"].to_numpy()[used]

    def per_text(values: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        bounds = np.searchsorted(text, np.arange(len(n_a) + 1))
        return pa.array(np.diff(sums[bounds]))

    full = np.flatnonzero(n_a)
    groups = np.searchsorted(ends_a, stops, side="right")
    texts = np.full(len(n_a), "", object)
    texts[full] = group_texts(a, b, ends_a, ends_b, groups[full] - 1).to_pylist()
    return pa.RecordBatch.from_arrays([
        pa.array(block["doc_ids"], pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups, prepend=0)),
        per_text(times), per_text(times * best), per_text(times * count), pa.array(texts, pa.string())],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                               f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
