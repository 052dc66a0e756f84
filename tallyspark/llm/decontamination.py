"""Find benchmark items in documents, word for word or paraphrased.

Passages of benchmark items and windows of documents are compared in latent
spaces: singular value decompositions of the passages' TF-IDF vectors, a group of
passages at a time, with word frequencies counted over all documents.  Where a
window is close to a passage, a stretch as long as the whole item is checked by the
longest common subsequence of words and by the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.blocks import Texts, as_texts
from tallyspark.llm.fingerprints import words
from tallyspark.llm.jaccard_join import LOWER
from tallyspark.llm.memory import return_free_memory

CELLS = 1 << 17
STEP = 16
WINDOW = 2 * STEP
PASSAGES_AT_ONCE = 4096


def lowered_words(texts: Texts):
    return words(LOWER[texts.data], texts.ends)


def cell(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(47)).astype(np.uint32)


def batches_of(batches: Iterator[pa.RecordBatch], text_column: str, size: int = 300,
               n_bytes: int = 1_000_000) -> Iterator[Texts]:
    """The rows in pieces of at most ``size`` texts and, unless a text is longer, about ``n_bytes``."""
    for batch in batches:
        if batch.num_rows:
            total = np.cumsum(pc.fill_null(pc.binary_length(batch[text_column]), 0).to_numpy(False), dtype=np.int64)
            piece = total // n_bytes + np.arange(batch.num_rows) // size
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield as_texts(pa.Table.from_batches([batch.slice(start, end - start)]), "id", text_column)
        return_free_memory()


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per cell of word hashes, over all documents."""
    slices = 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for texts in batches_of(batches, "text"):
            _, _, values, ends = lowered_words(texts)
            text = np.repeat(np.arange(len(ends), dtype=np.uint32), np.diff(ends, prepend=0))
            # A batch has fewer than 2**15 texts, so a text and a cell fit in 32 bits.
            once = np.sort(text << np.uint32(17) | cell(values))
            once = once[np.diff(once, prepend=~once[:1]) != 0]
            total[:CELLS] += np.bincount(once & np.uint32(CELLS - 1), minlength=CELLS)
            total[CELLS] += len(ends)
        parts = [*np.split(total[:CELLS], slices), total[CELLS:]]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices + 1), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    made = "part int, counts binary"
    rows = sorted(docs.mapInArrow(count, made).groupBy("part").applyInArrow(add, made).collect())
    counts = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(r.counts, np.int64) for r in rows]])
    if not len(counts):
        return np.ones(CELLS, np.float32)
    return np.log((counts[-1] + 1) / (counts[:-1] + 1) + 1).astype(np.float32)


def passages_of(items: DataFrame) -> DataFrame:
    """The items' words in passages of a window's length that overlap by half or more."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in batches_of(batches, "text"):
            _, _, values, ends = lowered_words(texts)
            rows = []
            for item, own in zip(texts.ids.tolist(), np.split(values, ends[:-1])):
                last = max(len(own) - WINDOW, 0)
                rows += [(item, len(own), k, own[k:k + WINDOW].tobytes()) for k in [*range(0, last, STEP), last]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["item", "size", "begin", "words"])

    return items.mapInArrow(cut, "item long, size long, begin long, words binary")


def decompose(passages: DataFrame, weights: np.ndarray, groups: int) -> list[Space]:
    """A latent space for each group of passages, worked out in the group's task.

    A space has as many dimensions as its passages span, so closeness in it is
    that of the full vectors, however many passages there are in all.
    """

    def fit(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        known, word = np.unique(np.concatenate(own), return_inverse=True)
        rows = np.zeros((len(own), len(known)))
        np.add.at(rows, (np.repeat(np.arange(len(own)), [len(w) for w in own]), word), weights[cell(known)][word])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        squares, turn = np.linalg.eigh(rows @ rows.T)
        turn, strengths = turn[:, squares > 1e-9], np.sqrt(squares[squares > 1e-9])
        parts = [*[table[c].to_numpy() for c in ("item", "size", "begin")], known,
                 (rows.T @ (turn / strengths)).astype(np.float32), (turn * strengths).astype(np.float32)]
        return pa.table({"parts": pa.array([[np.ascontiguousarray(x).tobytes() for x in parts]], pa.list_(pa.binary()))})

    group = F.pmod(F.xxhash64("item", "begin"), F.lit(groups))
    return [Space(*r.parts) for r in passages.groupBy(group).applyInArrow(fit, "parts array<binary>").collect()]


class Space:
    """Word vectors of a latent space and the places of passages of items in it."""

    def __init__(self, item: bytes, size: bytes, begin: bytes, values: bytes, vectors: bytes, places: bytes):
        self.item, self.size, self.begin = (np.frombuffer(x, np.int64) for x in (item, size, begin))
        self.values = np.frombuffer(values, np.uint64)
        self.words = np.frombuffer(vectors, np.float32).reshape(len(self.values), -1)
        self.places = np.frombuffer(places, np.float32).reshape(len(self.item), -1)

    def near(self, values: np.ndarray, weight: np.ndarray, first: np.ndarray, last: np.ndarray,
             closeness: float) -> tuple[np.ndarray, np.ndarray]:
        """Windows (from word ``first`` to ``last``) and the passages they are close to."""
        place = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        shared = np.where(self.values[place] == values, weight, 0)
        energy = np.concatenate([[0], np.cumsum(weight.astype(np.float64) ** 2)])
        common = np.concatenate([[0], np.cumsum(shared.astype(np.float64) ** 2)])
        full = energy[last] - energy[first]
        # A window can't be closer to any passage than the words it shares with all of them allow.
        able = np.flatnonzero(common[last] - common[first] >= closeness ** 2 * full)
        found = [np.empty((2, 0), np.int64)]
        for start in range(0, len(able), 256):
            part = able[start:start + 256]
            size = last[part] - first[part]
            at = np.repeat(first[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
            size = np.add.reduceat(shared[at] > 0, np.cumsum(size) - size, dtype=np.int64)
            at = at[shared[at] > 0]  # other words have no place in the latent space
            latent = np.add.reduceat(self.words[place[at]] * shared[at, None], np.cumsum(size) - size, axis=0)
            score = latent @ self.places.T / np.sqrt(full[part])[:, None]
            window, passage = np.nonzero(score >= closeness)
            found.append(np.stack([part[window], passage]))
        window, passage = np.concatenate(found, 1)
        return window, passage


def stretches(spaces: list[Space], weights: np.ndarray, values: np.ndarray, ends: np.ndarray, closeness: float):
    """(text, first word, end word, item) of stretches that may hold a whole item."""
    begins = np.concatenate([[0], ends[:-1]])
    steps = np.maximum((ends - begins + STEP - 1) // STEP, 0)
    text = np.repeat(np.arange(len(ends)), steps)
    first = begins[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
    last = np.minimum(first + WINDOW, ends[text])
    weight, found = weights[cell(values)], [np.empty((4, 0), np.int64)]
    for space in spaces:
        window, passage = space.near(values, weight, first, last, closeness)
        # Where the item would start if the window held the passage.
        found.append(np.stack([text[window], space.item[passage], first[window] - space.begin[passage], space.size[passage]]))
    found = np.concatenate(found, 1)
    text, item, start, size = found[:, np.lexsort((found[2], found[1], found[0]))]
    new = np.ones(len(text), bool)  # starts closer than this can belong to one copy
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + WINDOW + size[1:] // 3)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(text))[:len(firsts)] - 1
    text, item = text[firsts], item[firsts]
    # An item may reach beyond its close windows.
    return (text, np.maximum(start[firsts] - WINDOW, begins[text]),
            np.minimum(start[lasts] + np.maximum(size[lasts], WINDOW) + WINDOW, ends[text]), item)


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[str, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    row = full = (1 << len(a)) - 1
    for word in b:
        both = row & places.get(word, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def leaked(item: str, passage: str, share: float) -> bool:
    """Whether ``share`` of an item's words stand in the passage in order, and so
    do half the words of its answer, the last quarter of the item."""
    item, passage = item.lower().split(), passage.lower().split()
    answer = item[-max(1, len(item) // 4):]
    return (common_words(item, passage) >= share * len(item) and 2 * common_words(answer, passage) >= len(answer))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", closeness: float = 0.4, share: float = 0.7,
               dimensions: int = 256) -> DataFrame:
    """(document id, item id, passage) for every passage that gives an item away.

    Texts are compared without letter case.  Items are cut into passages, which share
    latent spaces of about ``dimensions`` passages each.  Null or empty texts and items
    match nothing, nor do rows without an id.  Repeated documents give repeated
    results, repeated items do not; different texts with one item id are all sought.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    docs = docs.where("id is not null and text is not null")
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col("text")).where(
        r"item is not null and text rlike '[^\\x20\\x09-\\x0D]'").distinct().withColumn("id", F.xxhash64("item", "text"))
    weights = word_weights(docs)
    spark, made = docs.sparkSession, "id long, item long, passage string"
    result = spark.createDataFrame([], made)
    passages = passages_of(items.select("id", "text"))
    total = passages.count()
    parts = -(-total // PASSAGES_AT_ONCE)
    for part in range(parts):
        spaces = decompose(passages.where(F.pmod("item", F.lit(parts)) == part), weights, -(-total // (parts * dimensions)))
        own = {r.id: (r.item, r.text) for r in items.where(F.pmod("id", F.lit(parts)) == part).collect()}
        sought = spark.sparkContext.broadcast((spaces, own))

        # Checking passages where they are found needs no second Python worker for each task.
        def search(batches: Iterator[pa.RecordBatch], sought=sought) -> Iterator[pa.RecordBatch]:
            spaces, own = sought.value
            for texts in batches_of(batches, "text"):
                first, last, values, ends = lowered_words(texts)
                found = []
                for text, start, end, number in zip(*stretches(spaces, weights, values, ends, closeness)):
                    item, wanted = own[int(number)]
                    passage = texts.data[first[start]:last[end - 1]].tobytes().decode()
                    if leaked(wanted, passage, share):
                        found.append({"id": int(texts.ids[text]), "item": item, "passage": passage})
                yield pa.RecordBatch.from_pylist(found, pa.schema(
                    [("id", pa.int64()), ("item", pa.int64()), ("passage", pa.string())]))

        result = result.union(docs.mapInArrow(search, made))
    return result.toDF(id_column, item_column, "passage")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give a benchmark item away, with the item and the passage."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that give no benchmark item away."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
