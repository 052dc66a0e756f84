"""Link documents whose sets of word shingles are nearly equal.

Shingles are ordered by how many distinct sets hold them, rarest first.  Two
sets that are similar enough then share a shingle near the front of that order,
so only documents with a shared front shingle are compared: each group of them
is joined through a trie of its ordered sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import blocks as B
from tallyspark.llm.components import connected_components
from tallyspark.llm.fingerprints import mix, window_fingerprints, within, words
from tallyspark.llm.memory import return_free_memory
from tallyspark.llm.repeats import is_in
from tallyspark.session import checkpoint_root, new_work_dir

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SETS = "id long, n_shingles long, signature long, front array<long>, tokens binary"


def shingle_sets(texts: B.Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text."""
    _, _, values, ends = words(LOWER[texts.data], texts.ends)
    prints = window_fingerprints(values, size)
    room = within(ends, len(values), size)
    sets, start = [], 0
    for end in ends:
        if 0 < end - start < size:  # too short for a window: all its words are one shingle
            whole = window_fingerprints(values[start:end], end - start)
            sets.append(mix(whole + np.uint64(end - start)))
        else:
            sets.append(np.unique(prints[start:end][room[start:end][:len(prints) - start]]))
        start = end
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mix(np.array([s.size], np.uint64) + mix(s).sum())[0] for s in sets], np.uint64)


def count_class(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """0 for a shingle of one set, else a number that grows with its sets."""
    kinds, back = np.unique(keys, return_inverse=True)
    totals = np.bincount(back, weights=counts)
    return np.minimum(8 * np.log2(totals), 255).astype(np.uint8)[back]


class Trie:
    """Ordered token sets with shared beginnings stored once.

    ``link(number, tokens, size)`` adds a set and returns earlier sets that are
    similar enough, at most one for each group of sets already linked.  A
    subtree is left out when its set sizes or the tokens still to come can't
    reach the overlap needed, or when all its sets are linked to this one.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.root = {"next": {}}
        self.group: dict[int, int] = {}

    def find(self, n: int) -> int:
        while self.group[n] != n:
            self.group[n] = self.group[self.group[n]]
            n = self.group[n]
        return n

    def reaches(self, overlap: int, total: int) -> bool:
        return 100 * overlap >= self.percent * (total - overlap)

    def link(self, number: int, tokens: np.ndarray, size: int) -> list[int]:
        self.group.setdefault(number, number)
        links, own = [], self.find(number)
        stack = [(self.root, 0)]
        while stack:
            above, overlap = stack.pop()
            for node in above["next"].values():
                if (100 * node["most"] < self.percent * size or self.percent * node["least"] > 100 * size
                        or not node["mixed"] and self.find(node["member"]) == own):
                    continue
                shared = overlap + int(is_in(node["tokens"], tokens).sum())
                to_come = len(tokens) - int(np.searchsorted(tokens, node["tokens"][-1], "right"))
                best = min(max(node["depth"] + to_come, node["least"]), node["most"])
                if not self.reaches(shared + min(to_come, best - node["depth"]), size + best):
                    continue
                for other, other_size in node["sets"]:
                    if self.find(other) != own and self.reaches(shared, size + other_size):
                        links.append(other)
                        self.group[own] = own = self.find(other)
                stack.append((node, shared))
        self._add(number, tokens, size)
        return links

    def _add(self, number: int, tokens: np.ndarray, size: int) -> None:
        node, at = self.root, 0
        while at < len(tokens):
            child = node["next"].get(int(tokens[at]))
            if child is None:
                child = {"tokens": tokens[at:], "depth": len(tokens), "next": {}, "sets": [], "most": size,
                         "least": size, "member": number, "mixed": False}
                node["next"][int(tokens[at])] = child
            run = child["tokens"]
            n = min(len(run), len(tokens) - at)
            same = run[:n] == tokens[at:at + n]
            n = n if same.all() else int(same.argmin())
            if n < len(run):  # split: the child keeps the shared beginning
                rest = child | {"tokens": run[n:]}
                child |= {"tokens": run[:n], "depth": at + n, "next": {int(run[n]): rest}, "sets": []}
            child["most"], child["least"] = max(child["most"], size), min(child["least"], size)
            child["mixed"] = child["mixed"] or self.find(child["member"]) != self.find(number)
            node, at = child, at + n
        node["sets"].append((number, size))


def _set_rows(blocks: B.Blocks, size: int, percent: int) -> DataFrame:
    """One row per document; copies of an earlier set carry no tokens."""
    bits = np.uint64(64 - min(56, blocks.n_bytes.bit_length() + 10))
    id_column = blocks.id_column

    def first_ids(texts: B.Texts) -> tuple[np.ndarray, np.ndarray]:
        kinds, first = np.unique(signatures(shingle_sets(texts, size)), return_index=True)
        return kinds, texts.ids[first]

    def distinct(texts: B.Texts, copies: np.ndarray):
        sets = shingle_sets(texts, size)
        marks = signatures(sets)
        _, first, kind = np.unique(marks, return_index=True, return_inverse=True)
        return sets, marks, (first[kind] == np.arange(len(sets))) & (copies[kind] == 0)

    def shingle_counts(texts: B.Texts, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets, _, new = distinct(texts, copies)
        mine = [s for s, n in zip(sets, new) if n]
        return np.unique(np.concatenate([np.empty(0, np.uint64), *mine]) >> bits << bits, return_counts=True)

    def rows(texts: B.Texts, copies: np.ndarray, classes: np.ndarray) -> pa.Table:
        sets, marks, new = distinct(texts, copies)
        keys = np.unique(np.concatenate([np.empty(0, np.uint64),
                                         *[s for s, n in zip(sets, new) if n]]) >> bits << bits)
        fronts, tokens = [], []
        for prints, fresh in zip(sets, new):
            fronts.append([])
            tokens.append(None)
            if fresh and len(prints):
                rank = classes[np.searchsorted(keys, prints >> bits << bits)].astype(np.uint64)
                shared = np.sort(rank[rank > 0] << np.uint64(56) | prints[rank > 0] >> np.uint64(8))
                front = len(prints) + percent * len(prints) // -100 + 1 - int((rank == 0).sum())
                if front > 0 and len(shared):
                    fronts[-1] = shared[:front].view(np.int64)
                    tokens[-1] = B.pack_sorted(shared)
        return pa.Table.from_arrays([
            texts.rows[id_column].combine_chunks().cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()), pa.array(marks.view(np.int64)),
            pa.array(fronts, pa.list_(pa.int64())), pa.array(tokens, pa.binary())],
            ["id", "n_shingles", "signature", "front", "tokens"])

    signature_ranges, shingle_ranges = blocks.ranges(0.001), blocks.ranges(0.2)
    copies = B.compared(B.sent_keys(blocks, [], first_ids, signature_ranges), B.first_elsewhere).checkpoint()
    classes = B.compared(B.sent_keys(blocks, [copies], shingle_counts, shingle_ranges), count_class)
    return B.with_answers(blocks, [copies, classes], rows, SETS)


def _links(spark: SparkSession, sets: DataFrame, percent: int, task_tokens: int) -> DataFrame:
    """Links (a, b) that join every pair of similar distinct sets, directly or over others."""
    front = sets.where("id is not null and size(front) > 0").select("id", F.explode("front").alias("token"))
    heads = front.groupBy("token").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(front.join(heads, "token").select(F.col("id").alias("a"), F.col("head").alias("b")))
    near = near.union(near.select("root", "root").distinct()).toDF("id", "near")
    rows = sets.where("tokens is not null").select("id", "n_shingles", "tokens").join(near, "id")
    # A group too large for one task is cut into parts, and each pair of parts gets a task.
    parts = rows.groupBy("near").agg(F.ceil(F.sum("n_shingles") / task_tokens).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    rows = rows.join(parts, "near").select("id", "n_shingles", "tokens", "near", F.explode(pairs).alias("pair"))

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_shingles", "ascending"), ("id", "ascending")])
        trie, links = Trie(percent), []
        ids = table["id"].to_pylist()
        for k, (size, tokens) in enumerate(zip(table["n_shingles"].to_pylist(), table["tokens"].to_pylist())):
            links += [(ids[k], ids[other]) for other in trie.link(k, B.unpack_sorted(tokens, np.uint64), size)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    def join(table: pa.Table) -> pa.Table:
        made = linked(table)
        if table.num_rows > 1000:  # most groups are tiny
            return_free_memory()
        return made

    return rows.groupBy("near", "pair").applyInArrow(join, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80, task_tokens: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Texts are lower-cased (A-Z) and cut at ASCII white space.  A set holds the
    distinct runs of ``shingle_words`` words; a shorter text is one shingle.
    Returns one row per document: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links.

    A text that is null or has no words has no shingles and links with nothing;
    a row without an id takes the component of its copies, or none; rows that share an id are each placed by their own text.
    """
    checkpoint_root(spark)
    blocks = B.write_blocks(spark, docs.select(id_column, text_column), id_column, text_column)
    stored = f"{new_work_dir(spark, 'shingle-sets')}/sets"
    _set_rows(blocks, shingle_words, percent).write.parquet(stored)
    sets = spark.read.parquet(stored)
    roots = connected_components(_links(spark, sets, percent, task_tokens))
    full = sets.where("n_shingles > 0 and id is not null")
    heads = full.groupBy("signature").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    head = F.when(F.col("n_shingles") > 0, F.coalesce("head", "id")).otherwise(F.col("id"))
    return (sets.select("id", "n_shingles", "signature").join(heads.drop("n"), "signature", "left")
            .select("id", "n_shingles", head.alias("node")).join(roots, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("root", "node").alias("component_id")))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by sets of three-word shingles at a similarity of 0.9."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(spark, docs, shingle_words=3, percent=90)
