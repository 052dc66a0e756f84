"""Exact top-k inner-product search with vector-approximation files.

Vectors are rounded to whole numbers and kept in blocks, each with a coarse cell
per component.  Scanning the cells bounds every score from both sides; exact
vectors are then read from the highest bound down until the k-th best is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

BLOCK = "size int, ids binary, vectors binary"


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, rows of floor(scale * x)) for each vector size; unusable rows are left out."""
    flat = pc.floor(pc.multiply(pc.cast(pc.list_flatten(vectors), pa.float64()), float(scale)))
    bad = pc.fill_null(pc.invert(pc.is_finite(flat)), True).to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy()
    ends = np.cumsum(np.maximum(sizes, 0))
    spoilt = np.concatenate([[0], np.cumsum(bad)])
    usable = (sizes >= 0) & (spoilt[ends] == spoilt[ends - np.maximum(sizes, 0)]) & pc.is_valid(ids).to_numpy(
        zero_copy_only=False)
    values, numbers = pc.fill_null(flat, 0).to_numpy(), pc.fill_null(ids, 0).to_numpy()
    for size in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == size))
        yield numbers[rows], values[(ends[rows] - size)[:, None] + np.arange(size)].reshape(len(rows), size)


def best_of_block(queries, query_ids, vectors, ids, k: int, cell: int):
    """(query row, vector row, score) of each query's k best, ties to smaller ids."""
    low = np.floor(vectors / cell) * cell
    middle = queries @ low.T
    above, below = (np.maximum(queries, 0).sum(1) * cell)[:, None], (np.minimum(queries, 0).sum(1) * cell)[:, None]
    own = query_ids[:, None] == ids[None, :]
    for q in range(len(queries)):
        others = np.flatnonzero(~own[q])
        if not len(others):
            continue
        upper, lower = middle[q, others] + above[q], middle[q, others] + below[q]
        certain = np.partition(lower, -k)[-k] if len(others) > k else -np.inf
        # Every vector whose bound can still reach the k-th best, best bound first.
        read = others[upper >= certain]
        scores = vectors[read] @ queries[q]
        best = np.lexsort((ids[read], -scores))[:k]
        yield from ((q, read[b], scores[b]) for b in best)


def top_matches(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                k: int = 10, scale: int = 1024, cell: int = 16, block_rows: int = 8192) -> DataFrame:
    """Each query's k best other vectors: ``query_id``, ``rank``, the id and ``score``.

    Components become ``floor(scale * x)`` and a score is the exact whole inner
    product (components below 2**20 in size).  Ties go to the smaller id.  A
    vector never matches its own id or a vector of another length.  Rows with a
    null id, vector or component, or one that isn't finite, take no part.

    Blocks of queries meet blocks of vectors; nothing else is paired, and each
    pair of blocks hands on at most k rows per query.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                for ids, rows in whole_vectors(part.column(0), part.column(1), scale):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([rows.shape[1]], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                        pa.array([rows.tobytes()], pa.binary())], ["size", "ids", "vectors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = lambda name: np.frombuffer(row[name], np.float64).reshape(-1, row["size"]) if row["size"] \
                    else np.zeros((len(row[name.replace("vectors", "ids")]) // 8, 0))
                query_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                found = list(best_of_block(part("q_vectors"), query_ids, part("vectors"), ids, k, cell))
                yield pa.RecordBatch.from_arrays([
                    pa.array([query_ids[q] for q, _, _ in found], pa.int64()),
                    pa.array([ids[v] for _, v, _ in found], pa.int64()),
                    pa.array([int(s) for _, _, s in found], pa.int64())], ["query_id", "match", "score"])

    columns = [F.col(id_column).cast("long"), F.col(vector_column)]
    tasks = 1 + queries.count() // block_rows
    asked = queries.select(*columns).repartition(tasks).mapInArrow(blocks, BLOCK).toDF("q_size", "q_ids", "q_vectors")
    pairs = vectors.select(*columns).mapInArrow(blocks, BLOCK).crossJoin(asked).where("size = q_size")
    found = pairs.mapInArrow(search, "query_id long, match long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "match")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("match").alias(id_column), "score"))


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
