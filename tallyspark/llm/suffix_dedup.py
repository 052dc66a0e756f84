"""Remove long repeated byte strings, in the manner of a suffix array.

A suffix array sorts every suffix of the corpus and reads repeats off equal
neighbours.  Here only suffixes that can tie for ``min_bytes`` bytes are
sorted: strings at difference-cover positions are ranked first, and a suffix
without a repeated cover string nearby has no long tie.  The rest are sorted one
bucket of fingerprints at a time, so memory stays bounded by a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.blocks import Texts, write_blocks
from tallyspark.llm.repeats import Search, mark_repeats

MADE = ("kept", "n_bytes", "spans")


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.ends


def whole_characters(data: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Keep every character of which any byte is to stay."""
    if not len(data):
        return covered
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(covered, starts), np.diff(starts, append=len(data)))


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", min_bytes: int = 100,
                            keep_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a ``min_bytes`` string that also starts earlier.

    Earlier is a smaller id, or an earlier start in the same text.  Overlaps
    count; strings never cross texts and are judged on the input.  Returns the
    other columns with ``n_bytes``, ``kept`` (the remaining bytes) and ``spans``
    (start and end of each removed run).  With ``keep_characters`` a character
    goes only when all its bytes do, so that ``kept`` stays valid UTF-8.

    A null text counts as empty; texts shorter than ``min_bytes`` stay whole; a
    null id sorts last; input columns named like a result column are dropped.
    """
    docs = docs.drop(*[c for c in MADE if c not in (id_column, text_column)])
    keep = [f for f in docs.schema if f.name != text_column]
    schema = T.StructType([*keep, T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()),
                           T.StructField("spans", T.ArrayType(T.StructType([
                               T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])

    def result(texts: Texts, covered: np.ndarray) -> pa.Table:
        if keep_characters:
            covered = whole_characters(texts.data, covered)
        begins = np.concatenate([[0], texts.ends[:-1]])
        edge = np.zeros(len(covered) + 1, bool)
        edge[begins] = edge[texts.ends] = True
        before, after = np.concatenate([[False], covered]), np.concatenate([covered, [False]])
        starts = np.flatnonzero(after & (~before | edge))
        stops = np.flatnonzero(before & (~after | edge))
        text = np.searchsorted(texts.ends, starts, side="right")
        left = np.zeros(len(covered) + 1, np.int32)
        np.cumsum(~covered, dtype=np.int32, out=left[1:])
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(begins) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(starts - begins[text]), pa.array(stops - begins[text])],
                                       ["start", "end"]))
        kept = pa.Array.from_buffers(pa.binary(), len(begins), [
            None, pa.py_buffer(left[np.concatenate([[0], texts.ends])]),
            pa.py_buffer(texts.data[~covered])])
        table = texts.rows.drop_columns([text_column])
        for name, column in (("n_bytes", pa.array(texts.ends - begins)), ("kept", kept), ("spans", spans)):
            table = table.append_column(name, column)
        return table

    blocks = write_blocks(spark, docs, id_column, text_column)
    return mark_repeats(blocks, Search(_bytes, min_bytes, within_document=True), result, schema)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what stays once 100-byte strings that occur earlier are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_strings(spark, docs)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
