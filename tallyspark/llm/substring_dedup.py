"""Remove passages of words that repeat an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.blocks import Texts, write_blocks
from tallyspark.llm.fingerprints import words
from tallyspark.llm.repeats import Search, mark_repeats

MADE = ("kept", "n_words", "n_removed")


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return words(texts.data, texts.ends)[2:]


def join_words(texts: Texts, keep: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The kept words of each text joined by one space, and how many there are."""
    first, last, _, ends = words(texts.data, texts.ends)
    text = np.searchsorted(ends, np.flatnonzero(keep), side="right")
    first, last = first[keep], last[keep]
    spaced = np.zeros(len(first), np.int64)
    spaced[:-1] = text[1:] == text[:-1]
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[first] += 1
    inside[last] -= 1
    stops = np.cumsum(last - first + spaced)
    out = np.full(stops[-1] if len(stops) else 0, 0x20, np.uint8)
    letters = np.ones(len(out), bool)
    letters[stops[spaced > 0] - 1] = False
    out[letters] = texts.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    counts = np.searchsorted(text, np.arange(len(ends) + 1))
    offsets = np.concatenate([[0], stops])[counts].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(ends), [
        None, pa.py_buffer(offsets), pa.py_buffer(out)]), np.diff(counts)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", window: int = 13) -> DataFrame:
    """Remove each word covered by a ``window``-word run that a smaller id also has.

    Words are runs of anything but ASCII white space.  Runs of words are hashed
    only at difference-cover positions; a run shared by two documents shares an
    aligned anchor there, around which the full windows are compared.  Windows
    are judged on the input, not on what is left.  Returns the other columns
    with ``kept`` (the remaining words joined by one space), ``n_words`` and
    ``n_removed``.

    A null text has no words; texts shorter than a window stay whole; a null id
    sorts last; repeats inside one text stay; input columns named like a result
    column are dropped.
    """
    docs = docs.drop(*[c for c in MADE if c not in (id_column, text_column)])
    keep = [f for f in docs.schema if f.name != text_column]
    schema = T.StructType([*keep, T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def result(texts: Texts, covered: np.ndarray) -> pa.Table:
        kept, left = join_words(texts, ~covered)
        n_words = np.diff(words(texts.data, texts.ends)[3], prepend=0)
        table = texts.rows.drop_columns([text_column])
        for name, column in (("kept", kept), ("n_words", pa.array(n_words, pa.int64())),
                             ("n_removed", pa.array(n_words - left, pa.int64()))):
            table = table.append_column(name, column)
        return table

    blocks = write_blocks(spark, docs, id_column, text_column)
    return mark_repeats(blocks, Search(_words, window, within_document=False), result, schema)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what stays once 13-word runs of earlier documents are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(spark, docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
