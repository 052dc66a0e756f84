"""Identify languages by adding up evidence: text, declared language, address, host.

Everything is a log-probability per language.  The text's comes from byte
trigrams learned on labelled documents.  How far to trust a declared language or
an address suffix, and what a host usually writes, is counted over all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.memory import return_free_memory
from tallyspark.session import checkpoint_root

CELLS = 1 << 15
#: Neighbouring trigrams overlap, so each counts as a part of a piece of evidence.
TEMPER = 0.25


def trigram_cells(text: str) -> np.ndarray:
    """A table cell for each three neighbouring bytes of the lower-cased letters."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letter = (data > 96) & (data < 123) | (data > 127)
    data = np.where(letter, data, np.uint8(32)).astype(np.uint32)
    three = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (three * np.uint32(2654435761) >> np.uint32(17))[letter[1:-1]]


def train(labelled: DataFrame, text_column: str, language_column: str, max_rows: int = 4000) -> dict[str, np.ndarray]:
    """Log-probabilities of trigram cells per language, from all different texts
    labelled with it or, if there are more, about ``max_rows`` of them, taken by a
    hash so that a run can be repeated.  So rare languages are learned as well."""
    rows = (labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"))
            .where("language is not null and text is not null").withColumn("mark", F.xxhash64("text", "language")))
    # Copies share a mark and count once; marks are spread evenly over all long integers.
    sizes = rows.select("language", "mark").distinct().groupBy("language").count()
    rows = rows.join(F.broadcast(sizes), "language").where(
        (F.col("mark") / 2.0 ** 64 + 0.5) * F.col("count") <= max_rows).dropDuplicates(["mark"])

    def count(table: pa.Table) -> pa.Table:
        total = np.zeros(CELLS)
        for text in table["text"].to_pylist():
            total += np.bincount(trigram_cells(text), minlength=CELLS)
        return pa.table({"language": table["language"][:1], "cells": pa.array([total.tolist()])})

    counted = rows.groupBy("language").applyInArrow(count, "language string, cells array<double>").collect()
    return {r.language: np.log((np.array(r.cells) + 0.1) / (sum(r.cells) + 0.1 * CELLS))
            for r in sorted(counted, key=lambda r: r.language)}


def text_evidence(model: dict[str, np.ndarray], text: Column | str) -> Column:
    """One log-likelihood per language and a last one for "none of them", under
    which all trigrams are equally likely; null for a text without letters."""
    weights = np.stack([*model.values(), np.full(CELLS, -np.log(CELLS))], 1).astype(np.float32)

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            cells = trigram_cells(text or "")
            parts = range(0, len(cells), 1 << 16)
            out.append(sum(weights[cells[k:k + (1 << 16)]].sum(0, np.float64) for k in parts) * TEMPER
                       if len(cells) else None)
        return_free_memory()
        return pa.array(out, pa.list_(pa.float64()))

    return F.arrow_udf(score, "array<double>")(text)


def plus(*arrays: Column) -> Column:
    total = arrays[0]
    for more in arrays[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    return total


def shares(counts: Column, weight: float, base: Column) -> Column:
    """Counts smoothed towards ``base`` shares, as if ``weight`` more rows had those."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, base, lambda n, share: (n + weight * share) / (total + weight))


def log(array: Column) -> Column:
    return F.transform(array, lambda x: F.log(x))


def identify(rows: DataFrame, model: dict[str, np.ndarray], text: Column, declared: Column | None = None,
             suffix: Column | None = None, host: Column | None = None, domain: Column | None = None) -> DataFrame:
    """Add ``language`` and ``confidence`` to every row.

    Shares of languages are smoothed from all rows to address suffixes, domains
    and hosts in turn; a host's is the row's prior.  A declared language counts
    by how often rows whose text is in a language declare it.  Evidence that is
    null is left out.  ``language`` is null, with confidence 0, for a text
    without letters, and null where no language of the model is the best guess.
    Input columns named like these two are replaced.
    """
    checkpoint_root(rows.sparkSession)
    languages, n = list(model), len(model) + 1
    missing = F.lit(None).cast("string")
    rows = rows.drop("language", "confidence")
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own")
    keys = {"declared": declared, "suffix": suffix, "domain": domain, "host": host}
    seen = rows.select(own, text_evidence(model, text).alias("evidence"), *[
        (missing if c is None else c.cast("string")).alias(k) for k, c in keys.items()])

    ones = F.array(*[F.when(F.array_position("evidence", F.array_max("evidence")) == k + 1, 1.0).otherwise(0.0)
                     for k in range(n)])
    sums = F.array(*[F.sum(F.col("best")[k]) for k in range(n)])
    # Texts are read once more at the end, which is cheaper than storing them here.
    best = seen.where("evidence is not null").select(ones.alias("best"), *keys).checkpoint()
    even = F.array_repeat(F.lit(1.0 / n), n)
    overall = best.agg(F.coalesce(sums, F.array_repeat(F.lit(0.0), n)).alias("counts")).select(
        shares(F.transform("counts", lambda x: F.coalesce(x, F.lit(0.0))), 1.0, even).alias("prior")).first()[0]
    result = seen.withColumn("prior", F.lit(overall))
    for key in ("suffix", "domain", "host"):
        if keys[key] is not None:
            counts = best.where(F.col(key).isNotNull()).groupBy(key).agg(sums.alias("counts"))
            result = result.join(counts, key, "left").withColumn("prior", F.when(F.col("counts").isNotNull(), shares(
                F.col("counts"), 5.0, F.col("prior"))).otherwise(F.col("prior"))).drop("counts")
    claim = even
    if declared is not None:
        counts = best.where("declared is not null").groupBy("declared").agg(sums.alias("counts"))
        # P(declared | language) up to a factor that is the same for all languages.
        claim = F.coalesce(F.zip_with(shares(F.col("counts"), 1.0, F.lit(overall)), F.lit(overall), lambda p, q: p / q), even)
        result = result.join(counts, "declared", "left")
    total = result.select("own", "evidence", plus(F.col("evidence"), log(F.col("prior")), log(claim)).alias("total"))
    top = F.array_max("total")
    weight = F.aggregate("total", F.lit(0.0), lambda a, b: a + F.exp(b - top))
    names = F.lit([*languages, None]).cast("array<string>")
    return total.select("own.*", F.get(names, (F.array_position("total", top) - 1).cast("int")).alias("language"),
                        F.coalesce(1 / weight, F.lit(0.0)).alias("confidence"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", F.nullif(host, F.lit("")).alias("host"),
                         F.lower(F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1), F.lit(""))
                                 ).alias("declared"),
                         F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"))
    found = identify(pages, train(docs, "text", "lang"), F.col("text"), declared=F.col("declared"),
                     suffix=F.substring_index("host", ".", -1), domain=F.substring_index("host", ".", -2),
                     host=F.col("host"))
    return found.select("page_id", "url", "declared", "language", "confidence")


def known_language_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language that the labelled ones teach."""
    model = train(docs, "text", "lang")
    found = identify(docs, model, F.col("text"), host=F.col("source"))
    return found.where("language is not null").select(docs.columns)
