"""From raw documents to token ids: a training corpus in five stages.

Documents in no known language go; one document of each near-duplicate group
stays; long strings that repeat earlier text are cut out; documents that give a
benchmark item away go; what is left is tokenised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bpe import Codec
from tallyspark.llm.decontamination import without_leaks
from tallyspark.llm.jaccard_join import near_duplicates
from tallyspark.llm.language import known_language_documents
from tallyspark.llm.suffix_dedup import remove_repeated_strings
from tallyspark.session import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return known_language_documents(spark, docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every near-duplicate group."""
    extra = near_duplicates(spark, docs, shingle_words=5, percent=80).where("component_id != doc_id")
    return docs.join(extra.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def no_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes or more that occur earlier, whole characters only."""
    kept = remove_repeated_strings(spark, docs, keep_characters=True)
    return (kept.withColumn("text", F.col("kept").cast("string"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return codec.encode_rows(docs.select("doc_id", "lang", "source", "text")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_strings", no_repeated_strings),
    ("decontamination", no_benchmark_leaks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each stores its result for the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
