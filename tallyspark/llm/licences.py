"""Find licence notices: by fixed phrases, and by word sets close to known notices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

# Words that tell a licence from others with a similar notice; a match holds all of them.
TELLING = {"apache": "apache", "bsd": "redistribution binary", "cc-by-nc": "cc nc", "gpl": "gnu public", "mit": "mit",
           "mpl": "mozilla"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """Lower-cased words (ASCII letters, digits, all beyond ASCII), each between two spaces."""
    words = F.regexp_replace(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in spaced words, and its first and last word index."""
    sought, apart = f" {phrase} ", f" {phrase} ".replace(" ", "  ")[1:-1]
    doubled = F.replace(words, F.lit(" "), F.lit("  "))
    count = (F.length(doubled) - F.length(F.replace(doubled, F.lit(apart), F.lit("")))) / len(apart)
    first = F.locate(sought, words)
    last = F.length(words) - F.locate(sought[::-1], F.reverse(words)) - len(sought) + 2
    index = lambda at: (spaces(F.substring(words, F.lit(1), at)) - 1).cast("long")
    found = F.contains(words, F.lit(sought))
    return (F.when(found, count.cast("long")).otherwise(F.lit(0)), F.when(found, index(first)),
            F.when(found, index(last)))


def notice_matches(docs: DataFrame, id_column: str, text_column: str, notices: Mapping[str, str],
                   telling: Mapping[str, str], percent: int) -> DataFrame:
    """(id, label, share) for every block holding ``percent`` of a notice's distinct words,
    and all of its telling ones.

    Blocks are lines and, for notices that go on over line breaks, overlapping runs
    of words twice as long as the longest notice.  A join of word sets: words of the
    notices are ordered by how many blocks hold them, rarest first.  A block that
    holds enough of a notice shares one of its first words, which is what blocks are
    matched on; the places of that word in both sets bound what they can still share.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    as_map = lambda pairs: F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair]).cast("map<string,string>")
    in_order = lambda text: F.split(F.trim(spaced_words(text)), " ")
    sets = spark.range(1).select(F.explode(as_map(notices)).alias("label", "text")).select(
        "label", F.array_distinct(in_order(F.col("text"))).alias("words"), F.size(in_order(F.col("text"))).alias("length"))
    need = F.ceil(F.size("words") * percent / 100).cast("int")
    known, least, longest, each = sets.select(
        F.array_distinct(F.flatten(F.collect_list("words"))), F.min(need), F.max("length"), F.collect_list("words")).first()
    known, longest = F.lit(known or []).cast("array<string>"), longest or 1
    # A text without enough words of any notice has no block with enough.  The arrays of
    # one element have their element worked out once, not again for each use.
    able = F.exists(F.array(F.array_intersect(known, in_order(F.col(text_column)))), lambda seen: F.exists(
        F.lit(each or []).cast("array<array<string>>"),
        lambda words: F.size(F.array_intersect(seen, words)) >= F.ceil(F.size(words) * percent / 100)))
    runs = F.flatten(F.transform(F.array(in_order(F.col(text_column))), lambda words: F.transform(
        F.sequence(F.lit(1), F.size(words), F.lit(-(-longest // 2))), lambda k: F.slice(words, k, 2 * longest))))
    lines = F.transform(F.split(text_column, "\n"), in_order)
    blocks = docs.where(able).select(F.col(id_column).alias("id"), F.posexplode(F.concat(lines, runs)).alias("block", "words"))
    # Only words of the notices can be shared, so a block's set keeps no others.
    held = blocks.select("id", "block", F.array_intersect(known, "words").alias("held")).where(
        F.size("held") >= (least or 1)).checkpoint()
    counts = held.select(F.explode("held").alias("word")).groupBy("word").count()
    order = F.lit([r.word for r in counts.orderBy("count", "word").collect()]).cast("array<string>")
    must = F.array_intersect("words", in_order(F.coalesce(F.element_at(as_map(telling), F.col("label")), F.lit(""))))
    ranked = sets.select("label", must.alias("must"), F.array_intersect(order, "words").alias("shared"), F.size("words").alias("size"),
                         need.alias("need"))
    # A word that no block holds would come first in the order: it only uses up the front.
    index = ranked.select("label", "must", "shared", "size", "need", F.posexplode("shared").alias("i", "word")).where(
        F.col("i") <= F.size("shared") - F.col("need"))
    front = held.select("id", "block", F.array_intersect(order, "held").alias("held")).select(
        "id", "block", "held", F.posexplode("held").alias("j", "word"))
    room = F.least(F.size("shared") - F.col("i"), F.size("held") - F.col("j"))
    share = F.size(F.array_intersect("shared", "held")) / F.col("size")
    return (front.join(F.broadcast(index), "word").where((room >= F.col("need")) & (F.size(F.array_except("must", "held")) == 0))
            .select("id", "label", share.alias("share")).where(F.col("share") * 100 >= percent))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  telling: Mapping[str, str] = TELLING, percent: int = 80) -> DataFrame:
    """Licence labels of every document.

    ``n_base`` counts the places where the words of a phrase stand in a row,
    ``first_word`` and ``last_word`` are the first and last of their starts, and
    ``base_labels`` names them.  ``labels`` adds those of notices of which a line,
    or a short run of words over line breaks, holds ``percent`` of the words and
    all that ``telling`` gives for the label; ``score`` is the largest share found, 1 for a
    phrase.  Labels are distinct, sorted and joined by commas.

    A null text has no words; a row without an id is matched like any other; the
    matches of rows that share an id are pooled; other columns are dropped.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = texts.select("id", spaced_words(F.col("text")).alias("words"))
    places = {p: phrase_places(F.col("words"), p) for p in phrases}
    found = F.filter(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(x)) for p, x in phrases.items()]),
                     lambda x: x.isNotNull())
    none = F.lit(None).cast("long")
    base = words.select(
        "id", F.when(F.col("words") == "  ", F.lit(0)).otherwise(spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        sum((p[0] for p in places.values()), F.lit(0)).cast("long").alias("n_base"),
        F.least(none, none, *[p[1] for p in places.values()]).alias("first_word"),
        F.greatest(none, none, *[p[2] for p in places.values()]).alias("last_word"),
        F.array_sort(F.array_distinct(found)).alias("base"))
    near = notice_matches(texts, "id", "text", notices, telling, percent).groupBy(F.col("id").alias("near_id")).agg(
        F.collect_set("label").alias("near"), F.max("share").alias("share"))
    empty = F.array().cast("array<string>")
    return base.join(near, F.col("id").eqNullSafe(F.col("near_id")), "left").select(
        F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("near", empty))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
