"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaves, ordered within their group.  Runs of ``fanout`` neighbours are
hashed together, level by level, to one root a group, and the groups' roots to
one for the whole dataset.  With a row, its proof and the root anyone can check
that the row belongs to the dataset unchanged.

The lower levels are built in pages of aligned leaves.  Above them pages exchange
roots as a butterfly: in each round a page meets its partners in the neighbouring
subtrees and hashes their common parent itself.  So when the root is known, every
page already holds its own upper proof, and nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir

PROOF = "array<struct<own:int,run:array<string>>>"


def leaf_digest(columns: dict[str, Column | str]) -> Column:
    """Lower-case hex SHA-256 of a row's values, each ``-`` if null, else its
    length in bytes, ``:`` and the value as text."""
    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns.values())), 256)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``position`` within the group, from 0, and the group's ``total``.

    Rows are sorted in ranges, so a group of any size is spread over many tasks.
    """
    part = F.shiftright("at", 33)  # the upper bits number the task, the lower its rows
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id()), "manifest-order").withColumn("part", part)
    whole = Window.partitionBy(group)
    runs = placed.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        group, "part", F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(runs, [group, "part"]).withColumn("position", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift")


def upper_proofs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Roots and proofs for ``nodes(tree, page, pages, root)``, page being 0 to pages - 1.

    In round r a subtree holds fanout**r pages.  Pages at the same place in
    neighbouring subtrees meet; where the last subtree is smaller, its pages also
    send their root to the places that it lacks.  Adds ``proof``: per level the
    run of digests and the place of the node's own among them.
    """
    state = nodes.withColumn("proof", F.array().cast(PROOF))
    most, size = nodes.agg(F.max("pages")).first()[0] or 0, 1
    while size < most:
        tree, place = F.floor(F.col("page") / size), F.col("page") % size
        open_ = F.col("pages") > size
        held = F.least(F.lit(size), F.col("pages") - tree * size)
        places = F.when(open_ & (tree % fanout > 0), F.sequence(place, F.lit(size - 1).cast("long"), held)).otherwise(F.array(place))
        sent = state.withColumns({
            "run": F.when(open_, F.floor(tree / fanout)).otherwise(-1), "digit": (tree % fanout).cast("int"),
            "home": place}).withColumn("place", F.explode(places))
        met = sent.groupBy("tree", "run", "place").agg(
            F.array_sort(F.collect_list(F.struct("digit", "root"))).alias("peers"),
            F.collect_list(F.when(F.col("home") == F.col("place"), F.struct(
                "page", "pages", "digit", "root", "proof"))).alias("members"))
        run = F.col("peers.root")
        state = met.select("tree", "run", run.alias("peers"), F.inline("members")).select(
            "tree", "page", "pages",
            F.when(F.col("run") < 0, F.col("root")).otherwise(F.sha2(F.array_join("peers", ""), 256)).alias("root"),
            F.when(F.col("run") < 0, F.col("proof")).otherwise(F.concat("proof", F.array(F.struct(
                F.col("digit").alias("own"), F.col("peers").alias("run"))))).cast(PROOF).alias("proof"))
        size *= fanout
    return state


def parents(digests: list[str], fanout: int) -> list[str]:
    return [sha256("".join(digests[k:k + fanout]).encode()).hexdigest() for k in range(0, len(digests), fanout)]


def page_levels(leaves: list[str], height: int | None, fanout: int) -> list[list[str]]:
    """All levels of a page: up to one node, or ``height`` levels up where more pages follow."""
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        levels.append(parents(levels[-1], fanout))
    return levels


def manifest(leaves: DataFrame, fanout: int = 3, page_height: int = 7) -> DataFrame:
    """Roots, proofs and a check for ``leaves(tree, key, leaf, found)``.

    Leaves are ordered by key in each tree, and trees by name, bytewise.  ``leaf``
    is the digest at the time of writing and ``found`` that of the copy to check.
    Returns key, leaf, subroot, root, ``proof_sha256`` (of the siblings' digests, level
    by level, left to right), ``folded_root`` (from ``found`` and the siblings) and
    ``verified``.  A page holds fanout**page_height leaves.

    ``tree``, ``leaf`` and ``found`` must not be null; a null key comes first; equal
    keys go by leaf, and repeated rows are leaves of their own.
    """
    size = fanout ** page_height
    placed = with_positions(leaves.withColumn("row", F.monotonically_increasing_id()), "tree", "key", "leaf", "row")
    pages = placed.withColumns({
        "page": F.floor(F.col("position") / size), "pages": F.ceil(F.col("total") / size)}).groupBy(
        "tree", "page", "pages").agg(F.array_sort(F.collect_list(F.struct("position", "key", "leaf", "found"))).alias("rows"))

    def roots(rows: pa.Array, pages_: pa.Array) -> pa.Array:
        return pa.array([page_levels(leaf.as_py(), page_height if n.as_py() > 1 else None, fanout)[-1][0]
                         for leaf, n in zip(rows, pages_)], pa.string())

    pages = stored(pages.withColumn("root", F.arrow_udf(roots, "string")("rows.leaf", "pages")), "manifest-pages")
    subtrees = stored(upper_proofs(pages.select("tree", "page", "pages", "root"), fanout), "manifest-proofs")
    groups = with_positions(subtrees.where("page = 0").select(F.lit("").alias("all"), "tree", F.col("root").alias("subroot")),
                            "all", "tree")
    top = upper_proofs(groups.select(F.col("all").alias("tree"), F.col("position").alias("page"),
                                     F.col("total").alias("pages"), F.col("subroot").alias("root")), fanout)
    top = groups.join(top.select(F.col("page").alias("position"), F.col("root").alias("top"), F.col("proof").alias("upper")),
                      "position").select("tree", "subroot", "top", "upper")
    proven = (pages.drop("root").join(subtrees.select("tree", "page", "proof"), ["tree", "page"]).join(top, "tree")
              .select("rows", "pages", "subroot", F.col("top").alias("root"), F.concat("proof", "upper").alias("upper")))
    key = leaves.schema["key"].dataType.simpleString()
    return proven.mapInArrow(
        lambda batches: check_pages(batches, fanout, page_height),
        f"key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def check_pages(batches: Iterator[pa.RecordBatch], fanout: int, page_height: int) -> Iterator[pa.RecordBatch]:
    """One row per leaf: the digest of its proof, and its copy folded up to the root."""
    for batch in batches:
        for k in range(batch.num_rows):
            page = {name: batch[name][k] for name in batch.schema.names}
            rows = page["rows"].values
            leaves, found = rows.field("leaf").to_pylist(), rows.field("found").to_pylist()
            levels = page_levels(leaves, page_height if page["pages"].as_py() > 1 else None, fanout)[:-1]
            above = [("".join(step["run"][:step["own"]]), "".join(step["run"][step["own"] + 1:]))
                     for step in page["upper"].as_py()]
            siblings_above = "".join(before + after for before, after in above)
            proofs, folded = [], []
            for at, digest in enumerate(found):
                path = []
                for level in levels:
                    start = at - at % fanout
                    path.append(("".join(level[start:at]), "".join(level[at + 1:start + fanout])))
                    at //= fanout
                proofs.append(sha256(("".join([s for pair in path for s in pair]) + siblings_above).encode()).hexdigest())
                for before, after in path + above:
                    digest = sha256((before + digest + after).encode()).hexdigest()
                folded.append(digest)
            root, n = page["root"].as_py(), len(leaves)
            yield pa.RecordBatch.from_arrays([
                rows.field("key"), rows.field("leaf"), pa.array([page["subroot"].as_py()] * n), pa.array([root] * n),
                pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])],
                ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def document_manifest(spark: SparkSession, docs: DataFrame, copy_text: str = "text") -> DataFrame:
    """The manifest of ``docs(doc_id, source, lang, n_chars, text)``, a tree for each source.

    ``copy_text`` names a column with the text as a copy of the dataset has it; rows
    whose copy differs don't verify.  Documents without a source form the first
    tree.  Other columns are dropped; see ``manifest`` for ids and repeated rows.
    """
    fields = {name: name for name in ("doc_id", "source", "lang", "n_chars", "text")}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree"),  # "-" sorts before "="
        F.col("doc_id").alias("key"), leaf_digest(fields).alias("leaf"),
        leaf_digest(fields | {"text": copy_text}).alias("found"))
    return manifest(stored(leaves, "manifest-leaves")).withColumnRenamed("key", "doc_id")
