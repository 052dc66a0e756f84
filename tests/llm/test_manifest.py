"""Merkle manifests against a plain recursive version."""

from hashlib import sha256

import pytest

from tallyspark.llm.manifest import document_manifest, manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests, fanout=3):
    """The root and, for each digest, its runs and its place in them."""
    paths, members = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [digests[k:k + fanout] for k in range(0, len(digests), fanout)]
        for k, under in enumerate(members):
            for leaf_number in under:
                paths[leaf_number].append((runs[k // fanout], k % fanout))
        members = [sum(members[k:k + fanout], []) for k in range(0, len(members), fanout)]
        digests = [digest(*run) for run in runs]
    return digests[0], paths


def expected(rows, copies):
    """rows: (group, key, leaf) with distinct keys; copies: key -> digest found."""
    groups = sorted({g for g, _, _ in rows})
    own = {g: sorted((k, l) for h, k, l in rows if h == g) for g in groups}
    trees = {g: tree([l for _, l in own[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    out = {}
    for g, upper in zip(groups, above):
        for (key, leaf_), path in zip(own[g], trees[g][1]):
            steps = path + upper
            siblings = digest(*(d for run, at in steps for k, d in enumerate(run) if k != at))
            now = copies[key]
            for run, at in steps:
                now = digest(*run[:at], now, *run[at + 1:])
            out[key] = (leaf_, trees[g][0], root, siblings, now, now == root)
    return out


@pytest.mark.parametrize("height", [1, 2, 7])
@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 3, 4], [29, 1, 10, 82], [5] * 11, [100]])
def test_matches_plain_version(spark, sizes, height):
    rows = [(f"g{g:02}", g * 1000 + k * 7 % 997, digest(str((g, k)))) for g, n in enumerate(sizes) for k in range(n)]
    copies = {key: leaf_ if key % 3 else digest(leaf_) for _, key, leaf_ in rows}
    leaves = spark.createDataFrame([(*r, copies[r[1]]) for r in rows], "tree string, key long, leaf string, found string")
    got = {r.key: tuple(r)[1:] for r in manifest(leaves.repartition(3), page_height=height).collect()}
    assert got == expected(rows, copies)


def test_documents(spark):
    # Made-up rows: no source, an empty one, characters of several bytes, repeated rows, a clashing column.
    rows = [(1, None, "en", 3, "a\nb"), (2, "", None, None, None), (3, "é", "fr", 1, "é"), (4, "z", "", 0, ""), (5, "é", "fr", 2, "\n\n")]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "replace(text, '\n', '') as copy", "'x' as root", "1 as page")
    got = {r.doc_id: tuple(r)[1:] for r in document_manifest(spark, docs, "copy").collect()}
    name = lambda source: "-" if source is None else "=" + source
    copies = {r[0]: leaf((*r[:4], r[4] and r[4].replace("\n", ""))) for r in rows}
    assert got == expected([(name(r[1]), r[0], leaf(r)) for r in rows], copies)
    assert {k for k, r in got.items() if r[-1]} == {2, 3, 4}


def test_odd_rows(spark):
    rows = [(None, "s", None, None, None), (7, "s", "en", 1, "x"), (7, "s", "en", 1, "x"), (7, "s", "en", 1, "y")]
    got = document_manifest(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert document_manifest(spark, spark.createDataFrame([], COLUMNS)).count() == 0
