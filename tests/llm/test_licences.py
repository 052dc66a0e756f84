"""Licence labels against plain loops over words."""

import re

from tallyspark.llm.licences import NOTICES, PHRASES, TELLING, scan_licences

TEXTS = [
    "MIT License MIT license", "the Apache\nLicense; general public license general public licensed", None, "", "--",
    "Released under the MIT Licence", "licensed UNDER the work GNU general License public, version 3",
    "summit license émit license mit  license", "Licensed under CC BY-NC 4.0.\nx", "under the License the under",
    "License apache the under licensed\nversion", "public license of the Mozilla terms: subject to source code form is",
] + [f"the plain text {k} under the version of this work" for k in range(20)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


LONGEST = max(len(words(notice)) for notice in NOTICES.values())


def brute(text):
    w = words(text)
    at = [(k, label) for p, label in PHRASES.items() for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
    labels, share = {x for _, x in at}, 0.0
    for label, notice in NOTICES.items():
        runs = [w[k:k + 2 * LONGEST] for k in range(0, len(w), (LONGEST + 1) // 2)]
        for block in [words(line) for line in (text or "").split("\n")] + runs:
            part = len(set(words(notice)) & set(block)) / len(set(words(notice)))
            if part >= 0.8 and set(words(TELLING[label])) <= set(block):
                labels, share = labels | {label}, max(share, part)
    return (len(w), len(at), min(at)[0] if at else None, max(at)[0] if at else None,
            ",".join(sorted({x for _, x in at})), ",".join(sorted(labels)), 1.0 if at else share)


def test_labels_match_plain_loops(spark):
    rows = [(k if k else None, t, "x") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in scan_licences(docs).collect()}
    assert got == {k: brute(t) for k, t, _ in rows}


def test_similar_notices_keep_their_own_label(spark):
    # Sentences made up for the test.
    rows = [("Released under the Apache License.", "apache"), ("Licensed under CC BY 4.0", ""),
            ("It was released in May under the name Blue, and the band lost its license.", ""),
            ("Released under the MIT licence.", "mit"), ("Licensed under CC BY-NC 3.0", "cc-by-nc")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, label string")
    assert {r.doc_id: r.labels for r in scan_licences(docs).collect()} == {k: label for k, (_, label) in enumerate(rows)}


def test_notices_wrapped_over_lines(spark):
    rows = []
    for k, (label, notice) in enumerate(NOTICES.items()):
        for width in (1, 3, 10):
            parts = notice.split()
            wrapped = "\n * ".join(" ".join(parts[i:i + width]) for i in range(0, len(parts), width))
            rows += [(100 * k + 10 * width + before, "filler " * before + wrapped + "\nmore", label) for before in (0, 5, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = {r.doc_id: (r.labels, r.score) for r in scan_licences(docs).collect()}
    assert got == {k: (label, 1.0) for k, _, label in rows}


def test_empty_table_and_no_notices(spark):
    docs = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    assert scan_licences(docs.limit(0)).count() == 0
    assert scan_licences(docs, notices={}).first().labels == "mit"
