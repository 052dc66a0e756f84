"""Top matches against a full scan."""

import math
import random

from tallyspark.llm.vector_search import top_matches


def test_matches_equal_a_full_scan(spark):
    draw = random.Random(1)
    rows = [(i, [draw.choice([0.5, -0.25, draw.gauss(0, 1)]) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(40)]  # ties
    odd = [(2000, None), (2001, [1.0, None, 0.0]), (2002, [math.nan] * 6), (None, [9.0] * 6),
           (2003, [math.inf] * 6), (2004, [3.0]), (2005, [2.0]), (2006, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    got = {}
    for r in top_matches(frame, frame.where("vec_id % 50 = 0 or vec_id > 2000"), k=5, block_rows=64).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in frame.collect()
             if r.vec_id is not None and r.vec_id < 2000}
    for q in [i for i in exact if i % 50 == 0]:
        best = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == {2004: [(1, 2005, 3072 * 2048)], 2005: [(1, 2004, 3072 * 2048)]}
    assert top_matches(frame.limit(0), frame.limit(0)).count() == 0
