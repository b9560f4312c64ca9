"""Problems closest to a test, against plain cosines of all pairs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from retainer.plans import learning_jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(*c).collect()]
    words = lambda *texts: Counter(w.lower() for t in texts for w in regex.findall(r"[\p{L}\p{Nd}]+", t or ""))
    tests = {i: words(*texts) for i, *texts in read("test", "id", "name", "intro")}
    for i, *texts in read("testquestion", "test_id", "value", "tag"):
        if i in tests:
            tests[i] += words(*texts)
    rows = read("problem", "id", "company_id", "is_visible", "is_private", "name", "task")
    offered = {i: words(*texts) for i, c, visible, private, *texts in rows if c is None and visible and not private}
    holders = Counter(w for text in offered.values() for w in text)
    vector = lambda text: {w: n * math.log(len(offered) / holders[w]) for w, n in text.items() if w in holders}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    vectors, want = {i: vector(t) for i, t in offered.items()}, defaultdict(dict)
    for i, text in tests.items():
        mine = vector(text)
        for p, other in vectors.items():
            if length(mine) and length(other):
                want[i][p] = sum(x * other.get(w, 0) for w, x in mine.items()) / length(mine) / length(other)
    found = defaultdict(list)
    for r in learning_jobs.problems_after_tests(spark, root).orderBy("test_id", "rank").collect():
        assert r["rank"] == len(found[r["test_id"]]) + 1 and r["score"] == pytest.approx(want[r["test_id"]][r["problem_id"]], abs=1e-6)
        found[r["test_id"]].append(r["score"])
    best = {i: sorted((s for s in scores.values() if s > 5e-7), reverse=True)[:5] for i, scores in want.items()}
    assert dict(found) == {i: pytest.approx(s, abs=1e-6) for i, s in best.items() if s}
