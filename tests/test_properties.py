"""Properties of the weak-points computation on generated activity."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from masterymap.operators import activity, mastery

T0 = datetime.datetime(2026, 3, 1)
CATALOG = "question_id int, points array<int>, subject int, year int, area int"
SCHEMA = "kind string, line string, dumped_at timestamp_ntz"

# Made-up activity: learners 1-3 answering questions 1-6 of a tiny catalog.
line_st = st.tuples(
    st.sampled_from(["finish", "wrong", "collect"]),
    st.integers(1, 3),
    st.lists(st.integers(1, 7), min_size=1, max_size=6),
)

SLOW = settings(max_examples=5, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _catalog(spark):
    rows = [(q, [1, 10 + q % 2, 100 + q % 3], 1, 2020, 1) for q in range(1, 7)]
    return spark.createDataFrame(rows, CATALOG)


def _weak(spark, rows, threshold=0.3):
    lines = spark.createDataFrame(
        [(k, f"{u}_s_{','.join(map(str, ids))}", T0) for k, u, ids in rows], SCHEMA
    )
    scored = activity.scored_answers(activity.parse_activity(lines), _catalog(spark))
    return sorted(mastery.weak_points(scored, threshold).collect())


@SLOW
@given(st.lists(line_st, min_size=1, max_size=8), st.randoms())
def test_line_order_and_splitting_do_not_matter(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    split = []
    for kind, user, ids in shuffled:
        cut = rnd.randint(1, len(ids))
        split.append((kind, user, ids[:cut]))
        if ids[cut:]:
            split.append((kind, user, ids[cut:]))
    assert _weak(spark, rows) == _weak(spark, split)


@SLOW
@given(st.lists(line_st, min_size=1, max_size=8), st.floats(0.3, 0.9))
def test_raising_the_threshold_only_removes_rows(spark, rows, higher):
    low = set(_weak(spark, rows, 0.3))
    high = set(_weak(spark, rows, higher))
    assert high <= low
    assert all(r["wrong_rate"] > higher for r in high)
