"""Line parsing rules on hand-built lines, including malformed ones."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from masterymap.operators import activity

T0 = datetime.datetime(2026, 3, 1)

# Made-up export lines for the test, well-formed and malformed.
LINES = [
    ("wrong", "7_s_1,2,2", True, [1, 2, 2]),
    ("wrong", "7_s_1,2,", True, [1, 2]),
    ("wrong", "7_s_1, 2 ,3 ", True, [1, 2, 3]),
    ("wrong", "7_s_5_extra", True, [5]),
    ("wrong", "-5_s_-3", True, [-3]),
    ("wrong", "7_s_,", True, []),
    ("wrong", "7_s_,,,", True, []),
    ("wrong", "7_s_2147483647,-2147483648", True, [2147483647, -2147483648]),
    ("wrong", "7_s_0000000000001", True, [1]),
    ("finish", "7_s_", False, None),
    ("finish", "7_s", False, None),
    ("finish", "", False, None),
    ("finish", "7_s_1,,2", False, None),
    ("finish", "7_s_,1", False, None),
    ("finish", "7_s_1.0", False, None),
    ("finish", "7_s_2147483648", False, None),
    ("finish", "7_s_1 2", False, None),
    ("finish", "7_s_1-2", False, None),
    ("finish", "7_s_-", False, None),
    ("finish", "7_s_+1", False, None),
    ("finish", "7_s_١", False, None),
    ("finish", "7_s_1,2, ", False, None),
    ("collect", "x_s_1", False, None),
    ("collect", " 7_s_1", False, None),
    ("collect", "9999999999_s_1", False, None),
    ("collect", "7\n_s_1", False, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(kind, line, T0) for kind, line, _, _ in LINES]
    return spark.createDataFrame(rows, "kind string, line string, dumped_at timestamp_ntz")


def test_parse_accepts_and_rejects_whole_lines(lines):
    parsed = {r["line"]: r for r in activity.parse_lines(lines).collect()}
    for kind, line, ok, ids in LINES:
        row = parsed[line]
        assert (row["reason"] is None) == ok, line
        if ok:
            assert list(row["question_ids"]) == ids, line


def test_parse_activity_counts_every_occurrence(lines):
    answers = activity.parse_activity(lines).collect()
    want = sum(len(ids) for _, _, ok, ids in LINES if ok)
    assert len(answers) == want
    assert sum(1 for r in answers if r["question_id"] == 2) == 4


def test_quarantine_lists_rejected_lines(lines):
    rejected = activity.quarantine(lines).collect()
    assert sorted(r["line"] for r in rejected) == sorted(
        line for _, line, ok, _ in LINES if not ok
    )
    assert all(r["reason"] for r in rejected)


def test_strict_parse_fails_on_malformed_line(lines):
    with pytest.raises((PySparkException, CapturedException, Exception)) as err:
        activity.parse_activity(lines, on_error="fail").collect()
    assert "malformed activity line" in str(err.value)


def test_strict_parse_passes_clean_lines(spark, lines):
    clean = lines.where("line in ('7_s_1,2,2', '7_s_,')")
    assert activity.parse_activity(clean, on_error="fail").count() == 3


def test_user_wrong_rate_ignores_bookmarks(spark):
    # Made-up lines: 81 wrong ids, 1 finished, 4 bookmarked for one learner.
    wrong = ",".join(str(i) for i in range(1, 82)) + " "
    rows = [
        ("wrong", f"5_a_{wrong}", T0),
        ("finish", "5_a_1", T0),
        ("collect", "5_a_1,2,3,4", T0),
        ("collect", "6_a_9", T0),
    ]
    lines = spark.createDataFrame(rows, "kind string, line string, dumped_at timestamp_ntz")
    got = {r["user_id"]: r for r in activity.user_wrong_rate(lines).collect()}
    assert got[5]["wrong_rate"] == pytest.approx(81 / 82)
    assert got[5]["n_collect"] == 4
    assert got[6]["wrong_rate"] is None
