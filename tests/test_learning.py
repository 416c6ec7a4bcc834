"""Difficulty, knowledge and likeness on small made-up answers."""

import math
import os

import numpy as np

from masterymap.operators import learning, likeness
from masterymap.plans import likeness_queries
from tests.compare import duckdb_rows

ANSWERS = "kind string, user_id int, question_id int"
SCORED = "kind string, user_id int, subject int, year int, area int, point_id int, dumped_at timestamp_ntz"


def test_difficulties_maximise_the_likelihood(spark):
    rng = np.random.default_rng(5)
    ability, difficulty = rng.normal(size=40), rng.normal(size=25) + 1
    rows = []
    for u in range(40):
        # Strong learners get the hard questions, which hides how hard they are.
        for q in rng.integers(0, 25, 15) if u % 3 else np.argsort(difficulty)[-8:]:
            missed = rng.random() < 1 / (1 + math.exp(ability[u] - difficulty[q]))
            rows.append(("wrong" if missed else "finish", u, int(q)))
    rows += [("finish", 99, 7)] * 30 + [("collect", 1, 3)]
    found = {r.question_id: r for r in learning.difficulty_scale(spark.createDataFrame(rows, ANSWERS)).collect()}

    users = sorted({u for k, u, _ in rows if k != "collect"})
    items = sorted(found)
    u, q, w = (np.array(x) for x in zip(*((users.index(u), items.index(q), k == "wrong") for k, u, q in rows if k != "collect")))
    a, d = np.zeros(len(users)), np.zeros(len(items))
    for _ in range(6000):  # plain gradient ascent
        left = w - 1 / (1 + np.exp(a[u] - d[q]))
        a, d = a + 0.05 * (-np.bincount(u, left) - a), d + 0.05 * (np.bincount(q, left) - (d - d.mean()))
    for i, x in zip(items, d):
        assert abs(found[i].adjusted_rate - 1 / (1 + math.exp(-x))) < 1e-4
        assert found[i].n_finish + found[i].n_wrong == (q == items.index(i)).sum()
    summed = learning.difficulty_scale(learning.answer_sums(spark.createDataFrame(rows, ANSWERS)))
    for r in summed.collect():
        assert abs(r.adjusted_rate - found[r.question_id].adjusted_rate) < 1e-9
    assert learning.difficulty_scale(spark.createDataFrame([], ANSWERS)).count() == 0


def test_knowledge_follows_every_answer(spark):
    rng = np.random.default_rng(2)
    rows, want = [], {}
    for user in range(12):
        moments = sorted(rng.integers(0, 5_000_000, 1 + 4 * user).tolist())
        p, n = 0.3, 0
        for at in moments:
            kinds = ["wrong"] * int(rng.integers(0, 3)) + ["finish"] * int(rng.integers(0, 3))
            time = np.datetime64("2026-03-01") + np.timedelta64(at, "s")
            rows += [(k, user, 1, 2018, 5, 100, time.item()) for k in kinds]
            for k in kinds:
                known, unknown = (0.1, 0.75) if k == "wrong" else (0.9, 0.25)
                p = known * p / (known * p + unknown * (1 - p))
                p += 0.1 * (1 - p)
            n += len(kinds)
        if n:
            want[user] = (n, p)
    # Certain for long, and yet shaken by later mistakes.
    rows += [("finish", 50, 1, 2018, 5, 100, np.datetime64("2026-03-01T00").item())] * 900
    rows += [("wrong", 50, 1, 2018, 5, 100, np.datetime64("2026-03-02T00").item())] * 900
    rng.shuffle(rows)
    got = {r.user_id: (r.n_answers, r.p_known) for r in learning.trace_knowledge(spark.createDataFrame([tuple(r) for r in rows], SCORED)).collect()}
    assert got.pop(50)[1] < 0.2
    assert got.keys() == want.keys()
    for user, (n, p) in want.items():
        assert got[user][0] == n and abs(got[user][1] - p) < 1e-9


def test_mistakes_end_with_a_later_right_answer(spark):
    day = [np.datetime64(f"2026-03-0{i}").item() for i in range(1, 6)]
    day = [np.datetime64(d, "us").item() for d in day]
    answers = spark.createDataFrame(
        [
            ("wrong", 1, 1, day[0]), ("finish", 1, 1, day[1]),
            ("wrong", 1, 2, day[2]), ("finish", 1, 2, day[1]), ("wrong", 1, 2, day[0]),
            ("wrong", 1, 3, day[0]), ("finish", 1, 3, day[0]),
            ("wrong", 2, 1, day[0]), ("collect", 2, 1, day[3]), ("wrong", 2, 77, day[0]), ("finish", 3, 1, day[0]),
        ],
        "kind string, user_id int, question_id int, dumped_at timestamp_ntz",
    )
    questions = spark.createDataFrame(
        [(1, [1, 10], 5), (2, None, None), (3, [], 1)], "question_id int, points array<int>, subject int"
    )
    got = learning.mistakes_to_review(answers, questions).orderBy("user_id", "question_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, None, None, 2, day[2]), (2, 1, 5, 10, 1, day[0])]


def test_like_accounts_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in likeness_queries.like_accounts(spark, folder).collect()]
    _, want = duckdb_rows(folder, likeness_queries.ALL_LIKE_ACCOUNTS_SQL)
    assert len(got) == len(set(got)) and set(got) <= set(want)
    assert len(want) - len(got) <= math.ceil(len(want) / 20)
    assert {r for r in want if r[5] == 1} <= set(got)


def test_a_file_sharing_only_common_lines_is_no_repeat(spark):
    # Made-up files: "" stands in all of them.
    files = {
        "a": ["", "", "1_a_1", "2_a_2"], "b": ["", "3_a_1", "4_a_2"], "c": ["", "", "1_a_1", "9_a_9", "8_a_8"],
        "d": [""], "e": ["3_a_1", "3_a_1", "3_a_1"],
    }
    rows = [(name, line) for name, lines in files.items() for line in lines]
    got = likeness.repeated_files(spark.createDataFrame(rows, "file_name string, line string"))
    want = {("a", "c", 4, 5, 3)} | {(x, y, len(files[x]), len(files[y]), 1) for x, y in ("ad", "bd", "cd")}
    assert {tuple(r) for r in got.collect()} == want
