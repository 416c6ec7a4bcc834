"""What learners should practise next, on small made-up answers."""

from masterymap.operators import activity, mastery

CATALOG = "question_id int, points array<int>, subject int, year int, area int"
PRACTISED = "user_id int, subject int, point_id int, is_weak boolean"


def test_a_repeated_question_multiplies_no_answers(spark):
    once = [(1, [1, 10, 100], 1, 2018, 5), (2, [1, 10, 101], 1, 2018, 5)]
    lines = spark.createDataFrame(
        [("wrong", "7_a_1,1,2", None), ("finish", "7_a_2", None)],
        "kind string, line string, dumped_at timestamp_ntz",
    )
    answers = activity.parse_activity(lines)
    rates = [
        sorted(mastery.point_rates(activity.scored_answers(answers, questions)).collect())
        for questions in (
            spark.createDataFrame(once, CATALOG),
            spark.createDataFrame([*once, once[0], (1, [1, 10, 999], 1, 2018, 5)], CATALOG),
        )
    ]
    assert rates[0] == rates[1] and len(rates[0]) == 2
