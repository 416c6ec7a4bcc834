"""What learners know, what they should repeat, and how hard questions are.

Answers count by the export time of their line, so late lines take their place
whatever order they arrive in.
"""

from __future__ import annotations

from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterymap.operators.activity import POINT_KEY
from masterymap.operators.joins import bounded_broadcast, bounded_lookup
from masterymap.session import written


def _log_sum(a: Column, b: Column) -> Column:
    """log(exp(a) + exp(b))"""
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))


def _repeated(n: Column, ratio: float, learn: float) -> Column:
    """What ``n`` answers of one kind do to the odds of knowing a point.

    One answer multiplies the odds by ``ratio``; learning then adds to them. So
    any number of answers is one factor and one summand, kept as logarithms.
    """
    factor, summand = ratio / (1 - learn), learn / (1 - learn)
    if factor > 1:
        total = n * log(factor) + F.log(summand * (1 - F.exp(-n * log(factor))) / (factor - 1))
    else:
        total = F.log(summand * (1 - F.exp(n * log(factor))) / (1 - factor))
    return F.struct(
        (n * log(factor)).alias("factor"), F.when(n > 0, total).otherwise(-inf).alias("summand")
    )


def _then(first: Column, second: Column) -> Column:
    """Two changes of the odds, one after the other, as one."""
    return F.struct(
        (first["factor"] + second["factor"]).alias("factor"),
        _log_sum(first["summand"] + second["factor"], second["summand"]).alias("summand"),
    )


def _in_turn(changes: Column) -> Column:
    """A list of changes, which start with their time, as one change."""
    nothing = F.struct(F.lit(0.0).alias("factor"), F.lit(-inf).alias("summand"))
    return F.aggregate(F.sort_array(changes), nothing, lambda done, c: _then(done, c["change"]))


def trace_knowledge(
    scored: DataFrame,
    start: float = 0.3,
    learn: float = 0.1,
    slip: float = 0.1,
    guess: float = 0.25,
) -> DataFrame:
    """The chance that each learner knows each point after their last answer on it.

    It starts at ``start``. Each answer changes it by Bayes' rule: who knows the
    point still gets it wrong with chance ``slip``, who doesn't gets it right with
    chance ``guess``. After each answer the learner may have learned the point,
    with chance ``learn``. At the same export time wrong answers come first.
    ``scored`` has one row per answer with kind, the key columns and dumped_at.

    Answers are summed per export time, then put in order per day and over all
    days, so no list grows with more than one of them.
    """
    moments = scored.where(F.col("kind").isin("finish", "wrong")).groupBy(*POINT_KEY, "dumped_at").agg(
        F.count_if(F.col("kind") == "wrong").alias("wrong"), F.count(F.lit(1)).alias("n")
    )
    change = _then(
        _repeated(F.col("wrong"), slip / (1 - guess), learn),
        _repeated(F.col("n") - F.col("wrong"), (1 - slip) / guess, learn),
    )
    days = moments.groupBy(*POINT_KEY, F.to_date("dumped_at").alias("day")).agg(
        F.sum("n").alias("n"),
        _in_turn(F.collect_list(F.struct("dumped_at", change.alias("change")))).alias("change"),
    )
    points = days.groupBy(*POINT_KEY).agg(
        F.sum("n").alias("n_answers"),
        _in_turn(F.collect_list(F.struct("day", "change"))).alias("change"),
    )
    odds = _log_sum(F.col("change.factor") + log(start / (1 - start)), F.col("change.summand"))
    return points.select(*POINT_KEY, "n_answers", (1 / (1 + F.exp(-odds))).alias("p_known"))


def mistakes_to_review(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions whose latest answer by a learner was wrong, with their point.

    A finish answer at the export time of the last wrong one takes the question
    off the list. ``answers`` has kind, user_id, question_id and dumped_at;
    questions outside the catalog are left out, those without a path have no
    point.
    """
    wrong = F.col("kind") == "wrong"
    last = answers.where(F.col("kind").isin("finish", "wrong")).groupBy("user_id", "question_id").agg(
        F.count_if(wrong).alias("n_wrong"),
        F.max(F.when(wrong, F.col("dumped_at"))).alias("last_wrong_at"),
        F.max(F.when(~wrong, F.col("dumped_at"))).alias("last_finish_at"),
    )
    still = last.where(
        "n_wrong > 0 and (last_finish_at is null or last_finish_at < last_wrong_at)"
    )
    point = F.when(F.size("points") > 0, F.element_at("points", -1))
    lookup = bounded_lookup(
        questions.select("question_id", "subject", point.alias("point_id")), "question_id"
    )
    return still.join(lookup, "question_id").select(
        "user_id", "question_id", "subject", "point_id", "n_wrong", "last_wrong_at"
    )


def _moved(
    sums: DataFrame, abilities: DataFrame, difficulties: DataFrame, key: str, centre: float
) -> DataFrame:
    """The values of learners or questions after one Newton step, and the step."""
    value, sign = ("ability", -1) if key == "user_id" else ("difficulty", 1)
    chance = 1 / (1 + F.exp(F.col("ability") - F.col("difficulty")))
    found = (
        sums.join(bounded_broadcast(abilities), "user_id")
        .join(bounded_broadcast(difficulties), "question_id")
        .withColumn("chance", chance)
        .groupBy(key)
        .agg(
            F.first(value).alias(value),
            (sign * F.sum(F.col("n_wrong") - F.col("n") * F.col("chance"))).alias("slope"),
            F.sum(F.col("n") * F.col("chance") * (1 - F.col("chance"))).alias("bend"),
        )
    )
    step = (F.col("slope") - F.col(value) + centre) / (F.col("bend") + 1)
    return found.select(key, (F.col(value) + step).alias(value), step.alias("step"))


def answer_sums(answers: DataFrame) -> DataFrame:
    """Finish and wrong answers together (n) and wrong ones, per learner and question."""
    return answers.where(F.col("kind").isin("finish", "wrong")).groupBy("user_id", "question_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("kind") == "wrong").alias("n_wrong")
    )


def difficulty_scale(answers: DataFrame, tolerance: float = 1e-5, rounds: int = 50) -> DataFrame:
    """Questions on one scale of difficulty, whoever answered them.

    An answer is wrong with a chance that rises with the question's difficulty
    and falls with the learner's ability. Both are fitted together to all
    answers, with a normal prior of width 1 around a mean (0 for abilities).
    Learners and questions take turns in moving; the fit ends when no question's
    rate moves by more than ``tolerance`` in a round. ``adjusted_rate`` is the
    chance that a learner of average ability gets the question wrong.

    ``answers`` may also be the sums of :func:`answer_sums`. These are written
    twice, by learner and by question, so that a round's two passes send little
    more than a row for each learner and question. Only a round's largest step and
    two means reach the driver.
    """
    sums = written(answers if "n_wrong" in answers.columns else answer_sums(answers), "answer-sums")
    by_question = written(sums.repartition("question_id"), "question-sums")
    abilities = sums.select("user_id").distinct().withColumn("ability", F.lit(0.0))
    difficulties = by_question.select("question_id").distinct().withColumn("difficulty", F.lit(0.0))
    centre = 0.0
    for _ in range(rounds):
        abilities = written(_moved(sums, abilities, difficulties, "user_id", 0.0), "abilities").drop("step")
        # The whole scale can shift freely; only the abilities' prior holds it.
        shift = abilities.agg(F.avg("ability")).first()[0] or 0.0
        abilities = abilities.withColumn("ability", F.col("ability") - shift)
        difficulties = difficulties.withColumn("difficulty", F.col("difficulty") - shift)
        moved = written(
            _moved(by_question, abilities, difficulties, "question_id", centre - shift), "difficulties"
        )
        rate, before = (1 / (1 + F.exp(-d)) for d in (F.col("difficulty"), F.col("difficulty") - F.col("step")))
        centre, most = moved.agg(F.avg("difficulty"), F.max(F.abs(rate - before))).first()
        difficulties = moved.drop("step")
        if (most or 0.0) <= tolerance:
            break
    totals = by_question.groupBy("question_id").agg(F.sum("n").alias("n"), F.sum("n_wrong").alias("n_wrong"))
    return totals.join(difficulties, "question_id").select(
        "question_id",
        (F.col("n") - F.col("n_wrong")).alias("n_finish"),
        "n_wrong",
        (F.col("n_wrong") / F.col("n")).alias("wrong_rate"),
        (1 / (1 + F.exp(-F.col("difficulty")))).alias("adjusted_rate"),
    )
