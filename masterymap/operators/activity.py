"""Activity parsing, quarantine, point lookup and counts.

A line is ``USER_SLOT_Q1,Q2,...``: fields split on '_', the first is the
learner, the second an opaque slot, the third the comma-separated list of
question ids; later fields are ignored. Trailing commas of the list are
dropped and ids may carry surrounding spaces. A line with fewer than three
fields, an empty id field, a user or id that is not an int-range ASCII
integer, or an empty inner id is malformed as a whole: none of its ids
count. A list of only commas is well formed and lists no ids.

Parsing is one projection per line (no shuffle); only the explode of the
id list multiplies rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterymap.functions import int_text
from masterymap.operators.catalog import question_points
from masterymap.operators.joins import bounded_broadcast, bounded_lookup, sized_lookup
from masterymap.sources.activity import KINDS

POINT_KEY = ("user_id", "subject", "year", "area", "point_id")

# Anything but digits and commas.
_UNUSUAL_PATTERN = r"[^0-9,]"
# A number beyond the int range.
_NO_INT = 1 << 40
# An empty inner id: a comma at the start, or two commas with only spaces between.
_EMPTY_ID_PATTERN = r"(^|,) *(,|\z)"
# A list of non-empty ids breaks the form ' *-?[0-9]+ *' exactly when it holds
# a character other than digits, spaces, commas and '-', a '-' not followed
# by a digit, a '-' right after a digit, or two digit runs split by spaces.
_MALFORMED_ID_PATTERN = r"[^0-9 ,-]|-(?![0-9])|[0-9]-|[0-9] +[0-9-]"
# Only an id of ten or more digits can fall outside the int range.
_LONG_ID_PATTERN = r"[0-9]{10}"
# Stands for a failed cast when the cast ids are joined to text; no int prints it.
_NULL_MARK = "n"

# Lines that a task holds when each learner's lines are brought together.
TASK_LINES = 50_000

REASON_FIELDS = "fewer than three fields"
REASON_EMPTY_LIST = "empty id field"
REASON_USER = "user is not an int"
REASON_EMPTY_ID = "empty id in list"
REASON_BAD_ID = "id is not an int"


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each raw line once, keeping the line.

    An id is valid when it is '-'? and ASCII digits in the int range with
    only spaces around it. A list of digits and commas whose ids all cast to
    int is well formed; only the others are searched for what is wrong with
    them, by patterns that take far longer. No lambda function is used, so the
    whole parse stays in whole-stage code generation and shares its common
    subexpressions.

    Adds user_id, slot, question_ids (array<int>, empty for a list of only
    commas) and reason (null for a well-formed line, else why it is
    rejected). ``keep`` names further input columns to carry along.
    """
    fields, id_field = F.col("fields"), F.get("fields", F.lit(2))
    id_list, ids, user_id = F.col("id_list"), F.col("question_ids"), F.col("user_id")
    # Looking for a number that no int equals gives null if an id failed to cast.
    all_cast = F.array_contains(ids.cast("array<bigint>"), F.lit(_NO_INT)).isNotNull()
    reason = (
        F.when(F.size(fields) < 3, F.lit(REASON_FIELDS))
        .when(id_field == F.lit(""), F.lit(REASON_EMPTY_LIST))
        .when(user_id.isNull(), F.lit(REASON_USER))
        .when(all_cast & ~id_list.rlike(_UNUSUAL_PATTERN), F.lit(None))
        .when(
            (id_list != F.lit("")) & id_list.rlike(_EMPTY_ID_PATTERN),
            F.lit(REASON_EMPTY_ID),
        )
        .when(id_list.rlike(_MALFORMED_ID_PATTERN), F.lit(REASON_BAD_ID))
        .when(
            id_list.rlike(_LONG_ID_PATTERN)
            & F.array_join(ids, ",", _NULL_MARK).contains(_NULL_MARK),
            F.lit(REASON_BAD_ID),
        )
    )
    carried = ["kind", "line", "dumped_at", *keep]
    # One step after another, so that each is worked out once.
    return (
        lines.select(*carried, F.split("line", "_", -1).alias("fields"))
        .select(
            *carried,
            "fields",
            int_text(F.get("fields", F.lit(0))).alias("user_id"),
            F.rtrim(id_field, F.lit(",")).alias("id_list"),
        )
        .withColumn(
            "question_ids",
            F.when(id_list == F.lit(""), F.array().cast("array<int>")).otherwise(
                F.split(id_list, ",", -1).try_cast("array<int>")
            ),
        )
        .select(
            *carried,
            "user_id",
            F.get("fields", F.lit(1)).alias("slot"),
            "question_ids",
            reason.alias("reason"),
        )
    )


def _accepted(parsed: DataFrame, on_error: str) -> DataFrame:
    if on_error == "drop":
        return parsed
    if on_error == "fail":
        failure = F.raise_error(
            F.concat(
                F.lit("malformed activity line in export '"),
                F.col("kind"),
                F.lit("': "),
                F.col("reason"),
                F.lit(": "),
                F.substring(F.col("line"), 1, 200),
            )
        )
        return parsed.where(
            F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure)
        )
    raise ValueError("on_error must be 'drop' or 'fail'")


def parse_activity(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One row per listed question id: ``(kind, user_id, slot, question_id)``.

    Repeated ids within a line and repeated lines each give rows.
    ``on_error='drop'`` drops malformed lines whole; ``on_error='fail'``
    fails the job on the first malformed line.
    """
    checked = _accepted(parse_lines(lines), on_error)
    return explode_ids(checked, ("kind", "user_id", "slot"))


def explode_ids(parsed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per id of each well-formed parsed line, with ``columns``.

    The ids of a malformed line are nulled inside the explode itself, so
    the parse runs once per line in the same projection and needs no
    separate filter before the explode.
    """
    accepted_ids = F.when(F.col("reason").isNull(), F.col("question_ids"))
    return parsed.select(
        *columns, F.explode_outer(accepted_ids).alias("question_id")
    ).where(F.col("question_id").isNotNull())


def by_learner(
    lines: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    columns: tuple[str, ...] = ("kind", "user_id"),
    keep: tuple[str, ...] = (),
    task_lines: int = TASK_LINES,
) -> DataFrame:
    """``report`` of the answers in ``lines``, with each learner's lines brought together first.

    ``report`` gets one row per listed id with ``columns`` and may return any rows
    that depend on one learner's answers only. Lines travel once, as lists of ids,
    which takes far less than sending every answer or count; groupings by learner
    then stay within a task. A learner with more than ``task_lines`` lines would
    overload a task: such learners are reported on apart, from lines that stay
    spread, where repeated answers are summed before they travel.
    """
    learner = int_text(F.substring_index("line", "_", 1))
    sizes = lines.groupBy(learner.alias("user_id")).count().where("user_id is not null")
    large = F.when(F.col("count") > task_lines, F.col("user_id"))
    total, spread = sizes.agg(F.sum("count"), F.collect_list(large)).first()
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, (total or 0) // task_lines + 1)
    # Lines are chosen by their first field, so that choosing needs no parse of its own.
    together = parse_lines(lines.where(learner.isNotNull() & ~learner.isin(spread)), keep)
    found = report(explode_ids(together.repartition(tasks, "user_id"), columns))
    if spread:
        apart = parse_lines(lines.where(learner.isin(spread)), keep)
        found = found.unionByName(report(explode_ids(apart, columns)))
    return found


def quarantine(lines: DataFrame) -> DataFrame:
    """The rejected lines with their kind, export time and the reason.

    Accepted lines are left out by the explode: a filter on the reason would
    parse lines a second time.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.array("reason"))
    return parse_lines(lines).select(
        "kind", "line", "dumped_at", F.explode(rejected).alias("reason")
    )


def attach_points(
    answers: DataFrame, questions: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Each answer with its question's subject, year, area and leaf point.

    Answers on unknown or unscorable questions keep null point fields.
    The lookup is a dimension (one row per question) and is broadcast when
    its measured size allows, so the answers are never shuffled for it.
    """
    lookup = bounded_lookup(question_points(questions), "question_id", max_broadcast_rows)
    return answers.join(lookup, "question_id", "left").select(
        "kind", "user_id", "question_id", "subject", "year", "area", "point_id"
    )


def scored_answers(
    answers: DataFrame, questions: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Answers on scorable questions with their point fields (inner lookup)."""
    lookup = bounded_lookup(question_points(questions), "question_id", max_broadcast_rows)
    return answers.join(lookup, "question_id", "inner")


def scored_sums(
    answers: DataFrame, questions: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Answers on scorable questions with their point fields; ``n`` tells how many a row stands for.

    A small catalog goes to where the answers are. With a large one the answers
    have to go to their questions: then they are first summed per learner,
    question and kind, so that repeated answers travel once.
    """
    lookup, small = sized_lookup(question_points(questions), "question_id", max_broadcast_rows)
    if small:
        sums = answers.select("kind", "user_id", "question_id", F.lit(1).cast("long").alias("n"))
    else:
        sums = answers.groupBy("kind", "user_id", "question_id").agg(F.count(F.lit(1)).alias("n"))
    return sums.join(lookup, "question_id", "inner")


def matched_activity(
    answers: DataFrame,
    questions: DataFrame,
    keep: bool = True,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Answers on scorable questions (``keep=True``) or on all others (``keep=False``)."""
    lookup = bounded_broadcast(
        question_points(questions).select("question_id"), max_broadcast_rows
    )
    how = "left_semi" if keep else "left_anti"
    return answers.join(lookup, "question_id", how).select(*answers.columns)


def matched_questions(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers on any question of the catalog, scorable or not."""
    return answers.join(bounded_broadcast(questions.select("question_id")), "question_id", "left_semi")


def point_counts(scored: DataFrame) -> DataFrame:
    """Answers per kind, learner and point, summed over all lines."""
    return scored.groupBy("kind", *POINT_KEY).agg(F.count(F.lit(1)).alias("n"))


def activity_totals(
    lines: DataFrame,
    questions: DataFrame,
    max_broadcast_rows: int | None = None,
    kinds: tuple[str, ...] = KINDS,
) -> DataFrame:
    """Per export: lines, rejected lines, answers, matched answers, learner-points.

    Lines are parsed and exploded once: the first row of each line also stands
    for the line. Counts per learner-point come first, so the only shuffles
    are two aggregations. Exports without lines have a row of zeros.
    """
    answer_ids = F.when(F.col("reason").isNull(), F.col("question_ids"))
    rows = parse_lines(lines).select(
        "kind", "user_id", "reason", F.posexplode_outer(answer_ids).alias("at", "question_id")
    )
    lookup = bounded_lookup(question_points(questions), "question_id", max_broadcast_rows)
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    points = rows.join(lookup, "question_id", "left").groupBy("kind", *POINT_KEY).agg(
        F.count_if(first).alias("lines"),
        F.count_if(first & F.col("reason").isNotNull()).alias("rejected"),
        F.count("question_id").alias("answers"),
    )
    matched = F.col("point_id").isNotNull()
    totals = points.groupBy("kind").agg(
        F.sum("lines").alias("n_lines"),
        F.sum("rejected").alias("n_rejected"),
        F.sum("answers").alias("n_answers"),
        F.sum(F.when(matched, F.col("answers"))).alias("n_matched"),
        F.count_if(matched).alias("n_user_points"),
    )
    every = lines.sparkSession.createDataFrame([(k,) for k in kinds], "kind string")
    return every.join(totals, "kind", "left").na.fill(0)


def user_wrong_rate(lines: DataFrame) -> DataFrame:
    """Each learner's share of wrong answers among finished and wrong answers.

    No catalog lookup; bookmarks are counted but do not enter the rate.
    Counts are taken per line from the id-list size, so no explode is needed.
    """
    n = F.when(F.col("reason").isNull(), F.size("question_ids"))

    def of(kind: str) -> F.Column:
        return F.coalesce(
            F.sum(F.when(F.col("kind") == F.lit(kind), n)), F.lit(0)
        ).cast("bigint")

    # Rejected lines count nothing; a filter on them would parse lines twice.
    per_user = (
        parse_lines(lines)
        .groupBy("user_id")
        .agg(
            of("finish").alias("n_finish"),
            of("wrong").alias("n_wrong"),
            of("collect").alias("n_collect"),
        )
        .where((F.col("n_finish") + F.col("n_wrong") + F.col("n_collect")) > 0)
    )
    return per_user.select(
        "user_id",
        "n_finish",
        "n_wrong",
        "n_collect",
        F.try_divide(
            F.col("n_wrong").cast("double"), F.col("n_finish") + F.col("n_wrong")
        ).alias("wrong_rate"),
    )
