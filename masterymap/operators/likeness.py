"""Accounts with nearly the same answers, and export files delivered twice.

Both compare sets that many others could overlap with. Pairs are first sought
where only like sets meet, and then counted exactly.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterymap.session import written


def like_accounts(
    answers: DataFrame, least: float = 0.5, fewest: int = 20, bands: int = 32, rows: int = 3
) -> DataFrame:
    """Pairs of learners who share at least the part ``least`` of their answers.

    A learner's answers are the distinct pairs of kind and question, finish and
    wrong only; learners with less than ``fewest`` take no part. All counts are
    exact. Learners meet if one of ``bands`` groups of ``rows`` minimum hashes
    agrees: always with equal answers, for 98.6% of the pairs with half of their
    answers in common, and more often the more they share.
    """
    wrong = (F.col("kind") == "wrong").cast("long")
    item = 2 * F.col("question_id").cast("long") + wrong
    sets = written(
        answers.where(F.col("kind").isin("finish", "wrong")).select("user_id", item.alias("item")).distinct(),
        "answer-sets",
    )
    # For each mask, the answer whose hash is nearest to it stands for the learner.
    luck = Random(0)
    masks = [luck.getrandbits(64) - (1 << 63) for _ in range(bands * rows)]
    hashed = F.xxhash64("item")
    signed = sets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.min(hashed.bitwiseXOR(F.lit(m))).alias(f"h{i}") for i, m in enumerate(masks)),
    ).where(F.col("n") >= fewest)
    keys = [F.xxhash64(F.lit(b), *(f"h{b * rows + i}" for i in range(rows))) for b in range(bands)]
    signed = written(signed.select("user_id", "n", F.array(*keys).alias("bands")), "signatures")
    band = signed.select("user_id", "n", F.explode("bands").alias("band"))
    a, b = (band.select(F.col("user_id").alias(f"user_{x}"), F.col("n").alias(f"n_{x}"), "band") for x in "ab")
    met = (
        a.join(b, "band")
        .where(F.col("user_a") < F.col("user_b"))
        .where(F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b"))
        .drop("band")
        .distinct()
    )
    shared = (
        met.join(sets.withColumnRenamed("user_id", "user_a"), "user_a")
        .join(sets.withColumnRenamed("user_id", "user_b"), ["user_b", "item"])
        .groupBy("user_a", "user_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    similarity = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return shared.withColumn("similarity", similarity).where(F.col("similarity") >= least)


def repeated_files(lines: DataFrame) -> DataFrame:
    """Pairs of files that share at least half the lines of the one with fewer lines.

    Equal lines match one to one, so the second copy of a line within a file is
    another line than the first. Lines are compared by 64-bit hashes. If half of
    a file's lines stand in another file, so does one of any larger part of them:
    files are sought by the rarer half of the smaller one's lines, and lines that
    stand in very many files bring few pairs together. ``lines`` has file_name
    and line.
    """
    copies = lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("n"))
    copy = copies.select("file_name", "line", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    found = written(copy.select("file_name", F.xxhash64("line", "copy").alias("line")), "lines")
    files = found.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    common = found.groupBy("line").agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    # A line of one file only can't bring it together with another.
    rarest = Window.partitionBy("file_name").orderBy("files", "line")
    ranked = (
        found.join(common, "line", "left")
        .withColumn("files", F.coalesce("files", F.lit(1)))
        .withColumn("rank", F.row_number().over(rarest))
        .join(files, "file_name")
    )
    ranked = written(ranked.where("files > 1"), "shared-lines")
    small = ranked.where(F.col("rank") <= F.floor(F.col("n") / 2) + 1)
    small = small.select("line", F.col("file_name").alias("small"), F.col("n").alias("n_small"))
    large = ranked.select("line", F.col("file_name").alias("large"), F.col("n").alias("n_large"))
    met = (
        small.join(large, "line")
        .where(F.struct("n_small", "small") < F.struct("n_large", "large"))
        .drop("line")
        .distinct()
    )
    shared = (
        met.join(ranked.select(F.col("file_name").alias("small"), "line"), "small")
        .join(ranked.select(F.col("file_name").alias("large"), "line"), ["large", "line"])
        .groupBy("small", "large", "n_small", "n_large")
        .agg(F.count(F.lit(1)).alias("n_shared"))
        .where(2 * F.col("n_shared") >= F.col("n_small"))
    )
    first = F.col("small") < F.col("large")
    return shared.select(
        F.least("small", "large").alias("file_a"),
        F.greatest("small", "large").alias("file_b"),
        F.when(first, F.col("n_small")).otherwise(F.col("n_large")).alias("n_a"),
        F.when(first, F.col("n_large")).otherwise(F.col("n_small")).alias("n_b"),
        "n_shared",
    )
