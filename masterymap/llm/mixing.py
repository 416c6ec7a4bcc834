"""Mixing sources to target weights by balanced sampling.

Every source gets a share of all words by its weight. A source's rate, target
over size, says how often each of its documents is taken on average: the whole
part is taken for certain, the rest is an inclusion probability. The cube
method turns these probabilities into decisions while it keeps two totals, the
number of documents and the number of words: it moves the probabilities of
three documents at a time along the one direction that changes neither total,
until one of them is decided. At most two documents stay undecided at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterymap.llm.tables import stored

MAX_REPEATS = 3  # times a document may be taken
TOGETHER = 4_000  # documents of a source that are decided together
MIX_COLUMNS = ["row_key", "doc_id", "size", "rows", "source_size", "target", "copies"]
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: int = MAX_REPEATS
) -> dict[str | None, float]:
    """Words to take from each source; together as many as there are.

    Sources in code-point order, null last, weigh ``weights`` in turn. No
    source is asked for more than ``most`` times its size; what it can't give
    is shared out by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "replace")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), set(order), {}
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if share * weight[s] > most * sizes[s]}
        if not above:
            targets |= {s: share * weight[s] for s in open_sources}
            break
        targets |= {s: float(most * sizes[s]) for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_sources -= above
    return targets


def cube_sample(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Whether to take each document, document i with probability ``shares[i]``.

    ``sizes`` should descend, so that the documents left for the end are
    small. The last two are decided as comes closest to the expected words;
    then up to three documents change sides where that comes closer still.
    """
    taken = (shares >= 1 - 1e-9).astype(np.int64)
    size, luck = sizes.tolist(), rng.random(len(sizes)).tolist()
    active: list[list] = []  # [document, probability], still undecided
    for i in np.flatnonzero((shares > 1e-9) & (shares < 1 - 1e-9)).tolist():
        active.append([i, float(shares[i])])
        if len(active) < 3:
            continue
        a, b, c = (size[d] for d, _ in active)
        step = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        # How far the move can go either way before a probability is 0 or 1.
        up = min(((1 - p) / s if s > 0 else p / -s) for (_, p), s in zip(active, step) if s)
        down = min((p / s if s > 0 else (1 - p) / -s) for (_, p), s in zip(active, step) if s)
        move = up if luck[i] * (up + down) < down else -down
        for unit, s in zip(active, step):
            unit[1] += move * s
        for d, p in active:
            if p > 1 - 1e-9:
                taken[d] = 1
        active = [u for u in active if 1e-9 < u[1] < 1 - 1e-9]
    missing = float((shares * sizes).sum()) - float((taken * sizes).sum())
    choices: list[tuple] = [()]
    for d, _ in active:
        choices += [(*c, d) for c in choices]
    for d in min(choices, key=lambda c: abs(missing - sum(size[d] for d in c))):
        taken[d] = 1
    free = np.flatnonzero((shares > 1e-9) & (shares < 1 - 1e-9))
    for _ in range(3 if len(free) else 0):
        missing = float((shares * sizes).sum()) - float((taken * sizes).sum())
        rest = np.abs(missing - np.where(taken[free], -sizes[free], sizes[free]))
        best = int(rest.argmin())
        if rest[best] >= abs(missing):
            break
        taken[free[best]] ^= 1
    return taken


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often to take each distinct row of ``docs`` (doc_id, source, text).

    Returns (row_key, doc_id, size, rows, source_size, target, copies): ``size``
    counts the words of the whole text (null: 0), ``rows`` how many equal rows
    there are, and ``copies`` how many rows of them the mix holds, up to three
    for each. ``row_key`` is a hash of the row. The decisions depend on the
    rows alone, not on how they are dealt out. One row per source reaches the
    driver; no documents give no rows; other columns are ignored.
    """
    sized = stored(
        docs.select(
            "doc_id", "source",
            row_key(docs).alias("row_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .groupBy("doc_id", "source", "row_key", "size")
        .agg(F.count("*").alias("rows")),
        "sizes",
    )
    totals = sized.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("words"), F.count("*").alias("docs")
    )
    found = totals.collect()
    targets = source_targets({r.source: r.words for r in found}, weights)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r.words, targets[r.source], max(1, -(-r.docs // TOGETHER))) for r in found],
        "wanted string, source_size long, target double, parts long",
    )

    def decide(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "row_key", "doc_id"], ascending=[False, True, True])
        words, target = int(part["source_size"].iloc[0]), float(part["target"].iloc[0])
        rate = min(target / words, MAX_REPEATS) if words else 0.0
        wanted = rate * part["rows"].to_numpy()
        whole = np.floor(wanted + 1e-9)
        rng = np.random.default_rng(abs(int(part["row_key"].iloc[0])))
        extra = cube_sample(part["size"].to_numpy(), np.maximum(wanted - whole, 0), rng)
        return part.assign(copies=whole.astype(np.int64) + extra)[MIX_COLUMNS]

    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("wanted")))
        .withColumn("part", F.pmod(F.col("row_key"), F.col("parts")))
        .groupBy("source", "part")
        .applyInPandas(
            decide,
            "row_key long, doc_id long, size long, rows long, source_size long,"
            " target double, copies long",
        )
    )


def row_key(docs: DataFrame) -> Column:
    """A hash that is equal for rows with equal id, source and text."""
    return F.xxhash64(docs["doc_id"], docs["source"], docs["text"])


def taken_words(mix: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken), one row for each input row.

    ``taken`` is the number of words the mix takes from that row, repeats
    counted; equal rows share their copies as evenly as can be.
    """
    each = F.floor(F.col("copies") / F.col("rows"))
    more = (F.col("number") <= F.col("copies") % F.col("rows")).cast("long")
    return (
        mix.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select("doc_id", "size", "source_size", "target", ((each + more) * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, columns unchanged.

    Rows are told apart by id and hash, so different documents never stand for each other.
    """
    wanted = mix.where("copies > 0").select("row_key", "doc_id", "copies")
    # The whole row travels as one column, so no name of its own can clash.
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"), row_key(docs).alias("key"), docs["doc_id"].alias("id")
    )
    return (
        rows.join(wanted, (F.col("key") == F.col("row_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
        .dropDuplicates(["key", "id"])
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("row.*")
    )
