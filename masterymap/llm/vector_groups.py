"""Near-duplicate vectors by an exact join of blocks.

The vectors of a label are dealt into blocks, and every two blocks meet in one
task. A product in single precision tells which pairs are clearly near or
clearly not; the few in between are decided in double precision. Equal vectors
are compared once for all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterymap.llm.components import connected_components
from masterymap.llm.tables import stored

CELL = 16_384  # vectors of a block at most
ROOM = 1 << 22  # components of a block at most
STRIPE = 128  # rows of a comparison held in memory


def _near_pairs(left: np.ndarray, right: np.ndarray, least: float, same: bool):
    """Places in ``left`` and ``right`` of pairs with a cosine of at least ``least``.

    Comes in stripes of ``left``. With ``same`` both are one block, and each pair
    comes once.
    """
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    units = [(x / n[:, None]).astype(np.float32) for x, n in zip((left, right), norms)]
    # More than single precision can be off by.
    margin = (left.shape[1] + 8) * float(np.finfo(np.float32).eps)
    for start in range(0, len(left), STRIPE):
        skip = start if same else 0
        cosines = units[0][start : start + STRIPE] @ units[1][skip:].T
        at = np.flatnonzero(cosines >= least - margin)
        i, j = np.divmod(at, cosines.shape[1])
        close = np.flatnonzero(cosines.ravel()[at] < least + margin)
        i, j = i + start, j + skip
        keep = i < j if same else np.ones(len(i), bool)
        for part in np.array_split(close, len(close) * left.shape[1] // ROOM + 1):
            a, b = i[part], j[part]
            exact = np.einsum("ij,ij->i", left[a], right[b])
            keep[part] &= exact >= least * norms[0][a] * norms[1][b]
        yield i[keep], j[keep]


def _join(place: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``place``, the first member of each one's group, after joining ``i`` to ``j``."""
    while True:
        a, b = place[i], place[j]
        apart = a != b
        if not apart.any():
            return place
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(place, np.maximum(a, b), np.minimum(a, b))
        while (place[place] != place).any():
            place = place[place]


def near_and_joined(
    left: np.ndarray, right: np.ndarray | None, weights: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of the vectors ``[left, right]`` across two blocks, or within ``left`` alone.

    Returns for each vector the weights of those it is linked to, added up,
    and the place of the first vector it is joined to, over links or directly.
    """
    same = right is None
    size, shift = len(weights), 0 if same else len(left)
    links, place = np.zeros(size), np.arange(size)
    for i, j in _near_pairs(left, left if same else right, least, same):
        j = j + shift
        links += np.bincount(i, weights[j], size) + np.bincount(j, weights[i], size)
        place = _join(place, i, j)
    return links.astype(np.int64), place


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept), a row for each row of ``embeddings``.

    Rows (vec_id, embedding, label) link if their labels are equal and not null
    and their cosine is at least ``least``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest vec_id reachable over
    links, and ``kept`` marks the rows that bear it. Vectors that are null,
    zero, of another length, or hold null or non-finite components link with
    nothing, nor do rows without an id. Other columns are ignored.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = ~bad & F.exists(x, lambda v: v != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = stored(
        embeddings.select("vec_id", "label", F.when(usable, x).alias("vector")), "vectors"
    )
    alike = ["label", "vector"]
    classes = stored(
        rows.where("vector is not null").groupBy(*alike)
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
        "classes",
    )
    group = ["label", "width"]
    members = classes.withColumn("width", F.size("vector"))
    most = F.least(F.lit(CELL), F.greatest(F.lit(1), F.floor(ROOM / F.col("width"))))
    blocks = members.groupBy(*group).agg(F.count("*").alias("n")).select(
        *group, F.ceil(F.col("n") / most).cast("int").alias("blocks")
    )
    met = (
        members.join(blocks, group)
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            *group, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
            "own", "first", "copies", "vector",
        )
    )

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        a, b = key[-2:]
        part = part.sort_values("own", kind="stable")
        vectors = np.stack(part["vector"].to_list())
        cut = int((part["own"] == a).sum())
        first = part["first"].to_numpy()
        links, place = near_and_joined(
            vectors[:cut], None if a == b else vectors[cut:], part["copies"].to_numpy(), least
        )
        found = pd.DataFrame({"first": first, "links": links, "joined": first[place]})
        return found[links > 0]

    found = stored(
        met.groupBy(*group, "a", "b").applyInPandas(compare, "first long, links long, joined long"),
        "found",
    )
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("first").alias("a"), F.col("joined").alias("b")))
    named = (
        classes.join(counts, "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
        .select(
            *alike,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return (
        rows.join(named, alike, "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
