"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints at most ``max_bits`` apart are found without comparing all pairs.
The 64 bits are cut into ``max_bits + 1`` segments laid out as a ring. If two
fingerprints differ in at most ``max_bits`` bits, then from some segment on,
every chain of following segments stays within its proportional share of
those bits: none in the first segment, at most one in the first two, and so
on. The first two segments make the join key; the longer chains prune the
candidates before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from masterymap.llm.components import connected_components
from masterymap.llm.tables import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the whole text's word shingles, as an unsigned number.

    A-Z are lower-cased; words end at ASCII white space. A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    after = list(accumulate(len(w) + 1 for w in words))  # where the next word starts
    starts = [0, *after[: max(len(words) - shingle, 0)]]
    ends = after[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = [digest(line[s : e - 1], SEED) for s, e in zip(starts[part], ends[part])]
        bits = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits) of every document; ``bits`` holds the fingerprint as a long."""

    @pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pd.Series(found.view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ring's segments, as even as can be."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_bits: int = 4, crowd: int = 4096) -> DataFrame:
    """Links (a, b) that join all distinct ``bits`` at most ``max_bits`` apart.

    Fingerprints that share a join key with more than ``crowd`` others are
    linked through the fingerprints half way between them instead: two differ
    in at most ``max_bits`` bits exactly if changing half as many bits in each
    can make them equal. That costs a fixed number of rows for each
    fingerprint, so a crowd of near copies never turns into all its pairs.
    """
    if not 1 <= max_bits <= 8:
        raise ValueError("max_bits must be from 1 to 8")
    ring = _segments(max_bits)
    n = len(ring)
    chains = []  # masks of the first 3, 4, ... segments of the chain from each start
    for i in range(n):
        mask, grown = 0, []
        for j in range(n):
            first, width = ring[(i + j) % n]
            mask |= ((1 << width) - 1) << first
            grown.append(_signed(mask))
        chains.append(grown)

    bits = F.col("bits")
    keyed = prints.select(
        "bits",
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(i).alias("start"),
                        bits.bitwiseAND(F.lit(chains[i][1]).cast("long")).alias("key"),
                        F.lit(_signed(((1 << ring[(i + 1) % n][1]) - 1) << ring[(i + 1) % n][0]))
                        .cast("long").alias("second"),
                    )
                    for i in range(n)
                )
            )
        ).alias("k"),
    ).select("bits", "k.*")
    # Besides its own key, each fingerprint asks for the keys that lack one of
    # the set bits of its second segment: one of two that differ there by one
    # bit has that bit, so each such pair meets once.
    single = F.array(*(F.lit(_signed(1 << b)).cast("long") for b in range(64)))
    asked = keyed.select(
        "bits", "start",
        F.explode(
            F.concat(
                F.array(F.struct("key", F.lit(False).alias("less"))),
                F.transform(
                    F.filter(single, lambda b: b.bitwiseAND(F.col("second")).bitwiseAND(F.col("key")) != 0),
                    lambda b: F.struct(F.col("key").bitwiseXOR(b).alias("key"), F.lit(True).alias("less")),
                ),
            )
        ).alias("k"),
    ).select("bits", "start", "k.*")

    crowded = stored(
        keyed.groupBy("start", "key").count().where(F.col("count") > crowd).drop("count"), "crowds"
    )
    held = keyed.select(F.col("bits").alias("other"), "start", "key")
    busy = not crowded.isEmpty()
    if busy:
        held = held.join(crowded, ["start", "key"], "left_anti")
    apart = F.col("bits").bitwiseXOR(F.col("other"))
    within = F.bit_count(apart) <= max_bits
    for length in range(3, n):
        mask = F.element_at(
            F.array(*(F.lit(c[length - 1]).cast("long") for c in chains)), F.col("start") + 1
        )
        within = (F.bit_count(apart.bitwiseAND(mask)) <= length * max_bits // n) & within
    links = (
        asked.join(held, ["start", "key"])
        .where((F.col("less") | (bits < F.col("other"))) & within)
        .select(bits.alias("a"), F.col("other").alias("b"))
    )
    if busy:
        members = asked.join(crowded, ["start", "key"], "left_semi").select("bits").distinct()
        links = links.unionByName(_links_half_way(members, max_bits))
    return links


def _links_half_way(members: DataFrame, max_bits: int) -> DataFrame:
    """Links every fingerprint to the least one that shares a half-way point."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = [
        _signed(sum(1 << b for b in chosen))
        for size in range(far + 1)
        for chosen in combinations(range(64), size)
    ]
    steps = members.sparkSession.createDataFrame(
        [(m, m.bit_count() <= near if m >= 0 else (m + (1 << 64)).bit_count() <= near) for m in masks],
        "step long, short boolean",
    )
    table = steps.agg(F.collect_list(F.struct("step", "short")).alias("steps"))
    points = (
        members.join(F.broadcast(table))
        .select("bits", F.explode("steps").alias("s"))
        .select("bits", F.col("bits").bitwiseXOR(F.col("s.step")).alias("point"), "s.short")
    )
    # With an odd number of bits, one side takes the longer way.
    least = points.where("short").groupBy("point").agg(F.min("bits").alias("least"))
    return (
        points.join(least, "point").where("bits != least")
        .select(F.col("bits").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, crowd: int = 4096
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints are at most ``max_bits`` apart are linked;
    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Texts without words, null ones too, have
    fingerprint zero and link like any other. Null ids never name a component
    unless it has no other. Repeated rows and ids are kept as they come; other
    columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("bits"), max_bits, crowd))
    rooted = distinct.join(
        roots.withColumnRenamed("node", "bits"), "bits", "left"
    ).withColumn("component", F.coalesce("component", "bits"))
    named = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = rooted.join(named, "component").select("bits", "component_id")
    return prints.join(ids, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def without_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, crowd: int = 4096
) -> DataFrame:
    """One row of each group of near-duplicate texts, columns unchanged.

    Rows are told apart by id and text, so repeated ids with different texts
    stay apart and repeated rows fall together.
    """
    # Two hashes of 64 bits, since one alone is equal for some pairs of billions of rows.
    key = F.struct(F.xxhash64(docs["doc_id"], docs["text"]), F.xxhash64(docs["text"], docs["doc_id"]))
    groups = near_duplicates(
        docs.select(key.alias("doc_id"), docs["text"]), shingle, max_bits, crowd
    )
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    # The whole row travels as one column, so no name of its own can clash.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
