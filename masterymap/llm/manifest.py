"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a source are the leaves of a tree, and the roots of all sources are
the leaves of one more. At every level each node meets its siblings in joins on
their computed places; the first node of each run then gives the parent. The
siblings on a leaf's way up are its proof: with them, anyone who holds the row
can work out the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterymap.llm.tables import stored


def as_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def digest_of(*digests: Column) -> Column:
    """Digest of several digests, which are read as text."""
    return F.unhex(F.sha2(as_text(F.concat(*digests)), 256))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    fields = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(f, F.lit("-")) for f in fields)), 256))


def sibling(place: Column, step: int, arity: int) -> Column:
    """Place of the node ``step`` slots further on in the run, around its end."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1))
    slot = place % arity
    return place - slot + (slot + step) % arity


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, from 0 in the given order, and the tree's ``size``.

    The rows are sorted over all tasks, so a large tree spreads over many of
    them; only the row counts of each tree and task are summed up.
    """
    ordered = stored(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()),
        "ordered",
    ).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree",
        "part",
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("start")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    return (
        ordered.join(parts, ["tree", "part"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("at", "part", "shift")
    )


def grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of all trees, leaves first, and the roots that lie at each height.

    A level holds the nodes that have a parent, with the digests to their
    ``left`` and ``right`` in their run. The last run of a level may be short.
    """
    levels, roots = [], []
    nodes, most = leaves, leaves.agg(F.max("size")).first()[0] or 0
    while True:
        roots.append(nodes.where("size = 1").drop("size"))
        if most <= 1:
            return levels, roots
        met = below = nodes.where("size > 1")
        for step in range(1, arity):
            # A node goes where those stand that have it as their sibling.
            there = sibling(F.col("place"), arity - step, arity).alias("place")
            met = met.join(below.select("tree", there, F.col("digest").alias(f"next{step}")), ["tree", "place"], "left")
        slot, nothing = F.col("place") % arity, F.lit(b"")
        around = {step: slot + step >= arity for step in range(1, arity)}
        met = met.withColumns(
            {
                "left": F.concat(*(F.when(a, F.coalesce(f"next{s}", nothing)).otherwise(nothing) for s, a in around.items())),
                "right": F.concat(*(F.when(a, nothing).otherwise(F.coalesce(f"next{s}", nothing)) for s, a in around.items())),
            }
        ).drop(*(f"next{s}" for s in around))
        levels.append(stored(met, "level"))
        nodes = levels[-1].where(F.col("place") % arity == 0).select(
            "tree",
            (F.col("place") / arity).cast("long").alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            digest_of(F.col("digest"), F.col("right")).alias("digest"),
        )
        most = -(-most // arity)


def proofs(levels: list[DataFrame], roots: list[DataFrame], arity: int) -> DataFrame:
    """Every leaf with the ``path`` of its siblings, and the ``top`` of its tree.

    ``roots`` bring the top and the path from there on. Paths travel down from
    parents, so that a run's leaves share one copy of what lies above them.
    """
    rows = roots[-1]
    for level, tops in zip(reversed(levels), reversed(roots[:-1])):
        above = rows.select("tree", F.col("place").alias("parent"), "path", "top")
        run = F.array(F.struct("left", "right"))
        rows = (
            level.withColumn("parent", (F.col("place") / arity).cast("long"))
            .join(above, ["tree", "parent"])
            .withColumn("path", F.concat(run, "path"))
            .drop("parent", "size", "left", "right")
            .unionByName(tops)
        )
    return rows


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, run: digest_of(run["left"], node, run["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings, from the leaf's own level up, left to right."""
    runs = F.transform(path, lambda run: as_text(F.concat(run["left"], run["right"])))
    return F.unhex(F.sha2(F.array_join(runs, ""), 256))


def manifest(docs: DataFrame, received: Column | None = None, arity: int = 3) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a received text fits them.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified),
    digests as lower-case hex. A leaf covers doc_id, source, lang, n_chars and
    text; a source's leaves ascend by doc_id, rows with equal ids by digest,
    and sources by their bytes, null first. ``received`` is the text as another
    copy of the dataset holds it (by default the same): ``folded_root`` follows
    from it and the original siblings, and ``verified`` tells if that is the
    root. Repeated rows are leaves of their own; no documents give no rows;
    other columns are ignored.
    """
    text = docs["text"]
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        # Sorts like the source's bytes, with null before the empty text.
        F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("-")).alias("tree"),
        docs["doc_id"],
        row_digest(*fields, text).alias("digest"),
        row_digest(*fields, text if received is None else received).alias("received"),
    )
    levels, roots = grow(stored(numbered(stored(leaves, "leaves"), "doc_id", "digest"), "leaves"), arity)

    tops = roots[0].select("tree", "digest")
    for found in roots[1:]:
        tops = tops.unionByName(found.select("tree", "digest"))
    sources = stored(numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source"), "sources")
    source_levels, source_roots = grow(sources, arity)
    no_path = F.array().cast("array<struct<left:binary,right:binary>>")
    # One row: the root of all.
    root = next((r[0] for tree in source_roots if (r := tree.select("digest").first())), None)
    source_roots = [r.withColumns({"path": no_path, "top": F.col("digest")}) for r in source_roots]
    # Only the lowest level of a tree has columns of its own.
    of_sources = stored(proofs(source_levels, source_roots, arity).select(F.col("source").alias("tree"), "path", F.col("digest").alias("top")), "sources")

    rows = proofs(levels, [r.join(of_sources, "tree") for r in roots], arity)
    whole = F.lit(None if root is None else bytes(root)).cast("binary")
    return rows.withColumn("folded", folded(F.col("received"), F.col("path"))).select(
        "doc_id",
        as_text(F.col("digest")).alias("leaf"),
        as_text(F.col("top")).alias("subroot"),
        as_text(whole).alias("root"),
        as_text(path_digest(F.col("path"))).alias("proof_sha256"),
        as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == whole).alias("verified"),
    )
