"""Toxicity: a classifier learned from confirmed toxic texts and unlabelled ones.

Labels confirm toxic texts; a text without that label may still be toxic. The
classifier therefore learns from positives and unlabelled texts under the
non-negative risk estimate: with the share ``prior`` of toxic texts in the
corpus, the loss of clean texts is the unlabelled loss less the toxic texts'
part of it, and never less than zero. A single word can make a long text
toxic, so features say whether a piece of a word occurs anywhere in
the text, not how often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from masterymap.llm.tables import packed_numbers, unpacked_numbers

SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS  # hashed pieces of text
SIZES = (4, 6)  # bytes of a piece
PIECE_BYTES = 1 << 20  # bytes of a text worked on at once
# Everything in ASCII but letters ends a word.
_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def text_slots(text: str | None) -> np.ndarray:
    """Slots of all pieces of the whole lower-cased text.

    A piece is a run of ``SIZES`` bytes, word edges included, hashed by a
    polynomial that grows byte by byte for all places of the text together.
    """
    raw = b" " + (text or "").lower().encode("utf-8", "replace").translate(_SPACED) + b" "
    found = []
    for at in range(0, len(raw), PIECE_BYTES):
        data = np.frombuffer(raw[at : at + PIECE_BYTES + max(SIZES) - 1], np.uint8)
        value = np.zeros(len(data), np.uint32)
        for size in range(1, max(SIZES) + 1):
            places = len(data) - size + 1
            if places <= 0:
                break
            value = value[:places] * np.uint32(0x01000193) + data[size - 1 :] + np.uint32(1)
            if size in SIZES:
                found.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def packed_features(text: str | None) -> bytes:
    """The distinct slots of a text, as compressed steps from one to the next."""
    return packed_numbers(np.diff(np.unique(text_slots(text)), prepend=np.uint32(0)))


def _slots_of(features: bytes) -> np.ndarray:
    return np.cumsum(unpacked_numbers(features), dtype=np.int64)


@dataclass
class ToxicityModel:
    index: np.ndarray  # feature number by slot
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = self.index[text_slots(text)]
        found = np.unique(found[found >= 0])
        return float(_sigmoid(self.bias + self.weights[found].sum()))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(
    toxic: list[bytes],
    unlabelled: list[bytes],
    prior: float,
    features: int = 2048,
    steps: int = 300,
) -> ToxicityModel:
    """Logistic classifier under the non-negative positive-unlabelled risk.

    Texts come as :func:`packed_features`, which keeps a sample small.
    Keeps the ``features`` slots that toxic texts hold most in excess of
    unlabelled ones, then follows the gradient of the corrected risk. While
    the estimated loss of clean texts is below zero, its gradient is
    reversed, which undoes the overfit instead of deepening it. Without
    toxic texts every score is ``prior``.
    """
    prior = min(max(prior, 1e-4), 0.9)
    index = np.full(SLOTS, -1, np.int16)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(index, np.zeros(0), base)
    share = [np.zeros(SLOTS, np.float32) for _ in range(2)]
    for counts, texts in zip(share, (toxic, unlabelled)):
        for text in texts:
            counts[_slots_of(text)] += 1 / len(texts)
    # Share of toxic texts less what clean texts alone would show.
    clean = np.maximum(share[1] - prior * share[0], 0) / (1 - prior)
    floor = 2 / len(unlabelled)
    gain = share[0] * np.log((share[0] + floor) / (clean + floor))
    kept = np.flatnonzero(gain > 0)
    kept = kept[np.argsort(-gain[kept], kind="stable")[:features]]
    index[kept] = np.arange(len(kept))

    def matrix(texts: list[bytes]) -> np.ndarray:
        x = np.zeros((len(texts), len(kept)), np.float32)
        for row, text in zip(x, texts):
            found = index[_slots_of(text)]
            row[found[found >= 0]] = 1
        return x

    p, u = matrix(toxic), matrix(unlabelled)
    w, b = np.zeros(len(kept), np.float32), base
    m, v = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        fp, fu = p @ w + b, u @ w + b
        clean_loss = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        sp, su = _sigmoid(fp), _sigmoid(fu)
        gp = prior * (sp - 1) / len(p)  # toxic texts scored as toxic
        gu, gq = su / len(u), -prior * sp / len(p)  # clean part of the unlabelled
        if clean_loss < 0:
            gp, gu, gq = 0 * gp, -gu, -gq
        grad = np.append((gp + gq) @ p + gu @ u + 1e-4 * w, (gp + gq).sum() + gu.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), b - float(move[-1])
    return ToxicityModel(index, w, b)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_toxic: int = 2000,
    max_unlabelled: int = 4000,
    prior: float | None = None,
) -> ToxicityModel:
    """Fit on bounded samples, chosen by hash, of toxic and of other texts.

    ``labels`` holds ``doc_id`` and the 0/1 ``label``; only its ones are used
    as examples. The unlabelled sample is drawn from all of its documents with
    their labels left aside. ``prior`` defaults to the share of ones. Rows
    with a null id or label are left out; a document labelled twice counts as
    toxic if either label says so.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
    )
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = (
        known.where("toxic = 1").orderBy(*order).limit(max_toxic)
        .select("doc_id", F.lit(True).alias("confirmed"))
        .unionByName(
            known.orderBy(*order).limit(max_unlabelled)
            .select("doc_id", F.lit(False).alias("confirmed"))
        )
    )

    @pandas_udf("binary")
    def features_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([packed_features(t) for t in texts])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.groupBy("doc_id").agg(F.collect_list("confirmed").alias("in"))), "doc_id")
        .select("in", features_of("text").alias("features"))
        .limit(2 * (max_toxic + max_unlabelled))
        .collect()
    )
    found = [(r["in"], bytes(r.features)) for r in rows]
    return fit_positive_unlabelled(
        [x for groups, x in found if True in groups],
        [x for groups, x in found if False in groups],
        float(prior),
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that each whole text is toxic; a null text counts as empty."""
    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
