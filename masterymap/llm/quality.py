"""Quality classifier: labelled neighbours vote in a latent-semantic space.

The form of a text tells junk from prose in any language: runs of symbols,
shouted words, table debris, stuttered words. Each text is described by how
often each word shape occurs, weighted by inverse document frequency, and
projected onto the leading singular vectors of a labelled sample. The
projected sample is small and is broadcast with the tasks; every document is compared
with all of it in blocks, and its nearest neighbours vote with their labels,
weighted by cosine.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TERMS = 1024  # slots of the term vector; slot 0 counts repeated words
PIECE = 12  # characters of a word shape that are counted together
NEIGHBOURS = 25
BLOCK = 512  # documents compared with the sample at once
CACHED_WORDS = 400_000
REPEATS_WEIGHT = 3.0  # repeated words are one slot against many word shapes

_RUNS = [
    (re.compile(r"[^\W\d_]+"), lambda m: _letters(m.group())),
    (re.compile(r"\d+"), "0"),
    (re.compile(r"(\W)\1+"), r"\1\1"),
]


def _letters(run: str) -> str:
    if run.islower():
        return "a"
    if run.isupper():
        return "A" if len(run) > 1 else "I"
    return "Aa" if run[1:].islower() else "aA"


def word_shape(word: str) -> str:
    """Shape of a word: letters by case, digits as 0, symbols as they are.

    Runs are shortened, so ``THE!!!`` gives ``A!!`` and ``Of,`` gives ``Aa,``.
    """
    for pattern, to in _RUNS:
        word = pattern.sub(to, word)
    return word


class _Slots(dict):
    """Slots of each word met, worked out once per distinct word.

    A long shape, such as a line of a language without spaces, has one slot
    for every ``PIECE`` characters.
    """

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        shape = word_shape(word)
        pieces = (shape[i : i + PIECE] for i in range(0, len(shape), PIECE))
        slots = [1 + zlib.crc32(p.encode("utf-8", "replace")) % (TERMS - 1) for p in pieces]
        self[word] = slots
        return slots


def term_counts(text: str | None, slots: _Slots) -> np.ndarray:
    """How often each slot's word shape occurs in the whole text."""
    words = (text or "").split()
    found = np.fromiter(chain.from_iterable(map(slots.__getitem__, words)), np.int64)
    counts = np.bincount(found, minlength=TERMS).astype(np.float32)
    counts[0] = sum(map(eq, words, words[1:]))
    return counts


@dataclass
class NeighbourModel:
    """A labelled sample in the latent space and what takes texts there."""

    weights: np.ndarray  # inverse document frequency by slot
    axes: np.ndarray  # slots x dimensions
    vectors: np.ndarray  # labelled texts, unit length
    labels: np.ndarray
    prior: float  # score of a text without any word

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (np.log1p(counts) * self.weights) @ self.axes
        length = np.linalg.norm(latent, axis=1, keepdims=True)
        return latent / np.where(length > 0, length, 1)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosine = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        # Far neighbours of a text in a thin region count much less.
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 16
        total = weight.sum(axis=1)
        vote = (weight * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(total > 0, vote, self.prior).astype(np.float64)


def fit_neighbours(
    counts: np.ndarray, labels: np.ndarray, dimensions: int = 48
) -> NeighbourModel:
    """Latent-semantic axes and vectors of labelled term counts."""
    n = len(labels)
    if not n:
        return NeighbourModel(
            np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
            np.zeros((0, 1), np.float32), labels, 0.5,
        )
    weights = (np.log((1 + n) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    weights[0] *= REPEATS_WEIGHT
    terms = np.log1p(counts) * weights
    # The Gram matrix is TERMS x TERMS, however many texts are labelled.
    _, axes = np.linalg.eigh(terms.T @ terms)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions], np.float32)
    model = NeighbourModel(weights, axes, np.zeros((0, 1)), labels, float(labels.mean()))
    model.vectors = model.project(counts).astype(np.float32)
    return model


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 6000
) -> NeighbourModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by hash.

    ``labels`` holds ``doc_id`` and the 0/1 ``label``; rows with a null in
    either are left out, and a document labelled twice takes the mean. Only
    term counts of the chosen texts reach the driver. Without any labelled
    document every score is 0.5.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    @pandas_udf("binary")
    def counts_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = _Slots()
        for texts in batches:
            yield pd.Series([term_counts(t, slots).tobytes() for t in texts])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where("text is not null")
        .select("label", counts_of("text").alias("counts"))
        .limit(2 * max_labelled)
        .collect()
    )
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.float32)
    return fit_neighbours(
        counts.reshape(-1, TERMS), np.array([r.label for r in rows], np.float32)
    )


def quality_score(model: NeighbourModel, text: Column) -> Column:
    """Score 0 to 1 of each whole text; null and empty texts get the label mean."""
    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = _Slots()
        for texts in batches:
            found = []
            for at in range(0, len(texts), BLOCK):
                part = texts.iloc[at : at + BLOCK]
                counts = np.stack([term_counts(t, slots) for t in part])
                filled = counts.any(axis=1)
                found.append(np.where(filled, model.score(counts), model.prior))
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return score(text)
