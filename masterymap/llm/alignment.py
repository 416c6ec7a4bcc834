"""How the tokens of two tokenizers lie over each other.

Where a token of both ends at the same byte, the text can be cut. A stretch of
text is halved at a shared cut near its middle, and so are its halves; a stretch
without a cut is a group, whose tokens are linked with each other. Both
tokenizers always cut before a space that follows other text, so the stretches
between such spaces are aligned once for each chunk of documents.

How many documents hold a pair of tokens is counted chunk by chunk and summed in
Spark; each chunk gets the counts of its own pairs back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from masterymap.llm.packing import token_ids
from masterymap.llm.tables import packed_numbers, stored, unpacked_numbers

CHUNK_CHARS = 8 << 20  # text aligned together
LARGE_GROUP = 4096  # links; a larger group counts equal ids together
STRETCH = re.compile(r"(?<=\S)(?= )")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def shared_groups(
    a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups between shared ends: where each starts and stops in ``a`` and in ``b``.

    ``a`` and ``b`` are the ends of both tokenizers' tokens, ascending. Stretch
    after stretch starts at ``a_at`` and ``b_at``, whose last items are where all
    end; both tokenizers share the stretches' ends. All stretches are halved
    together, each at the shared end nearest to its middle.
    """
    i, k, j, m = a_at[:-1], a_at[1:], b_at[:-1], b_at[1:]
    step, groups = np.zeros(len(i), np.int64), []
    while len(i):
        whole = (k - i == 1) | (m - j == 1) | (step > k - i)
        groups.append((i[whole], k[whole], j[whole], m[whole]))
        i, k, j, m, step = (x[~whole] for x in (i, k, j, m, step))
        # From the middle outwards, left and right in turn.
        at = (i + k - 1) // 2 + np.where(step % 2 == 1, 1, -1) * ((step + 1) // 2)
        inside = (at >= i) & (at < k - 1)
        at = np.where(inside, at, i)
        found = np.searchsorted(b, a[at])
        cut = inside & (b[found] == a[at])
        at, found = at[cut] + 1, found[cut] + 1
        i, k = np.concatenate([i[~cut], i[cut], at]), np.concatenate([k[~cut], at, k[cut]])
        j, m = np.concatenate([j[~cut], j[cut], found]), np.concatenate([m[~cut], found, m[cut]])
        step = np.concatenate([step[~cut] + 1, np.zeros(2 * len(at), np.int64)])
    i, k, j, m = (np.concatenate(x) for x in zip(*groups)) if groups else (a_at[:0],) * 4
    order = np.argsort(i)
    return i[order], k[order], j[order], m[order]


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring places."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[at])


def _starts(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Aligner:
    """Aligns stretches of text, which start with a space, by two tokenizers."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        self.a = token_ids(definition | {"added_tokens": []})
        vocab = definition["model"]["vocab"]
        # In a byte-level vocabulary every character of an entry is one byte.
        self.a_size = np.zeros(max(vocab.values()) + 1, np.int64)
        self.a_size[list(vocab.values())] = list(map(len, vocab))
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.n_b = self.b.get_piece_size()
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.n_b)))
        ]
        self.b_size = np.array([*map(len, self.b_bytes)])
        self.space = self.b.piece_to_id("▁")
        # Ids as text with what can follow them.
        numbers = range(max(len(self.a_size), self.n_b))
        self.said = np.array([[f"{n}{end}" for n in numbers] for end in ",|;"], object)

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by both, end to end, and where each stretch starts there.

        Stretches that the pieces don't spell have no ids.
        """
        of_a, of_b = [], []
        for at in range(0, len(stretches), 10_000):
            part = stretches[at : at + 10_000]
            # White space at an end could join with what comes next.
            closed = iter(self.a.measure_words([s for s in part if not s[-1].isspace()]))
            of_a += [self.a.measure([s])[0] if s[-1].isspace() else next(closed) for s in part]
            # This tokenizer adds the first space itself.
            of_b += [ids or [self.space] for ids in self.b.encode([s[1:] for s in part], num_threads=1)]
        spell = self.b_bytes.__getitem__
        if b"".join(map(spell, chain.from_iterable(of_b))) != "".join(stretches).encode("utf-8", "replace"):
            known = [b"".join(map(spell, b)) == s.encode("utf-8", "replace") for s, b in zip(stretches, of_b)]
            of_a, of_b = ([x if ok else x[:0] for x, ok in zip(of, known)] for of in (of_a, of_b))
        a, b = np.frombuffer(b"".join(of_a), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(of_b), np.int64)
        return a, b, _starts([*map(len, of_a)]) // 4, _starts([*map(len, of_b)])


def _links(
    a: np.ndarray, b: np.ndarray, groups: tuple[np.ndarray, ...], n_b: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group, the number and the frequency of the pairs of ids that groups link."""
    i, k, j, m = groups
    width = m - j
    cells = np.where((k - i) * width <= LARGE_GROUP, (k - i) * width, 0)
    group = np.repeat(np.arange(len(i)), cells)
    cell = np.arange(len(group)) - (np.cumsum(cells) - cells)[group]
    pair = a[i[group] + cell // width[group]] * n_b + b[j[group] + cell % width[group]]
    found = [(group, pair, np.ones(len(pair), np.int64))]
    for g in np.flatnonzero(cells == 0):  # equal ids once, with their frequency
        (x, n), (y, o) = (np.unique(part, return_counts=True) for part in (a[i[g] : k[g]], b[j[g] : m[g]]))
        found.append((np.full(len(x) * len(y), g), np.add.outer(x * n_b, y).ravel(), np.outer(n, o).ravel()))
    group, pair, times = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(group, kind="stable") if len(found) > 1 else slice(None)
    return group[order], pair[order], times[order]


def _as_text(aligner: Aligner, a: np.ndarray, b: np.ndarray, groups: tuple[np.ndarray, ...]) -> np.ndarray:
    """The ids of all groups in order, each with the sign that follows it."""
    i, k, j, m = groups
    said = np.empty(len(a) + len(b), object)
    for ids, start, stop, other, last in ((a, i, k, j, 1), (b, j, m, k, 2)):
        sign = np.zeros(len(ids), np.int64)
        sign[stop - 1] = last
        said[np.arange(len(ids)) + np.repeat(other, stop - start)] = aligner.said[sign, ids]
    return said


def align_chunk(aligner: Aligner, texts: list[str | None]) -> dict[str, object]:
    """Counts and groups of each text, and the pairs that each one links.

    ``pairs`` are the chunk's distinct pairs, ascending, ``docs`` the texts that
    hold each; ``used`` and ``times`` list the pairs of one text after another,
    ``n_used`` of them for each text.
    """
    places: dict[str, int] = {}
    cut = []
    for text in texts:
        parts = STRETCH.split(" " + text) if text else []
        cut.append([places.setdefault(p, len(places)) for p in parts])
    a, b, a_at, b_at = aligner.encode(list(places))
    spelt = np.diff(a_at) > 0
    full = [np.append(at[:-1][spelt], at[-1]) for at in (a_at, b_at)]
    groups = shared_groups(np.cumsum(aligner.a_size[a]), np.cumsum(aligner.b_size[b]), *full)
    group_at = np.searchsorted(groups[0], a_at)
    of_group, pairs, times = _links(a, b, groups, aligner.n_b)
    pair_at = np.searchsorted(of_group, group_at)
    counts = np.stack([np.diff(a_at), np.diff(b_at), np.diff(group_at), _sums(times, pair_at)], axis=1)
    ids = _as_text(aligner, a, b, groups).tolist()
    at = (a_at + b_at).tolist()
    said = ["".join(ids[i:j]) for i, j in zip(at, at[1:])]

    if not spelt.all():
        cut = [c if spelt[c].all() else [] for c in cut]
    digests = [hashlib.sha256("".join(map(said.__getitem__, c))[:-1].encode()).hexdigest() if c else "" for c in cut]

    owner = np.repeat(np.arange(len(texts)), [*map(len, cut)])
    stretch = np.fromiter(chain.from_iterable(cut), np.int64, len(owner))
    text_at = _starts([*map(len, cut)])
    of_text = [_sums(counts[stretch, c], text_at) for c in range(4)]
    # The pairs of every stretch of every text, summed for each text.
    known, number = np.unique(pairs, return_inverse=True)
    n = np.diff(pair_at)[stretch]
    entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - pair_at[stretch], n)
    keys = np.repeat(owner, n) * max(len(known), 1) + number[entry]
    order = np.argsort(keys, kind="stable")
    keys, entry = keys[order], entry[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    who, used = np.divmod(keys[firsts], max(len(known), 1))
    docs = np.bincount(used, minlength=len(known))
    # Stretches of texts that a tokenizer doesn't spell leave pairs that no text holds.
    held = docs > 0
    return {
        **dict(zip(COUNTS, of_text)),
        "groups_sha256": digests,
        "pairs": known[held],
        "docs": docs[held],
        "used": (np.cumsum(held) - 1)[used],
        "times": _sums(times[entry], np.append(firsts, len(entry))),
        "n_used": np.bincount(who, minlength=len(texts)),
    }


def _chunks(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Aligned chunks of documents, one row each."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_level, pieces)
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            size = batch["text"].map(lambda t: len(t or "")).cumsum()
            for _, part in batch.groupby(size // CHUNK_CHARS):
                row = align_chunk(aligner, [t or None for t in part["text"]])
                row |= {k: packed_numbers(row[k]) for k in ("used", "n_used")}
                row |= {"times": zstandard.compress(row["times"].tobytes(), 1)}
                row |= {"chunk": task << 32 | number}
                row |= {"doc_ids": part["doc_id"].astype(object).where(part["doc_id"].notna(), None).to_list()}
                yield pd.DataFrame([row])
                number += 1

    return docs.select("doc_id", "text").mapInPandas(
        align,
        "chunk long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>,"
        " n_links array<long>, groups_sha256 array<string>, pairs array<long>, docs array<long>,"
        " used binary, n_used binary, times binary",
    )


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every whole text.

    ``byte_level`` is the definition of a byte-level BPE tokenizer (A),
    ``pieces`` a sentencepiece model (B); special strings are plain text.
    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256). The count of a pair of ids is the number of documents that
    link it; ``count_sum`` adds it up over a document's links, and ``n_best``
    counts the links whose pair is the most frequent one of its A id. Null and
    empty texts, and those that a tokenizer changes, have no tokens: zeros and an
    empty digest. Repeated rows count as documents of their own; other columns
    are ignored.
    """
    chunks = stored(_chunks(docs, byte_level, pieces), "aligned")
    size = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    held = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("chunk", "p.pairs", "p.docs")
    counts = held.groupBy("pairs").agg(F.sum("docs").alias("count"))
    # An id of A has at most as many pairs as B has ids.
    of_a = Window.partitionBy(F.floor(F.col("pairs") / size))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_a))
    replies = held.select(F.col("chunk").alias("asked_by"), "pairs").join(counts, "pairs")

    def total(chunk: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row, replies = chunk.iloc[0], replies.sort_values("pairs")
        used, times = unpacked_numbers(row["used"]), np.frombuffer(zstandard.decompress(row["times"]), np.int64)
        owner = np.repeat(np.arange(len(row["n_a"])), unpacked_numbers(row["n_used"]))
        sums = np.zeros((2, len(row["n_a"])), np.int64)
        for at, value in enumerate(("best", "count")):
            np.add.at(sums[at], owner, replies[value].to_numpy(np.int64)[used] * times)
        kept = {k: row[k] for k in (*COUNTS, "groups_sha256")}
        ids = pd.array([None if i is None or i != i else int(i) for i in row["doc_ids"]], "Int64")
        return pd.DataFrame({"doc_id": ids, "n_best": sums[0], "count_sum": sums[1], **kept})

    return (
        chunks.drop("pairs", "docs")
        .groupBy("chunk")
        .cogroup(replies.groupBy("asked_by"))
        .applyInPandas(
            total,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long,"
            " count_sum long, groups_sha256 string",
        )
    )
