"""Packing of tokenized documents into sequences of a fixed length.

A document that is too long is cut into full pieces, of which the first may be
shorter. Pieces go into open sequences by the sum-of-squares rule: counting
the open sequences by the room they have left, each piece goes where the sum
of the squared counts becomes smallest. That keeps many different gaps open,
so that later pieces find one that they fill.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from masterymap.llm.tables import stored
from masterymap.llm.tokens import PRE_TOKEN, WordValues, _byte_letters, special_ids

END = np.uint32(0).tobytes()  # the id that ends every document
PIECES_AT_ONCE = 100_000  # pieces packed together
PIECE_TYPE = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def token_ids(definition: dict) -> WordValues:
    """Ids of whole texts as bytes of unsigned 32-bit numbers, low byte first.

    New words are encoded in one go and the ids dealt back to them by length.
    """
    letters = {c: b for b, c in enumerate(_byte_letters())}
    special = special_ids(definition)
    ranks = {
        bytes(letters[c] for c in token): i
        for token, i in definition["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        size[i] = len(token)

    def measure(stretches: list[str]) -> list[bytes]:
        return [np.array(encoding.encode_ordinary(s), "<u4").tobytes() for s in stretches]

    def measure_words(stretches: list[str]) -> list[bytes]:
        if not stretches:
            return []
        ids = np.array(encoding.encode_ordinary("".join(stretches)), "<u4")
        ends = np.cumsum([len(s.encode("utf-8", "replace")) for s in stretches])
        cuts = 4 * (np.searchsorted(np.cumsum(size[ids]), ends) + 1)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    return WordValues(
        measure, {t: np.uint32(i).tobytes() for t, i in special.items()}, measure_words
    )


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of a document's ids."""
    total = len(ids) // 4
    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
    return [
        (i, a, b - a, crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]


def document_pieces(text: Column, tokenizer: str, capacity: int) -> Column:
    """Pieces of each whole text's ids and the end id; null counts as empty."""
    definition = json.loads(tokenizer)

    @pandas_udf(PIECE_TYPE)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = token_ids(definition)
        for texts in batches:
            yield pd.Series(
                [
                    [
                        dict(zip(("piece", "start", "length", "ids_crc32"), p))
                        for p in cut_pieces(b"".join(values) + END, capacity)
                    ]
                    for values in ids.of([t or "" for t in texts])
                ]
            )

    return pieces(text)


def _cheapest(count: np.ndarray, length: int, capacity: int) -> int:
    """The gap whose use leaves the smallest sum of squares; ``capacity``: a new sequence."""
    gaps = np.flatnonzero(count[length:capacity]) + length
    if not len(gaps):
        return capacity
    left = gaps - length
    change = np.where(left > 0, 2 * count[left] + 1, 0) - 2 * count[gaps] + 1
    best = int(change.argmin())
    return int(gaps[best]) if change[best] <= 2 * count[capacity - length] + 1 else capacity


def _tightest(count: np.ndarray, length: int, capacity: int) -> int:
    """The smallest gap with room enough; ``capacity``: a new sequence."""
    gap = length + int(count[length:capacity].argmax()) if length < capacity else capacity
    return gap if gap < capacity and count[gap] else capacity


def _place(
    lengths: np.ndarray, capacity: int, choose: Callable[[np.ndarray, int, int], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed one after the other."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by room left
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, opened = np.zeros((2, len(lengths)), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        gap = choose(count, length, capacity)
        if gap == capacity:
            sequence, opened = opened, opened + 1
        else:
            sequence = waiting[gap].pop()
            count[gap] -= 1
        places[:, i] = sequence, capacity - gap
        if gap > length:
            waiting[gap - length].append(sequence)
            count[gap - length] += 1
    return places[0], places[1]


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed in the order given.

    Moving a sequence from one gap to a smaller one changes two of the squared
    counts, so the best gap is found from the counts alone. Full sequences
    leave the counts, which makes filling one the cheapest move. The rule
    keeps sequences open for pieces to come; when none are left, the pieces of
    those still open are placed again, longest first, each in the tightest gap.
    """
    sequence, offset = _place(lengths, capacity, _cheapest)
    filled = np.bincount(sequence, lengths) if len(lengths) else np.zeros(0)
    again = np.flatnonzero(filled[sequence] < capacity)
    again = again[np.argsort(-lengths[again], kind="stable")]
    moved, at = _place(lengths[again], capacity, _tightest)
    if len(again) and moved.max() + 1 < len(np.unique(sequence[again])):
        sequence[again], offset[again] = len(filled) + moved, at
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    together: int = PIECES_AT_ONCE,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every document, empty and null texts too, has its ids and one end id. Full
    pieces are sequences of their own; the others are dealt evenly into groups
    of about ``together`` pieces that are packed side by side. Repeated rows
    and ids are packed as they come; other columns of ``docs`` are ignored.
    """
    pieces = stored(
        docs.select(
            "doc_id", F.explode(document_pieces(F.col("text"), tokenizer, capacity)).alias("p")
        ).select("doc_id", "p.*"),
        "pieces",
    ).withColumn("place", F.monotonically_increasing_id())
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // together))

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place", kind="stable")
        # A fixed shuffle: neighbours in a table often have like lengths.
        part = part.iloc[np.random.default_rng(0).permutation(len(part))]
        sequence, offset = sum_of_squares(part["length"].to_numpy(), capacity)
        return part.assign(sequence_id=2 * (sequence * groups + key[0]), offset=offset).drop(
            columns=["place", "group"]
        )

    columns = [f for f in pieces.schema.fields if f.name != "place"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
    packed = (
        short.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )
    full = pieces.where(F.col("length") == capacity).select(
        *(f.name for f in columns),
        (2 * F.col("place") + 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return packed.unionByName(full)
