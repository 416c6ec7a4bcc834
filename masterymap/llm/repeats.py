"""Long passages that occur in several documents, found by recompression.

Rounds of naming shorten every text: runs of equal symbols, then pairs of
neighbours, become one symbol each. A name follows from what the symbol spells,
so all tasks name alike, and whether two neighbours join depends only on words
close by. So the copies of a passage get the same symbols but for their edges.

In every window of words the inner symbol with the lowest name is its landmark.
Windows in a row mostly share one, which leaves a landmark for about 18 words.
Spark then works on landmarks, in three rounds of growing precision:

1. which landmarks, with the words next to them, stand in several documents;
2. which of those have an earlier copy with all their windows;
3. for the rest, near the edges of repeats, which single windows do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import lcm

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from masterymap.llm.tables import stored

BLOCK_BYTES = 1 << 20  # text read together
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
LETTERS = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)
NEVER = np.uint64((1 << 64) - 1)
LOW = np.uint64(32)
_POWERS: dict[int, np.ndarray] = {}  # of each base, as far as needed yet


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    """The first powers of an odd number, modulo 2**64."""
    if size > len(_POWERS.get(base, ())):
        found = np.full(1 << size.bit_length(), base, np.uint64)
        found[0] = 1
        _POWERS[base] = np.cumprod(found, dtype=np.uint64)
    return _POWERS[base][:size]


class Spans:
    """Hashes of any stretches of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray, base: int):
        self.inverse = powers(pow(base, -1, 1 << 64), len(values))
        found = np.cumsum(values * powers(base, len(values)), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), found])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def read_words(texts: list[str | bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, end to end, and where each text starts and ends."""
    data = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "replace") for t in texts]
    found = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(WHITE[found], prepend=True))
    start, end = edges[::2], edges[1::2]
    words = Spans(LETTERS[found], 0x5851F42D4C957F2D).of(start, end)
    return words, np.searchsorted(start, np.cumsum([0, *(len(d) + 1 for d in data)]))


def rounds(window: int) -> list[int]:
    """The longest symbols, in words, that may join in each round.

    Rounds are added while what they blur at both ends of a window stays below
    half of it.
    """
    found = []
    while sum(margins([*found, 1 << len(found)])) <= window // 2:
        found.append(1 << len(found))
    return found


def margins(joining: list[int]) -> tuple[int, int]:
    """Words before and after the start of a symbol that decide on it and its name.

    In each round a start depends on the neighbours in a run and then in a pair.
    """
    reach = 2 * sum(joining)
    return reach, reach + 2 * max(joining, default=0) + (not joining)


def symbols(words: np.ndarray, first: np.ndarray, joining: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where symbols start after all rounds, and their names; none crosses a ``first`` word."""
    start, name, size = np.arange(len(words)), words, np.ones(len(words), np.int64)
    longest = 2 * max(joining, default=0)
    for number, most in enumerate(joining):
        for runs in (True, False):
            short = size <= most
            joined = short[1:] & short[:-1] & ~first[start[1:]]
            if runs:
                joined &= name[1:] == name[:-1]
            else:
                # A name's bit says on which side of a pair it may stand, so pairs never overlap.
                right = (name >> np.uint64(number)) & np.uint64(1) == 1
                joined &= ~right[:-1] & right[1:]
            heads = np.flatnonzero(np.concatenate([[True], ~joined]))
            total = np.add.reduceat(size, heads)
            if runs:  # runs can be of any length; from some length on they are all just long
                new = name[heads] + np.minimum(total, longest + 1).astype(np.uint64)
            else:
                new = name[heads] * np.uint64(0x9E3779B97F4A7C15) + name[np.minimum(heads + 1, len(name) - 1)]
            name = np.where(np.diff(heads, append=len(name)) > 1, mixed(new), name[heads])
            start, size = start[heads], total
    return start, name


def landmarks(words: np.ndarray, ends: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Stretches of windows with the same landmark: text, first and last window, hashes.

    ``core`` is the hash of what all windows with that landmark hold, in any
    text, and ``context`` that of all words of these windows.
    """
    joining = rounds(window)
    before, after = margins(joining)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    at = np.flatnonzero(text[: len(words) - window + 1] == text[window - 1 :]) if len(words) >= window else np.zeros(0, int)
    if not len(at):
        return dict.fromkeys(("text", "first", "last", "core", "context"), np.zeros(0, np.int64))
    start, name = symbols(words, np.diff(text, prepend=-1) > 0, joining)
    least = np.full(len(words), NEVER)
    least[start] = name >> LOW << LOW | start.astype(np.uint64)
    width, span = window - before - after + 1, 1
    size = len(words) - width + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    mark = np.minimum(least[:size], least[width - span :][:size])[at + before]
    heads = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (np.diff(text[at]) != 0)))
    first, last = at[heads], at[np.append(heads[1:], len(at)) - 1]
    spans = Spans(words, 0x2545F4914F6CDD1D)
    # Without a landmark, the windows lie in a long run of a few words in turn.
    none = mark[heads] == NEVER
    place = np.where(none, first + before, (mark[heads] & np.uint64((1 << 32) - 1)).astype(np.int64))
    core = spans.of(place - before, place + after)
    turn = lcm(*range(1, max(joining, default=1) + 1))
    core[none] = mixed(sum(words[place[none] + i] for i in range(turn)))
    context = spans.of(first, last + window) + (place - first).astype(np.uint64)
    of = text[first]
    return {"text": of, "first": first - ends[of], "last": last - ends[of], "core": core.view(np.int64), "context": context.view(np.int64)}


def _blocks(texts: pd.Series) -> Iterator[pd.Series]:
    size = texts.map(lambda t: len(t or "")).cumsum()
    for _, part in texts.groupby(size // BLOCK_BYTES):
        yield part


def _marks(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in _blocks(batch["text"]):
                found = pd.DataFrame(landmarks(*read_words(texts.to_list()), window))
                of = batch.loc[texts.index[found["text"]], ["doc_id", "copy"]]
                yield found.drop(columns="text").assign(doc_id=of["doc_id"].to_numpy(), copy=of["copy"].to_numpy())

    # Without an id a document is neither earlier nor later than others.
    return docs.where("doc_id is not null").select("doc_id", "copy", "text").mapInPandas(
        find, "doc_id long, copy int, first int, last int, core long, context long"
    )


def _single_windows(asked: DataFrame, window: int) -> DataFrame:
    """The distinct windows asked for, with a hash of 96 bits each.

    ``again`` lists where a window stands again in its document, if it does.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words, _ = read_words([zstandard.decompress(row.packed)])
                at = np.unique(np.concatenate([np.arange(i, j + 1) for i, j in zip(row.firsts, row.lasts)]))
                a, b = (Spans(w, p).of(at, at + window) for w, p in ((words, 0x5851F42D4C957F2D), (mixed(words), 0x2545F4914F6CDD1D)))
                found = pd.DataFrame({"doc_id": row.doc_id, "copy": row.copy, "first": at, "again": None, "a": a.view(np.int64), "b": (b >> LOW).astype(np.uint32).view(np.int32)})
                if found["a"].duplicated().any():
                    more = found[found.duplicated(["a", "b"])].groupby(["a", "b"])["first"].agg(list)
                    found = found.drop_duplicates(["a", "b"]).drop(columns="again").join(more.rename("again"), ["a", "b"])
                    found["again"] = found["again"].astype(object).where(found["again"].notna(), None)
                yield found

    return asked.mapInPandas(find, "doc_id long, copy int, first int, again array<int>, a long, b int")


def packed_texts(docs: DataFrame) -> DataFrame:
    """Documents with compressed texts, which shuffles carry at half the size."""

    @pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(3).compress
        return texts.map(lambda t: compress((t or "").encode("utf-8", "replace")))

    return docs.select("doc_id", "copy", pack("text").alias("packed"))


def _kept(packed: Column, firsts: Column, lasts: Column, window: int) -> Column:
    """Words of each text, how many the given windows cover, and a digest of the others."""

    @pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def keep(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, last in zip(texts, firsts, lasts):
            words = left = zstandard.decompress(data).split()
            if first is not None:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, last + window, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    return keep(packed, firsts, lasts)


def _by_document(spans: DataFrame) -> DataFrame:
    """All spans of each document in one row; a document has no more than words."""
    found = spans.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return found.select("doc_id", "copy", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, copy, first, last): windows whose words also stand in a document with a smaller id.

    Each row stands for all windows from ``first`` to ``last``. Of overlapping
    ones it lists as many as are needed to cover all their words. ``docs`` has
    doc_id, text and copy, which tells rows with equal ids apart.
    """
    marks = stored(_marks(docs, window), "landmarks")
    cores = marks.groupBy("core").agg(
        F.min("doc_id").alias("least"),
        F.max("doc_id").alias("most"),
        (F.min("context") < F.max("context")).alias("several"),
    )
    shared = stored(marks.join(cores.where("least < most").select("core", "several"), "core"), "shared")
    earliest = shared.groupBy("core", "context").agg(F.min("doc_id").alias("earliest"))
    shared = stored(shared.join(earliest, ["core", "context"]).drop("core", "context"), "shared")
    whole = shared.where("earliest < doc_id").select("doc_id", "copy", "first", "last")

    # The first document of each context stands for all others with it.
    unsure = _by_document(shared.where("earliest = doc_id and several"))
    windows = stored(_single_windows(packed_texts(docs).join(unsure, ["doc_id", "copy"]), window), "windows")
    known = windows.groupBy("a", "b").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    single = windows.join(known.where("least < most"), ["a", "b"]).where("least < doc_id")
    places = F.concat(F.array("first"), F.coalesce("again", F.array().cast("array<int>")))
    single = single.select("doc_id", "copy", F.explode(places).alias("first"))
    return whole.unionByName(single.withColumn("last", F.col("first")))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of every text without passages that earlier documents hold.

    Words are what stands between ASCII white space. Every word goes that is
    covered by ``window`` consecutive words which also stand in a document with
    a smaller doc_id, whatever is removed there. Returns (doc_id, n_words,
    n_removed, kept_sha256), the digest of the kept words joined by one space. A
    null text has no words. Rows with equal ids, repeated rows too, take nothing
    from each other; rows without an id keep everything. Other columns are
    ignored.
    """
    rows = docs.select("doc_id", "text", F.hash("text").alias("copy"))
    removed = _by_document(repeated_windows(rows, window))
    found = packed_texts(rows).join(removed, ["doc_id", "copy"], "left")
    kept = _kept(F.col("packed"), F.col("firsts"), F.col("lasts"), window)
    return found.select("doc_id", kept.alias("kept")).select("doc_id", "kept.*")
