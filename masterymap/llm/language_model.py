"""Text scores from a hierarchical Pitman-Yor language model.

Every preceding word is a restaurant, every word a dish. A customer is one
occurrence of a word after that preceding word; who opens a new table orders
from the parent, a restaurant that all share, so that rare words are known
wherever wherever they were seen. Seatings are sampled by Gibbs sweeps. Predictions use
the mean tables of the samples: a word's probability is linear in its own
tables, so this is the mean probability but for how two large sums vary together.

Training texts are counted in chunks. The counts of a word from all chunks
meet in one bucket, where its tables in all restaurants are sampled together,
and each chunk gets back what it needs to score its own texts. A restaurant's
tables are spread over the buckets. While it samples, a bucket scales its own
tables of a restaurant by the share of followers that it holds, which the chunks
tell; predictions use the sums over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterymap.llm.tables import (
    packed_ascending,
    packed_counts,
    packed_numbers,
    stored,
    unpacked_ascending,
    unpacked_counts,
    unpacked_numbers,
)

CHUNK_BYTES = 12 << 20  # text counted together
BUCKET_TOKENS = 4_000_000  # tokens whose words are sampled together
DISCOUNT, STRENGTH = 0.8, 2.0  # of a preceding word
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 10.0  # of the restaurant they share
SWEEPS, BURN_IN = 6, 3
EXACT = 64  # customers of a dish whose tables are drawn from the exact conditional
# Restaurants go by 48 bits of their word's hash: of a billion words, one in
# 280,000 shares its restaurant with another, which no score notices.
ROOM = np.uint64((1 << 64) - (1 << 16))
END = np.uint64(xxhash.xxh64_intdigest(b" "))  # ends every text; no word holds a space


def read_chunk(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, ascending, each token's place there, and where texts end."""
    found: dict[bytes, int] = {}
    hashes, ends = [], []
    total = 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        for w in set(words).difference(found):
            found[w] = xxhash.xxh64_intdigest(w)
        hashes += [np.fromiter(map(found.__getitem__, words), np.uint64, len(words)), [END]]
        total += len(words) + 1
        ends.append(total)
    token = np.concatenate(hashes).astype(np.uint64)
    words, places = np.unique(token, return_inverse=True)
    return words, places, np.array(ends, np.int64)


def word_pairs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of a chunk, a word after another each, ascending by both.

    Returns how many entries each word has, the place of each entry's
    preceding word, and the entry of every token.
    """
    places = places.astype(np.int64)
    n = int(places.max()) + 1
    before = np.concatenate([places[-1:], places[:-1]])  # the last token is an end
    entries, tokens = np.unique(places * n + before, return_inverse=True)
    return np.bincount(entries // n, minlength=n), entries % n, tokens


def _ways(discount: float) -> np.ndarray:
    """Log number of ways, weighted by the discount, to seat c customers at t tables."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[0, 0] = 0
    t = np.arange(1, EXACT + 1)
    for c in range(EXACT):
        with np.errstate(divide="ignore", invalid="ignore"):
            joined = np.where(t <= c, np.log(np.maximum(c - discount * t, 0)) + ways[c, 1:], -np.inf)
        ways[c + 1, 1:] = np.logaddexp(ways[c, :-1], joined)
    return ways


def seat(customers: np.ndarray, mass: np.ndarray, ways: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish given its customers and its weight for a new table.

    Draws from the exact conditional for the first customers; the rest of a
    large party is seated in blocks that double in size.
    """
    tables = np.minimum(customers, 1)
    for c in range(2, EXACT + 1):
        own = np.flatnonzero(customers == c if c < EXACT else customers >= c)
        if len(own):
            t = np.arange(1, c + 1)
            log = np.log(mass[own, None]) * t + ways[c, 1 : c + 1]
            weight = np.exp(log - log.max(axis=1, keepdims=True)).cumsum(axis=1)
            luck = rng.random(len(own)) * weight[:, -1]
            tables[own] = 1 + np.minimum((weight < luck[:, None]).sum(axis=1), c - 1)
    seated = EXACT
    while (large := np.flatnonzero(customers > seated)).size:
        more = np.minimum(customers[large], 2 * seated) - seated
        free = mass[large] + seated - DISCOUNT * tables[large]
        new = rng.poisson(mass[large] * np.log1p(more / free))
        tables[large] += np.minimum(new, more)
        seated *= 2
    return tables


def sample_tables(
    dish: np.ndarray, room: np.ndarray, customers: np.ndarray, scale: np.ndarray, scale_all: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mean tables of every entry and mean customers each dish sends to the parent.

    An entry is a dish in a restaurant, its ``room``. ``scale`` takes the tables
    of these dishes in each restaurant to those of all dishes there, and
    ``scale_all`` does so for all restaurants together; both are 1 if no dish is
    elsewhere. In the parent every dish has one table, since a new table there
    is a word never seen before.
    """
    rng, ways = np.random.default_rng(seed), _ways(DISCOUNT)
    tables = np.minimum(customers, 1)
    dishes = int(dish.max(initial=-1)) + 1
    mean, mean_sent = np.zeros(len(dish)), np.zeros(dishes)
    for sweep in range(SWEEPS):
        sent = np.bincount(dish, tables, minlength=dishes)
        opened = np.bincount(room, tables, minlength=len(scale)) * scale
        # Without the tables of the entry itself, as they are drawn anew.
        known = np.maximum(sent[dish] - tables, 1) - ROOT_DISCOUNT
        parent = known / (ROOT_STRENGTH + scale_all * sent.sum())
        tables = seat(customers, (STRENGTH + DISCOUNT * opened[room]) * parent, ways, rng)
        if sweep >= BURN_IN:
            mean += tables / (SWEEPS - BURN_IN)
            mean_sent += np.bincount(dish, tables, minlength=dishes) / (SWEEPS - BURN_IN)
    return mean, mean_sent


def word_probability(
    seats: np.ndarray, sent: np.ndarray, customers: np.ndarray, tables: np.ndarray, totals: dict[str, float]
) -> np.ndarray:
    """Probability of words after others; all words never seen count as one.

    ``seats`` are an entry's customers less the discount of its tables,
    ``sent`` the customers that the word has in the parent restaurant,
    ``customers`` and ``tables`` those of the preceding word's restaurant.
    """
    parent = np.where(sent > 0, sent - ROOT_DISCOUNT, ROOT_STRENGTH + ROOT_DISCOUNT * totals["types"])
    parent = parent / (ROOT_STRENGTH + totals["sent"])
    return (seats + (STRENGTH + DISCOUNT * tables) * parent) / (STRENGTH + customers)


def _chunks(docs: DataFrame, learn: Column) -> DataFrame:
    """Counted chunks, one row each, arrays as bytes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            size = batch["text"].map(lambda t: len(t or "")).cumsum()
            for _, part in batch.groupby(size // CHUNK_BYTES):
                learned = part["learned"].to_numpy(bool)
                words, places, ends = read_chunk(part["text"].to_list())
                row = {"words": packed_ascending(words), "places": packed_numbers(places)}
                row |= {"chunk": task << 32 | number, "n_tokens": len(places)}
                row |= {"doc_ids": part["doc_id"].astype(object).where(part["doc_id"].notna(), None).to_list()}
                yield pd.DataFrame([row | {"learned": learned.tolist(), "ends": ends.tolist()}])
                number += 1

    return docs.select("doc_id", "text", learn.alias("learned")).mapInPandas(
        count,
        "chunk long, n_tokens long, doc_ids array<long>, learned array<boolean>, ends array<long>,"
        " words binary, places binary",
    )


def _starts(words: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2**bits buckets, the top bits of the hash, starts in ascending words; and their end."""
    firsts = np.array([b << (64 - bits) for b in range(1, 1 << bits)], np.uint64)
    return np.array([0, *np.searchsorted(words, firsts), len(words)])


def _dealt(chunks: DataFrame, bits: int) -> DataFrame:
    """The words of every chunk with their entries, dealt to 2**bits buckets.

    ``rooms`` are the preceding words of a row, ``room`` the place of each entry's
    there. ``followers`` says how many words follow each of them in the training
    texts of the whole chunk, ``pairs`` how many do so after any word.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words = unpacked_ascending(row.words)
                per_word, before, tokens = word_pairs(unpacked_numbers(row.places))
                learned = np.repeat(row.learned, np.diff([0, *row.ends]))
                counts = np.bincount(tokens, learned, minlength=len(before))
                followers = np.bincount(before, counts > 0, minlength=len(words))
                pairs = int((counts > 0).sum())
                at = _starts(words, bits)
                entry_at = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])[at]
                for b, (i, j, k, m) in enumerate(zip(at, at[1:], entry_at, entry_at[1:])):
                    if j > i:
                        rooms, room = np.unique(before[k:m], return_inverse=True)
                        hashes = {"words": packed_ascending(words[i:j]), "rooms": packed_ascending(words[rooms] & ROOM)}
                        numbers = {"per_word": per_word[i:j], "room": room, "counts": counts[k:m], "followers": followers[rooms]}
                        packed = {name: packed_numbers(x) for name, x in numbers.items()}
                        yield pd.DataFrame([{"bucket": b, "chunk": row.chunk, "pairs": pairs} | hashes | packed])

    return chunks.select("chunk", "learned", "ends", "words", "places").mapInPandas(
        deal,
        "bucket long, chunk long, pairs long, words binary, rooms binary, per_word binary, room binary,"
        " counts binary, followers binary",
    )


class _Bucket:
    """The entries of a bucket's words, summed over the chunks."""

    def __init__(self, part: pd.DataFrame):
        self.part = part = part.sort_values("chunk")
        words, rooms = ([*map(unpacked_ascending, part[k])] for k in ("words", "rooms"))
        self.word_at = np.cumsum([0, *map(len, words)])  # where the words of each chunk start
        self.words, self.dish_of = np.unique(np.concatenate(words), return_inverse=True)
        self.rooms, room_of = np.unique(np.concatenate(rooms), return_inverse=True)
        self.per_word, counts, followers = (
            np.concatenate([*map(unpacked_numbers, part[k])]) for k in ("per_word", "counts", "followers")
        )
        first = np.cumsum([0, *map(len, rooms)])
        room = np.concatenate([room_of[a + unpacked_numbers(x)] for a, x in zip(first, part["room"])])
        entry = np.repeat(self.dish_of, self.per_word) * len(self.rooms) + room
        entries, self.entry_of = np.unique(entry, return_inverse=True)
        self.customers = np.bincount(self.entry_of, counts, minlength=len(entries)).astype(np.int64)
        self.dish, self.room = entries // len(self.rooms), entries % len(self.rooms)
        # How many times more followers the chunks have than come here.
        here = np.bincount(room, counts > 0, minlength=len(self.rooms))
        self.scale = np.bincount(room_of, followers, minlength=len(self.rooms)) / np.maximum(here, 1)
        self.scale_all = part["pairs"].sum() / max(here.sum(), 1)


def _seated(dealt: DataFrame) -> DataFrame:
    """What each chunk needs to know of its words, and a row of totals per bucket."""

    def seat_bucket(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        b = _Bucket(part)
        tables, sent = sample_tables(b.dish, b.room, b.customers, b.scale, b.scale_all, seed=int(key[0]))
        seen = np.bincount(b.dish, b.customers, minlength=len(b.words)).astype(np.int64)
        seats = (b.customers - DISCOUNT * tables).astype(np.float32)

        at = b.word_at
        entry_at = np.concatenate([[0], np.cumsum(b.per_word, dtype=np.int64)])[at]
        rows = [
            {
                "chunk": chunk,
                "seats": packed_numbers(seats[b.entry_of[k:m]].view(np.uint32)),
                "sent": packed_numbers(sent[b.dish_of[i:j]].astype(np.float32).view(np.uint32)),
                "seen": packed_counts(seen[b.dish_of[i:j]]),
            }
            for chunk, i, j, k, m in zip(b.part["chunk"], at, at[1:], entry_at, entry_at[1:])
        ]
        of_rooms = np.bincount(b.room, tables, minlength=len(b.rooms))
        rows.append(
            {
                "rooms": b.rooms.view(np.int64)[of_rooms > 0],
                "tables": of_rooms[of_rooms > 0].astype(np.float32),
                "types": int((seen > 0).sum()),
                "trained": int(seen.sum()),
                "all_sent": float(sent.sum()),
            }
        )
        columns = ["chunk", "seats", "sent", "seen", "rooms", "tables", "types", "trained", "all_sent"]
        frame = pd.DataFrame(rows, columns=columns, dtype=object)
        return frame.where(frame.notna(), None).assign(bucket=key[0])

    return dealt.groupBy("bucket").applyInPandas(
        seat_bucket,
        "chunk long, seats binary, sent binary, seen binary, rooms array<long>, tables array<float>,"
        " types long, trained long, all_sent double, bucket long",
    )


def _tables_of_words(chunks: DataFrame, restaurants: DataFrame, bits: int) -> DataFrame:
    """The tables in the restaurant of every word of every chunk."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["words"]):
                words = unpacked_ascending(data)
                at = _starts(words, bits)
                rows = [(b, chunk, packed_ascending(words[i:j] & ROOM)) for b, (i, j) in enumerate(zip(at, at[1:])) if j > i]
                yield pd.DataFrame(rows, columns=["bucket", "chunk", "words"])

    def answer(key: tuple, asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rooms = known["room"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(rooms)
        rooms = np.append(rooms[order], END)
        tables = np.append(known["tables"].to_numpy(float)[order], 0).astype(np.float32)

        def of(data: bytes) -> bytes:
            words = unpacked_ascending(data)
            at = np.searchsorted(rooms[:-1], words)
            return packed_numbers(np.where(rooms[at] == words, tables[at], 0).astype(np.float32).view(np.uint32))

        return pd.DataFrame({"chunk": asked["chunk"], "bucket": key[0], "opened": asked["words"].map(of)})

    asked = chunks.select("chunk", "words").mapInPandas(ask, "bucket long, chunk long, words binary")
    known = restaurants.withColumn("bucket", F.shiftrightunsigned("room", 64 - bits))
    return asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInPandas(
        answer, "chunk long, bucket long, opened binary"
    )


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of those where ``learn`` holds.

    Returns (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score).
    A-Z are lower-cased; tokens are the words between ASCII white space and one
    end. ``n_known`` counts tokens that occur in training, ``base_score`` is the
    log10 probability by word counts alone, one added to each. A null text has
    only its end. Without any training text both scores treat every token as
    never seen. Other columns are ignored.
    """
    chunks = stored(_chunks(docs, learn), "chunks")
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(1, (tokens // BUCKET_TOKENS).bit_length())
    seated = stored(_seated(_dealt(chunks, bits)), "seated")
    sums = seated.agg(*(F.sum(k).alias(k) for k in ("types", "trained", "all_sent"))).first()
    totals = {"types": float(sums["types"] or 0), "sent": sums["all_sent"] or 0.0}
    trained = sums["trained"] or 0
    restaurants = (
        seated.select(F.explode(F.arrays_zip("rooms", "tables")).alias("x"))
        .groupBy(F.col("x.rooms").alias("room")).agg(F.sum("x.tables").alias("tables"))
    )
    replies = seated.where("chunk is not null").select("chunk", "bucket", "seats", "sent", "seen")
    replies = replies.unionByName(_tables_of_words(chunks, restaurants, bits), allowMissingColumns=True)

    def score(chunk: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row, replies = chunk.iloc[0], replies.sort_values("bucket")
        opened, seats, sent = (
            np.concatenate([*map(unpacked_numbers, replies[k].dropna())]).view(np.float32) for k in ("opened", "seats", "sent")
        )
        seen = np.concatenate([*map(unpacked_counts, replies["seen"].dropna())])
        per_word, before, tokens = word_pairs(unpacked_numbers(row["places"]))
        word = np.repeat(np.arange(len(seen)), per_word)
        by_entry = [
            np.ones(len(word)),
            seen[word] > 0,
            np.log10((seen[word] + 1) / (trained + totals["types"] + 1)),
            np.log10(word_probability(seats, sent[word], seen[before], opened[before], totals)),
        ]
        starts = np.concatenate([[0], row["ends"][:-1]]).astype(np.int64)
        n, known, base, model = (np.add.reduceat(x[tokens].astype(float), starts) for x in by_entry)
        return pd.DataFrame(
            {
                "doc_id": pd.array(row["doc_ids"], "Int64") if len(row["doc_ids"]) else [],
                "learned": row["learned"],
                "n_tokens": n.astype(np.int64),
                "n_known": known.astype(np.int64),
                "train_tokens": trained,
                "base_score": base,
                "score": model,
            }
        )

    return (
        chunks.select("chunk", "doc_ids", "learned", "ends", "places")
        .groupBy("chunk")
        .cogroup(replies.groupBy("chunk"))
        .applyInPandas(
            score,
            "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double",
        )
    )
