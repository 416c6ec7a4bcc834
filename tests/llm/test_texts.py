"""Corpus operators on small made-up texts, compared with plain versions."""

import collections
import json
import math
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from masterymap.llm import language_model, mixing, packing, quality, simhash, tokens, toxicity

# Texts made up for the tests: empty, blank, repeated, long and odd ones.
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "ra") for b in ("den", "fir", "gol", "hum", "jas")]
BASE = " ".join(WORDS[(i * i + 3 * i) % 25] for i in range(300))
TEXTS = [
    None, "", " \n\t ", "one", "Two words", "two  WORDS", BASE, BASE, BASE + " end", BASE.replace("kaden", "xx", 1),
    "<|endoftext|>a<|endoftext|> b", "aaa aaaa!!!!!! 12345 don't", "é漢字🙂   x \x1c y", "word " * 5000,
]
DOCS = "doc_id long, text string, source string, score string, key int, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", i, "y") for i, t in enumerate(TEXTS)]
    rows += [rows[6], (None, "no id", None, None, None, None), (3, "same id, other text", "s1", None, 1, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.tokenizer_text("byte_bpe_50k.json")


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(len(words) - n + 1, 1))]
    if not words:
        return 0
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [4096, 1])
def test_near_duplicates_match_all_pairs(docs, crowd):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = collections.defaultdict(list)
    for r, g in zip(rows, group):
        least[g] += [] if r.doc_id is None else [r.doc_id]
    want = [(r.doc_id, f"{p:016x}", min(least[g], default=None)) for r, p, g in zip(rows, prints, group)]
    got = [tuple(r) for r in simhash.near_duplicates(docs, crowd=crowd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_fingerprints_few_bits_apart_all_link(spark):
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    prints = {base} | {base ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in range(1, 7) for _ in range(9)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "bits long")
    want = {frozenset((a, b)) for (a,) in signed for (b,) in signed if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {frozenset(r) for r in simhash.near_links(frame).collect()} == want


def test_one_row_of_each_group_stays(docs, none):
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum((t or "").startswith(BASE[:50]) for t in texts) == 1
    assert "same id, other text" in texts and "one" in texts and "no id" in texts
    assert simhash.without_near_duplicates(none).count() == 0


def test_token_counts_equal_the_library(docs, none, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    got = docs.select("text", tokens.token_count(F.col("text"), tokenizer).alias("n")).collect()
    assert [r.n for r in got] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in got]
    assert none.select(tokens.token_count(F.col("text"), tokenizer)).count() == 0


def test_packed_pieces_hold_every_id(docs, none, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer, capacity=64).collect()
    want = collections.Counter()
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        want.update((r.doc_id, *p) for p in packing.cut_pieces(ids, 64))
    assert collections.Counter(tuple(p)[:5] for p in pieces) == want
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= math.ceil(sum(p.length for p in pieces) / 64) + 2
    assert packing.pack_documents(none, tokenizer).count() == 0


@pytest.mark.parametrize("first", [" ", "  indented", " \n<|endoftext|> x"])
def test_ids_of_texts_after_one_that_starts_with_white_space(tokenizer, first):
    texts = [first, "The", " ", "end", "", " of it"]
    found = packing.token_ids(json.loads(tokenizer)).of(texts)
    plain = Tokenizer.from_str(tokenizer)
    assert [np.frombuffer(b"".join(v), "<u4").tolist() for v in found] == [plain.encode(t).ids for t in texts]


def test_targets_share_what_capped_sources_leave():
    targets = mixing.source_targets({"a": 100, "b": 10, None: 40, "c": 0})
    assert targets["b"] == 30 and targets["c"] == 0
    assert targets["a"] + targets[None] == pytest.approx(120)
    assert mixing.source_targets({}) == {}


def test_cube_sample_keeps_totals():
    rng = np.random.default_rng(3)
    sizes = np.sort(rng.integers(1, 900, 400))[::-1]
    for share in (0.0, 0.2, 0.71, 1.0):
        taken = mixing.cube_sample(sizes, np.full(400, share), np.random.default_rng(0))
        assert abs((taken * sizes).sum() - share * sizes.sum()) <= 5
        assert abs(taken.sum() - share * 400) <= 5


def test_mix_gives_a_row_for_each_document(docs, none):
    mix = mixing.mix_sources(docs)
    rows = mixing.taken_words(mix).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    again = mixing.taken_words(mixing.mix_sources(docs.repartition(5))).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.taken_words(mixing.mix_sources(none)).count() == 0


def test_documents_with_equal_hashes_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(mixing, "row_key", lambda docs: F.xxhash64(F.lit(1)))
    rows = [(i, f"made up text {i}", "a") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert sorted(map(tuple, mixed.collect())) == rows


def test_neighbours_vote_like_a_plain_search():
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.05, (300, quality.TERMS)).astype(np.float32)
    labels = rng.integers(0, 2, 200).astype(np.float32)
    model = quality.fit_neighbours(counts[:200], labels, dimensions=12)
    latent = [(np.log1p(c) * model.weights) @ model.axes for c in counts]
    for row, score in zip(latent[200:], model.score(counts[200:])):
        near = sorted(
            ((float(row @ other / np.linalg.norm(row) / np.linalg.norm(other)), label) for other, label in zip(latent[:200], labels)),
            reverse=True,
        )[: quality.NEIGHBOURS]
        votes = [max(c, 0) ** 16 for c, _ in near]
        assert score == pytest.approx(sum(v * x for v, (_, x) in zip(votes, near)) / sum(votes), abs=1e-3)


def test_pieces_go_where_the_squares_become_smallest():
    lengths = np.random.default_rng(2).integers(1, 30, 400)
    sequence, offset = packing._place(lengths, 30, packing._cheapest)
    room = []  # left in every sequence
    for n, at, start in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        choices = [squares_after(room, i, n) for i, gap in enumerate(room) if gap >= n]
        choices.append(squares_after([*room, 30], len(room), n))
        if at == len(room):
            room.append(30)
        assert squares_after(room, at, n) == min(choices) and start == 30 - room[at]
        room[at] -= n


def squares_after(room, at, n):
    """Sum of the squared counts of sequences per gap once ``n`` more lies in one of them."""
    after = [gap - n * (i == at) for i, gap in enumerate(room)]
    return sum(c * c for gap, c in collections.Counter(after).items() if gap)


def test_language_model(docs, none):
    learn = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 3
    got = language_model.score_texts(docs, learn).collect()
    rows = [((r.text or "").encode().lower().split() + [b" "], (r.doc_id or 0) % 4 != 3, r.doc_id) for r in docs.collect()]
    seen = collections.Counter(w for words, learned, _ in rows if learned for w in words)
    total = sum(seen.values())
    want = sorted(
        (str(i), len(words), sum(w in seen for w in words), total,
         round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words), 4))
        for words, _, i in rows
    )
    assert want == sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got)
    assert all(r.score < 0 for r in got)
    assert language_model.score_texts(none, learn).count() == 0


def test_word_probabilities_sum_to_one():
    words, places, _ = language_model.read_chunk([BASE, "kaden lofir", None])
    size = len(words)
    per_word, room, tokens_at = language_model.word_pairs(places)
    dish, customers = np.repeat(np.arange(size), per_word), np.bincount(tokens_at)
    tables, sent = language_model.sample_tables(dish, room, customers, np.ones(size), 1.0, 0)
    totals = {"types": float(size), "sent": sent.sum()}
    for one in (int(room[0]), size):
        own = room == one
        seats = np.bincount(dish[own], (customers - language_model.DISCOUNT * tables)[own], minlength=size)
        whole = customers[own].sum(), tables[own].sum()
        known = language_model.word_probability(seats, sent, *whole, totals)
        new = language_model.word_probability(np.zeros(1), np.zeros(1), *whole, totals)
        assert known.sum() + new[0] == pytest.approx(1)


def plain_tables(dish, room, customers, sweeps, rng):
    """Mean tables of every entry when each customer gets up and sits down again in turn."""
    m = language_model
    sizes = [[int(c)] for c in customers]  # customers at each table
    opened, sent = collections.Counter(room), collections.Counter(dish)
    mean = np.zeros(len(dish))
    for sweep in range(2 * sweeps):
        for e, (d, r) in enumerate(zip(dish, room)):
            for _ in range(customers[e] if customers[e] > 1 else 0):
                left = rng.choice(len(sizes[e]), p=np.array(sizes[e]) / customers[e])
                sizes[e][left] -= 1
                if not sizes[e][left]:
                    del sizes[e][left]
                    opened[r], sent[d] = opened[r] - 1, sent[d] - 1
                parent = (max(sent[d], 1) - m.ROOT_DISCOUNT) / (m.ROOT_STRENGTH + sum(sent.values()))
                weight = [n - m.DISCOUNT for n in sizes[e]] + [(m.STRENGTH + m.DISCOUNT * opened[r]) * parent]
                at = rng.choice(len(weight), p=np.array(weight) / sum(weight))
                if at == len(sizes[e]):
                    sizes[e].append(0)
                    opened[r], sent[d] = opened[r] + 1, sent[d] + 1
                sizes[e][at] += 1
        if sweep >= sweeps:
            mean += np.array([len(x) for x in sizes]) / sweeps
    return mean


def test_tables_agree_with_a_plain_sampler():
    rng = np.random.default_rng(5)
    words = rng.zipf(1.5, 1500) % 60
    pairs, customers = np.unique(words[1:] * 60 + words[:-1], return_counts=True)
    dish, room = pairs // 60, pairs % 60
    plain = plain_tables(dish, room, customers, 15, rng)
    runs = [language_model.sample_tables(dish, room, customers, np.ones(60), 1.0, seed)[0] for seed in range(10)]
    found = np.mean(runs, axis=0)
    assert found.sum() == pytest.approx(plain.sum(), rel=0.1)
    assert np.corrcoef(found, plain)[0, 1] > 0.95


def test_every_preceding_word_has_its_own_followers(spark):
    # Words whose hashes end alike.
    alike = [w for w in (f"w{i}" for i in range(9000)) if xxhash.xxh64_intdigest(w) % 256 == 7][:20]
    texts = [" ".join(f"{w} after{w}" for w in alike[i:] + alike[:i]) for i in range(20)]
    texts += [f"{alike[0]} after{alike[0]}", f"{alike[0]} after{alike[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 20).collect()}
    assert found[20] > found[21] + 0.5


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learn = labels.where("doc_id % 3 != 0")
    good = quality.quality_score(quality.train_quality(docs, learn), F.col("text"))
    bad = toxicity.toxicity_score(toxicity.train_toxicity(docs, learn), F.col("text"))
    held = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", "toxic", good.alias("g"), bad.alias("b")).collect()
    assert np.mean([(r.g >= 0.3) == (r.quality == 1) for r in held]) > 0.95
    assert np.mean([(r.b >= 0.3) == (r.toxic == 1) for r in held]) > 0.9


def test_the_end_of_a_text_without_spaces_counts():
    # Made-up text: clauses without spaces, then debris.
    start = "你好，世界。" * 8
    clean, spoilt = (quality.term_counts(start + end, quality._Slots()) for end in ("你好，世界。" * 4, "{]=;<|" * 4))
    assert clean.sum() > 1 and (clean != spoilt).any()


def test_classifiers_without_labels_or_texts(spark, docs, none):
    labels = spark.createDataFrame([(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    for score in (
        quality.quality_score(quality.train_quality(docs, labels), F.col("text")),
        toxicity.toxicity_score(toxicity.train_toxicity(docs, labels), F.col("text")),
    ):
        assert all(0 <= r[0] <= 1 for r in docs.select(score).collect())
        assert none.select(score).count() == 0


def test_special_strings_count_once(tokenizer):
    counter = tokens.token_counter(json.loads(tokenizer))
    assert [sum(v) for v in counter.of(["<|endoftext|>", ""])] == [1, 0]
