"""Manifest, repeated passages and token alignment on small made-up documents."""

import collections
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from masterymap.llm import alignment, manifest, repeats, tokens

DOCS = "doc_id long, text string, source string, lang string, n_chars int, tree string, place int, pairs int"


def rows_of(texts, sources=("a", "b", None, "")):
    return [(i, t, sources[i * i % 7 % len(sources)], "en" if i % 3 else None, i, "x", 1, 2) for i, t in enumerate(texts)]


# Documents made up for the tests: null, empty, blank, repeated and odd ones.
TEXTS = [None, "", " ", "one\ntwo", "a b c", "a b c", "é漢字🙂\n\nx", *(f"text {i}\n" * (i % 4) for i in range(30))]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, arity):
    """Root and, for every node, its siblings level by level as (left, right)."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, grouped = [], []
        for at in range(0, len(nodes), arity):
            run = nodes[at : at + arity]
            for slot in range(len(run)):
                for leaf in members[at + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            above.append(H(*run))
            grouped.append([leaf for m in members[at : at + arity] for leaf in m])
        nodes, members = above, grouped
    return nodes[0], paths


def plain_manifest(rows, arity, change=lambda t: t):
    def leaf(doc_id, text, source, lang, n_chars):
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
        return H(*fields)

    sources = collections.defaultdict(list)
    for r in rows:
        sources[r[2]].append((r[0], leaf(*r[:5]), leaf(r[0], change(r[1]), *r[2:5])))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([d for _, d, _ in sorted(sources[s])], arity) for s in order}
    root, above = plain_tree([trees[s][0] for s in order], arity)
    found = []
    for s, top in zip(order, above):
        for (doc_id, digest, other), path in zip(sorted(sources[s]), trees[s][1]):
            folded = other
            for left, right in path + top:
                folded = H(left, folded, right)
            proof = H(*itertools.chain(*(path + top)))
            found.append((doc_id, digest, trees[s][0], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_manifest_equals_a_plain_tree(spark, arity):
    rows = rows_of(TEXTS)
    rows += [rows[5], (5, "same id", "a", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    lost = F.replace("text", F.lit("\n"), F.lit(""))
    got = manifest.manifest(docs, received=lost, arity=arity)
    want = plain_manifest(rows, arity, lambda t: t and t.replace("\n", ""))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {r.verified for r in got.collect()} == {True, False}


def test_manifest_of_one_and_of_no_document(spark):
    docs = spark.createDataFrame(rows_of(["only"]), DOCS)
    (row,) = manifest.manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == H("")
    assert manifest.manifest(docs.where("false")).collect() == []


def plain_repeats(rows, window):
    first = {}
    for r in rows:
        words = (r[1] or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, r[0]), r[0])
    found = []
    for r in rows:
        words = (r[1] or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < r[0]:
                gone.update(range(i, i + window))
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        found.append((r[0], len(words), len(gone), hashlib.sha256(left).hexdigest()))
    return found


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_repeats_equal_a_search_of_all_windows(spark, window):
    rng = random.Random(window)
    few, many = [f"w{i}" for i in range(3)], [f"v{i}é" for i in range(500)]

    def some(words, n):
        return [rng.choice(words) for _ in range(n)]

    passages = [some(many, n) for n in (window, window + 1, 3 * window, 5 * window)]
    passages += [["na"] * 4 * window, ["tick", "tock"] * 2 * window, some(few, 2 * window)]
    texts = [None, "", " \t", " ".join(passages[2])]
    for _ in range(60):
        parts = [some(many, rng.randrange(1, 2 * window + 2)) for _ in range(3)]
        for at in range(rng.randrange(4)):
            part = rng.choice(passages)
            cut = rng.randrange(len(part) // 2 + 1)
            parts.insert(at, part[cut:] if rng.random() < 0.5 else part[: len(part) - cut])
        texts.append(rng.choice(" \n").join(w for p in parts for w in p))
    texts += [texts[9], texts[10].replace("v", "u", 3), " ".join(["na"] * 900)]
    rows = rows_of(texts)
    rng.shuffle(rows)
    rows += [rows[0], (7, "same id as another " * 60, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = repeats.without_repeats(docs, window).collect()
    assert sorted(map(tuple, got)) == sorted(plain_repeats(rows, window))
    assert repeats.without_repeats(docs.where("false"), window).collect() == []


def test_documents_without_id_keep_their_words(spark):
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (4, text)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in repeats.without_repeats(docs).collect()}
    assert got == {(None, 0), (3, 0), (4, 80)}


def plain_alignment(rows, byte_level, pieces):
    a_tokenizer, b_tokenizer = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    a_tokenizer.encode_special_tokens = True
    printed = {c: b for b, c in enumerate(tokens._byte_letters())}
    groups_of, holders = [], collections.Counter()
    for r in rows:
        text, groups = " " + (r[1] or ""), []
        a = a_tokenizer.encode(text, add_special_tokens=False).ids if r[1] else []
        b = b_tokenizer.encode(r[1]) if r[1] else []
        a_bytes = [bytes(map(printed.__getitem__, a_tokenizer.id_to_token(i))) for i in a]
        b_bytes = [
            bytes([int(p[3:-1], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode()
            for i in b for p in [b_tokenizer.id_to_piece(i)]
        ]
        if r[1] and b"".join(a_bytes) == b"".join(b_bytes) == text.encode():
            ends = [list(itertools.accumulate(map(len, x))) for x in (a_bytes, b_bytes)]
            at = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                to = [ends[0].index(end) + 1, ends[1].index(end) + 1]
                groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
                at = to
        groups_of.append(groups)
        holders.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = collections.Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    found = []
    for r, groups in zip(rows, groups_of):
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append(
            (r[0], sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(holders[k] == best[k[0]] for k in links), sum(holders[k] for k in links), H(said) if groups else "")
        )
    return found


@pytest.mark.parametrize("large", [4096, 2])
def test_alignment_equals_a_plain_one(spark, monkeypatch, large):
    byte_level, pieces = tokens.tokenizer_text("byte_bpe_50k.json"), tokens.tokenizer_bytes("piece_bpe_32k.model")
    texts = [
        *TEXTS, "The committee's unbelievable report, 2024!", "a  b   c \n\n  d\t e ", "a ", "  ", "\n", "A▁b is changed",
        "<|endoftext|> and <s> are plain", "x" * 700, "=" * 131 + " ---- -", "漢字かな混じり文。" * 40, "don't  stop\r\n now\x00 \x1c y",
        "ﬁ ² é́ ​   　 z", "The committee met. " * 50, "iVBORw0KGgoAAAANSUhEUgAA" * 9,
    ]
    rows = rows_of(texts)
    rows += [rows[5], (None, "no id here", None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 500)
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    got = alignment.align_tokens(docs, byte_level, pieces)
    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = plain_alignment(rows, byte_level, pieces)
    assert sorted(map(tuple, got.select(order).collect()), key=str) == sorted(want, key=str)
    assert alignment.align_tokens(docs.where("false"), byte_level, pieces).collect() == []


def test_shared_groups_cut_at_every_shared_end():
    rng = random.Random(3)
    ends, at, want = ([], []), ([0], [0]), []
    for _ in range(300):
        start = ends[0][-1] if ends[0] else 0
        last = start + rng.randrange(1, 60)
        both = [sorted({*rng.choices(range(start + 1, last + 1), k=rng.randrange(30)), last}) for _ in range(2)]
        want += sorted(set(both[0]) & set(both[1]))
        for x, y, new in zip(ends, at, both):
            x += new
            y.append(len(x))
    a, b = map(np.array, ends)
    _, k, _, m = alignment.shared_groups(a, b, *map(np.array, at))
    assert a[k - 1].tolist() == b[m - 1].tolist() == want
