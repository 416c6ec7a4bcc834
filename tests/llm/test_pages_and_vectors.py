"""Archives and vector operators on small made-up rows, compared with plain versions."""

import base64
import hashlib

import numpy as np
import pytest

from masterymap.llm import topk, vector_groups, warc

PAGES = "page_id long, url string, html string, digest string"


def test_archives_give_every_page_back(spark):
    # Made-up pages: null and empty payloads, copies, a repeated row, no id.
    rows = [(i, f"http://a.test/{i} x", f"<p>page {i % 7} é</p>" * (1 + i % 7), "d") for i in range(40)]
    rows += [(50, None, None, None), (51, "u", "", None), rows[3], (None, None, "alone", None), (60, "v", "z" * 300_000, None)]
    pages = spark.createDataFrame(rows, PAGES)
    listed = warc.write_archives(pages, warc.archive_folder(spark))
    got = warc.read_archives(listed).collect()
    last = {}
    for i, _, html, _ in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, _, html, _ in rows:
        data, ref = (html or "").encode(), last[html or ""]
        revisit = i is not None and i != ref
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "revisit" if revisit else "response", ref if revisit else None))
    have = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(have, key=str) == sorted(want, key=str)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in got)
    assert warc.read_archives(warc.write_archives(pages.where("false"), warc.archive_folder(spark))).count() == 0


def test_damaged_records_are_refused():
    good = warc.record_bytes(1, "u", b"abc", None, False, "2026-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good.replace(b"WARC-Date", b"X-Date"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    x = np.concatenate([c + rng.normal(scale=0.15, size=(60, 8)) for c in centres]).astype(np.float32)
    return [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]


ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [1.0] * 8, None)]


@pytest.mark.parametrize("shard", [50, 5])
def test_top_inner_products_match_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr(topk, "SHARD", shard)
    monkeypatch.setattr(topk, "BLOCK", 7)
    rows = _vectors() + [(950, [0.5] * 8, 0), (951, [0.5] * 8, 0)]
    frame = spark.createDataFrame(rows + ODD[:1] + ODD[2:4], "vec_id long, embedding array<float>, label int")
    got = topk.top_inner_products(topk.integer_vectors(frame), frame["vec_id"] % 20 == 0, k=9)
    whole = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v, _ in rows}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:9]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.top_inner_products(topk.integer_vectors(frame.where("false")), frame["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("cell", [4096, 25])
def test_near_vectors_match_all_cosines(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_groups, "CELL", cell)
    rows = _vectors()
    rows += [(300 + i, rows[6][1], rows[6][2]) for i in range(30)] + ODD
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups.near_vectors(frame).collect()}
    n = len(rows) - len(ODD)
    x = np.array([r[1] for r in rows[:n]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    near = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    ids = np.array([r[0] for r in rows[:n]])
    root = ids.copy()
    for _ in range(n):
        root = np.minimum(root, np.where(near, root, 10**6).min(axis=1))
    want = {int(i): (int(k), int(c), bool(i == c)) for i, k, c in zip(ids, near.sum(axis=1), root)}
    want |= {r[0]: (0, r[0], True) for r in ODD}
    assert got == want and near.any()
    assert vector_groups.near_vectors(frame.where("false")).count() == 0


def test_links_within_a_block_and_across_two_are_those_of_all_pairs():
    x = np.random.default_rng(5).normal(size=(700, 3))
    weights = np.arange(1, 701)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(700, dtype=bool)
    links, place = vector_groups.near_and_joined(x, None, weights, 0.93)
    assert (links == near @ weights).all() and (place == 0).all()
    near[:300, :300] = near[300:, 300:] = False
    links, _ = vector_groups.near_and_joined(x[:300], x[300:], weights, 0.93)
    assert (links == near @ weights).all()


def test_a_pair_just_below_the_least_cosine_is_no_link():
    for cosine, linked in ((0.93 - 1e-9, 0), (0.93 + 1e-9, 1)):  # alike in single precision
        pair = np.array([[1, 0], [cosine, np.sqrt(1 - cosine**2)]])
        assert vector_groups.near_and_joined(pair, None, np.ones(2, int), 0.93)[0].tolist() == [linked] * 2


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, []), (2, [0.5, 0.5]), (3, [9.0]), (20, None), (40, [])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.top_inner_products(vectors, vectors["vec_id"] % 20 == 0, k=3).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 2, 64 * 32 + 128 * 32)]


def test_archives_lie_in_the_default_file_system(spark):
    from masterymap.llm.warc import archive_folder

    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    assert archive_folder(spark).startswith("file:///")
    before = hadoop.get("fs.defaultFS")
    try:
        hadoop.set("fs.defaultFS", "hdfs://127.0.0.1:9")  # only named, never asked
        assert archive_folder(spark).startswith("hdfs://127.0.0.1:9/")
    finally:
        hadoop.set("fs.defaultFS", before)
