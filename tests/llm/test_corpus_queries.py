"""The corpus reports and the pipeline over a small folder of made-up tables."""

import collections
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from masterymap.llm import queries
from masterymap.llm.simhash import near_duplicates
from masterymap.llm.tokens import tokenizer_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORDS = "river stone market letter garden window bridge teacher morning paper music winter".split()


def prose(i):
    """Made-up sentences, different for every number."""
    picks = [WORDS[(i * 7 + j * j * (i % 5 + 1) + j // 3) % 12] + ("s" if (i >> j % 9) & 1 else "") for j in range(60)]
    return ". ".join(" ".join(picks[j : j + 6]).capitalize() for j in range(0, 60, 6)) + "."


def junk(i):
    """Made-up debris such as broken tables leave."""
    return " ".join(f"|{i * j % 97}| ### >>{j}<< $$%" for j in range(20))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = []
    for i in range(400):
        # A made-up marker word stands for toxic language.
        text = junk(i) if i % 4 == 0 else prose(i) + (" vilevile scumscum hatehate" * 3 if i % 4 == 1 else "")
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(1000 + i, prose(7) if i < 5 else None if i == 5 else "", None, None, None) for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.mark.parametrize(
    "report, folds, held, is_one",
    [(queries.quality_scores, 5, 0, lambda i: i % 4 != 0), (queries.toxicity_scores, 4, 2, lambda i: i % 4 == 1)],
)
def test_classifier_reports(spark, folder, texts, report, folds, held, is_one):
    rows = report(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == is_one(r.doc_id) for r in unseen) > 0.9 * len(unseen)


def test_token_report(spark, folder, texts):
    plain = Tokenizer.from_str(tokenizer_text(queries.TOKENIZER))
    for r in queries.token_counts(spark, folder).collect():
        text = texts[r.doc_id] or ""
        n = len(plain.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1024)


def test_sources_come_near_their_targets(spark, folder, texts):
    taken, target, most = collections.Counter(), {}, 0
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.source_mix(spark, folder).collect():
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], most = r.target, max(most, r["size"])
    assert all(abs(taken[s] - target[s]) <= most for s in target)


def test_language_model_report_holds_documents_out(spark, folder, texts):
    rows = queries.text_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    learned = sum(r.n_tokens for r in rows if not r.held_out)
    assert {r.train_tokens for r in rows} == {learned}


def test_every_stage_acts_on_what_the_one_before_kept(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == COLUMNS
        kept[name] = collections.Counter(r.doc_id for r in docs.select("doc_id").collect())
        if name == "toxicity":
            groups = near_duplicates(docs).select(F.count_distinct("component_id")).first()[0]
    good, harmless, distinct, mixed = kept.values()
    assert not any(i % 4 == 0 for i in good if i < 400) and sum(i % 4 > 0 for i in good if i < 400) == 300
    assert not any(i % 4 == 1 for i in harmless if i < 400) and sum(i % 4 > 1 for i in harmless if i < 400) == 200
    assert len(distinct) == groups and set(distinct.values()) == {1}
    assert sum(i in distinct for i in (7, *range(1000, 1005))) <= 1
    assert set(mixed) <= set(distinct) and max(mixed.values()) <= 3
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sum(r.piece == 0 for r in pieces) == sum(mixed.values())


@pytest.mark.parametrize("rows", [0, 1])
def test_pipeline_on_hardly_any_documents(spark, folder, tmp_path, rows):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("doc_id = 2").limit(rows).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == rows
