"""From raw documents to packed training sequences, stage by stage.

Every stage takes all documents that the one before kept and returns
documents again; the last returns the pieces of the packed sequences. Between
stages the documents are written to the shared folder and read back, so a
stage that fails or loses executors starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.llm.mixing import mix_sources, mixed_documents
from masterymap.llm.packing import pack_documents
from masterymap.llm.quality import quality_score, train_quality
from masterymap.llm.queries import REJECT_BELOW, SEQUENCE, TOKENIZER, TOXIC_FROM
from masterymap.llm.simhash import without_near_duplicates
from masterymap.llm.tables import read_table, stored
from masterymap.llm.tokens import tokenizer_text
from masterymap.llm.toxicity import toxicity_score, train_toxicity


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= REJECT_BELOW)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the sequences that hold all documents."""
    return pack_documents(docs, tokenizer_text(TOKENIZER), SEQUENCE)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_harmless),
    ("near-duplicate removal", keep_distinct),
    ("mixing sources", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
