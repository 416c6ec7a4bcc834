"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterymap.llm.alignment import align_tokens
from masterymap.llm.language_model import score_texts
from masterymap.llm.mixing import mix_sources, taken_words
from masterymap.llm.packing import pack_documents
from masterymap.llm.quality import quality_score, train_quality
from masterymap.llm.repeats import without_repeats
from masterymap.llm.simhash import near_duplicates
from masterymap.llm.tables import fold, read_table
from masterymap.llm.tokens import token_count, tokenizer_bytes, tokenizer_text
from masterymap.llm.topk import integer_vectors, top_inner_products
from masterymap.llm.toxicity import toxicity_score, train_toxicity
from masterymap.llm.vector_groups import near_vectors
from masterymap.llm.warc import archive_folder, read_archives, write_archives

TOKENIZER = "byte_bpe_50k.json"  # below $TOKENIZER_DIR
OTHER_TOKENIZER = "piece_bpe_32k.model"
CONTEXT = 1024  # tokens a model reads at once
SEQUENCE = 2048  # tokens of a packed sequence
REJECT_BELOW = 0.3  # quality scores under this mark junk
TOXIC_FROM = 0.3  # toxicity scores from this on mark toxic texts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; ids whose CRC-32 is divisible by 5 are held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = train_quality(docs, labels)
    return docs.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ids whose CRC-32 leaves 2 by 4 are held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    model = train_toxicity(docs, labels)
    return docs.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        toxicity_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 4 bits apart."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 1, 2, 3 in turn."""
    return taken_words(mix_sources(read_table(spark, tables_dir, "documents")))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a model."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_text(TOKENIZER)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row for each piece."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_text(TOKENIZER), SEQUENCE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back, without the payloads."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), archive_folder(spark))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every vector whose id is divisible by 20."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors with equal labels: cosine 0.93 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; ids whose CRC-32 leaves 2 by 7 are held out."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), fold("doc_id", 7) != 2)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier ones hold."""
    return without_repeats(read_table(spark, tables_dir, "documents"), window=50)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return align_tokens(docs, tokenizer_text(TOKENIZER), tokenizer_bytes(OTHER_TOKENIZER))
