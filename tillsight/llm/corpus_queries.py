"""Every corpus operator as a function of a session and a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.line_dedup import dedup_lines
from tillsight.llm.mixing import words_taken
from tillsight.llm.packing import pack_documents
from tillsight.llm.personal_data import find_personal_data
from tillsight.llm.quality_rules import apply_quality_rules
from tillsight.llm.secret_scan import scan_secrets
from tillsight.llm.sharding import interleaved_shards
from tillsight.llm.shared import read_table, span_count, span_list, tokenizer_file
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.toxicity import fit_toxicity, held_out, score_toxicity, training_rows
from tillsight.llm.vector_search import nearest_by_inner_product


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document."""
    return words_taken(read_table(spark, folder, "documents"))


def _span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per basic kind, a digest of their spans, and all spans as text."""
    return found.select(
        "doc_id",
        *[span_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(span_list(F.col("spans"), kinds), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return _span_digests(found, ["email", "ip", "card", "phone"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        apply_quality_rules(read_table(spark, folder, "documents"))
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~failed & F.col("kept")).alias("kept"),
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model fitted to the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("spans").alias("n_toxic_words"),
    )


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal documents into 40 shards with equal counts that each match the mixture."""
    return interleaved_shards(read_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def secret_spans_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked credentials found in each document."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digests(found, ["assign", "access", "hex"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines found in five documents stay in one of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
