"""From raw documents to packed training sequences, in five stages.

Each stage takes (session, documents, folder of tables), works on all that the stage
before it kept, and returns documents; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.mixing import mixed_documents
from tillsight.llm.packing import pack_documents
from tillsight.llm.secret_scan import masked, scan_secrets
from tillsight.llm.shared import read_table, saved, tokenizer_file
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.toxicity import fit_toxicity, training_rows, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents scored as toxic by a model fitted to the labelled ones."""
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels")))
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id can't be told apart, so they all stay.
    """
    kept = near_duplicates(docs, shingle=3, radius=3).filter("doc_id is null or doc_id = component_id")
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace leaked credentials in texts; ``n_chars`` follows the text."""
    found = scan_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    clean = found.withColumn("clean", masked(F.col("text"), F.col("spans")))
    replaced = {"text": F.col("clean"), "n_chars": F.length("clean")}
    return clean.select(
        *[replaced.get(f.name, F.col("doc")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema.fields]
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing and rereading each stage's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return docs
