"""From raw documents to training sequences.

Five stages, each over all that the one before kept: toxic documents go, lines that many
different texts share go, one document of each group of near-duplicates stays, secrets are
masked, and the texts are packed into sequences. ``run(spark, folder)`` applies them to
the ``documents`` table in a folder that also holds ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm import line_dedup, near_dedup, packing, secrets, toxicity
from rollmill.llm.tables import read_table, write_working_table


def _like(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``documents``, the number of characters brought up to date."""
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_documents(documents, toxicity.train(documents, labels))
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).select(documents.columns)


def drop_common_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    # Counted for each document, the lines of near copies would go from all of them before one is chosen.
    return _like(documents, line_dedup.drop_common_lines(documents, copies_once=True))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(documents)


def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return _like(documents, secrets.redact(documents))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return packing.pack_texts(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences; each stage's result is written and read again by the next."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = write_working_table(stage(spark, documents, folder), f"corpus-{name.replace(' ', '-')}")
    return documents
