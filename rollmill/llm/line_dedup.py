"""Removal of lines that many documents share, such as menus and licence notices.

Texts are split at newlines. A line's key is the line without white space at its
ends, A-Z lower-cased. Keys are hashed (128 bits), the documents of each hash are
counted, and a line whose key is long enough and found in enough documents is
dropped from every document. The other lines stay unchanged, joined in their order.

A null or empty text is one empty line. Each row of the table counts as a document,
also when rows repeat. With ``copies_once``, documents count by what stands around the line:
those with the same least hash among their other lines count as one. Copies and near copies
share most lines and so mostly that hash, and their lines don't all go only because there are
several of them. In a very large family of near copies, enough of them may still differ in it.

An empty table gives an empty result. Further columns pass through unchanged; columns called
``n_lines`` and ``n_dropped`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import ascii_lower, read_table, text_or_empty, write_working_table

MIN_DOCUMENTS = 10
MIN_CHARS = 1
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(min_chars: int) -> Column:
    """Per line a 128-bit hash of its key; null for keys under ``min_chars``."""

    def key(line: Column) -> Column:
        return F.when(
            F.char_length(line) >= min_chars,
            F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b")),
        )

    lines = F.split(ascii_lower(text_or_empty()), "\n")
    return F.transform(lines, lambda line: key(F.trim(line, F.lit(WHITE_SPACE))))


def _row_key() -> list[Column]:
    """A 128-bit key of a row: rows with equal id and text lose the same lines."""
    return [
        F.xxhash64("doc_id", "text").alias("row_a"),
        F.xxhash64(F.lit("row"), "text", "doc_id").alias("row_b"),
    ]


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, copies_once: bool = False
) -> DataFrame:
    """``documents`` without their common lines, with ``n_lines`` before and ``n_dropped``."""
    keyed = documents.select(*_row_key(), _line_keys(min_chars).alias("keys"))
    # The outer forms spare a filter that would compute the keys a second time.
    found = keyed.select(F.array_distinct("keys").alias("keys"))
    if copies_once:
        least = F.slice(F.array_sort("keys"), 1, 2)  # nulls come last
        found = found.select(F.explode_outer("keys").alias("key"), least.alias("least"))
        around = F.when(F.col("key") == F.get("least", F.lit(0)), F.get("least", F.lit(1))).otherwise(F.get("least", F.lit(0)))
        found = found.select("key", around.alias("around")).distinct()
    else:
        found = found.select(F.explode_outer("keys").alias("key"))
    common = (
        found.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("key")
    )
    # Written before the join back to the lines: Spark can then split a line that very many documents have.
    common = write_working_table(common, "common-lines")
    dropped = (
        keyed.select("row_a", "row_b", F.posexplode_outer("keys").alias("at", "key"))
        .filter("key IS NOT NULL")
        .join(common, "key", "left_semi")
        .groupBy("row_a", "row_b")
        # As a set, since a repeated row brings its positions again.
        .agg(F.collect_set("at").alias("dropped"))
    )
    found = documents.select(F.struct("*").alias("document"), *_row_key()).join(
        dropped, ["row_a", "row_b"], "left"
    )
    text = F.coalesce("document.text", F.lit(""))
    lines = F.split(text, "\n")
    some = F.col("dropped").isNotNull()
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    new = {
        "text": F.when(some, F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")).otherwise(text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.when(some, F.size("dropped")).otherwise(0).cast("long"),
    }
    old = [F.col("document")[c].alias(c) for c in documents.columns if c not in new]
    return found.select(*old, *(c.alias(name) for name, c in new.items()))


def documents_without_common_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the lines before, the lines dropped and a digest of what is left."""
    return drop_common_lines(read_table(spark, input_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
