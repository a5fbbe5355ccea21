"""Toxicity scores from a linear classifier on character n-grams.

A text's features are the n-grams of its letters present in it, lower-cased, with runs
of other characters as one space. Each feature is scaled by its naive Bayes log-count
ratio: how much likelier it is in a toxic text than in another one. A logistic
regression on the scaled features gives the weights.

The classifier is fitted on a bounded sample of labelled documents (``SAMPLE``), chosen
by a hash of their ids; every document is then scored over its whole text. A null text
counts as empty and gets the score of a text without features. Rows whose label or id is
null are not learned from; of several labels for an id the highest counts. Without labels
of both kinds, every score is the share of toxic labels (0 without any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, small_batches, text_or_empty

#: Most documents to learn from, by label.
SAMPLE = {1: 2000, 0: 4000}
#: Scores from here on mean toxic.
THRESHOLD = 0.7

LENGTHS = (5, 6, 8)
BINS = 1 << 21
#: A feature is used if found in so many sampled texts, with a ratio this far from even.
MIN_TEXTS = 4
MIN_RATIO = 1.5
STEPS = 80
PENALTY = 1e-4

#: For each character of the basic plane, whether it is a letter.
LETTERS = np.array([chr(c).isalpha() for c in range(0xD800)] + [True] * (0x10000 - 0xD800))


class Model(NamedTuple):
    bias: float
    features: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        table = np.zeros(BINS, np.float32)
        table[self.features] = self.weights
        return table


def ngrams(text: str) -> np.ndarray:
    """The bins of a text's n-grams, in order, with repeats."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = LETTERS[np.minimum(codes, 0xFFFF)]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    first_of_run = np.concatenate(([True], letter[:-1])) if len(letter) else letter
    space = np.array([32], np.uint64)
    codes = np.concatenate((space, codes[letter | first_of_run], space))
    found, hashes = [], np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if n > len(codes):
            break
        hashes = (hashes[:-1] + codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        if n in LENGTHS:
            found.append((hashes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 21))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Ratios from the counts of texts with each feature, then a regression on scaled features."""
    present = [np.unique(ngrams(t)) for t in texts]
    counts = np.zeros((2, BINS), np.int32)
    for features, label in zip(present, toxic):
        counts[label, features] += 1
    total = np.bincount(toxic, minlength=2)
    if not total.all():
        share = total[1] / max(1, total.sum())
        return Model(float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))), np.zeros(0, np.int64), np.zeros(0))
    ratio = np.log((counts[1] + 1) / (total[1] + 2)) - np.log((counts[0] + 1) / (total[0] + 2))
    used = (counts.sum(0) >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO)
    present = [f[used[f]] for f in present]
    features = np.flatnonzero(used)
    column = np.searchsorted(features, np.concatenate(present))
    row = np.repeat(np.arange(len(texts)), [len(f) for f in present])
    value = ratio[features][column]
    weights, bias = _regress(row, column, value, toxic, len(features))
    return Model(bias, features, weights * ratio[features])


def _regress(row, column, value, toxic, n_features) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient descent."""
    n = len(toxic)
    # Both labels weigh the same in total, however rare toxic texts are.
    weigh = (0.5 / np.bincount(toxic))[toxic]
    # Texts of any length get features of unit length in the bound on the step.
    norms = np.bincount(row, value**2, minlength=n)
    step = 4 / (norms.mean() + np.sqrt(norms.var()) + 1)
    weights, bias = np.zeros(n_features), 0.0
    ahead, ahead_bias = weights, bias
    for k in range(STEPS):
        score = np.bincount(row, value * ahead[column], minlength=n) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) * weigh
        new = ahead - step * (np.bincount(column, value * error[row], minlength=n_features) + PENALTY * ahead)
        new_bias = ahead_bias - step * error.sum()
        ahead = new + k / (k + 3) * (new - weights)
        ahead_bias = new_bias + k / (k + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def score(model_table: np.ndarray, bias: float, text: str) -> float:
    """The probability that a text is toxic; each feature counts once."""
    features = ngrams(text)
    features = np.unique(features[model_table[features] != 0])
    return float(1 / (1 + np.exp(-np.clip(bias + model_table[features].sum(dtype=np.float64), -30, 30))))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on a sample of the documents that ``labels`` (``doc_id``, ``toxic``) marks."""
    known = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in SAMPLE.items()]
    sample = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"  # as many rows as SAMPLE allows
    )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        model = fit(list(rows["text"]), rows["toxic"].to_numpy(np.int64))
        yield pd.DataFrame({"bias": [model.bias], "features": [model.features], "weights": [model.weights]})

    small_batches(documents.sparkSession)
    schema = "bias double, features array<long>, weights array<double>"
    row = sample.select("text", "toxic").repartition(1).mapInPandas(learn, schema).first()
    return Model(row.bias, np.array(row.features, np.int64), np.array(row.weights, np.float64))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1; a column of this name is replaced."""
    # A few megabytes at most: the table has as many places as BINS.
    shared = documents.sparkSession.sparkContext.broadcast(model)
    small_batches(documents.sparkSession)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, bias = shared.value.table(), shared.value.bias
        for texts in batches:
            yield pd.Series([score(table, bias, text) for text in texts], dtype=np.float64)

    return documents.withColumn("toxicity", toxicity(text_or_empty()))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a classifier that has not seen the held-out labels."""
    documents = read_table(spark, input_dir, "documents")
    labels = read_table(spark, input_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_documents(documents.select("doc_id", "text"), train(documents, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
