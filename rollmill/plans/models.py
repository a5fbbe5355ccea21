"""Learned models over the mill data, trained and scored with Spark MLlib.

* ``coil_reject_model``: logistic regression predicting whether a coil is
  rejected from its measurements and process duration.
* ``signal_anomaly_model``: each signal's normal range learned from history;
  later readings are scored by their distance from it. The scoring step works
  on a streaming DataFrame as a stream-static join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmill.functions.columns import elapsed_seconds_double, measure, tristate_flag
from rollmill.operators.joins import broadcast_if_small
from rollmill.plans.coil_reports import conversion_latest_record

NUMERIC_FEATURES = [
    "thickness",
    "width",
    "thickness_deviation",
    "width_deviation",
    "weight_difference",
    "duration_seconds",
    "coil_diameter_outer",
]
# One coil in five, chosen by a hash of its id, is held out for scoring.
HOLDOUT_BUCKETS = 5
FAULT_CODE = -9999.0
ANOMALY_Z = 4.0


def coil_features(r_cnvact: DataFrame, tracking: DataFrame) -> DataFrame:
    """One row per coil (its latest record) with features and the reject label.

    Missing measurements become 0 with an indicator column, so no coil is
    dropped for a missing value; coils whose reject flag is undecided carry
    a NULL label.
    """
    latest = conversion_latest_record(r_cnvact)
    trk = tracking.groupBy("coil_id").agg(
        F.min("fce_extract_timestamp_utc").alias("fce"), F.max("dc_z_off_timestamp_utc").alias("dco")
    )
    df = latest.join(trk, latest["c_coilid"] == trk["coil_id"], "left").select(
        F.col("c_coilid").alias("coil_id"),
        measure("f_fmdelthkave").cast("double").alias("thickness"),
        measure("f_fmdelwidave").cast("double").alias("width"),
        (measure("f_fmdelthkave") - measure("f_fmdelthktarg")).cast("double").alias("thickness_deviation"),
        (measure("f_fmdelwidave") - measure("f_fmdelwidtarg")).cast("double").alias("width_deviation"),
        F.when((F.col("f_coilactwt") != 0) & (F.col("f_coilcalwt") != 0), F.col("f_coilactwt") - F.col("f_coilcalwt")).alias(
            "weight_difference"
        ),
        F.when(F.col("fce") > F.lit(dt.datetime(1971, 1, 1)), elapsed_seconds_double("fce", "dco")).alias("duration_seconds"),
        F.col("f_coildiaouter").alias("coil_diameter_outer"),
        F.coalesce(F.col("i_routingcode").cast("string"), F.lit("none")).alias("routing"),
        tristate_flag("b_isrejected").cast("double").alias("label"),
    )
    for c in NUMERIC_FEATURES:
        df = df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c), F.lit(0.0))
        )
    return df.withColumn("holdout", F.abs(F.xxhash64("coil_id")) % HOLDOUT_BUCKETS == 0)


def coil_reject_model(r_cnvact: DataFrame, tracking: DataFrame) -> DataFrame:
    """Train on four fifths of the decided coils; score the held-out fifth and all undecided coils.

    Returns per scored coil: coil_id, label (1 rejected, 0 not, NULL
    undecided), reject_probability and prediction.
    """
    data = coil_features(r_cnvact, tracking)
    train = data.where(~F.col("holdout") & F.col("label").isNotNull())
    test = data.where(F.col("holdout") | F.col("label").isNull())
    inputs = NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES] + ["routing_vec"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="routing", outputCol="routing_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["routing_idx"], outputCols=["routing_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "coil_id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("reject_probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def signal_profile(readings: DataFrame, until: dt.datetime) -> DataFrame:
    """Normal behaviour per device and signal, from readings before ``until``.

    Device fault codes are not behaviour and are left out.
    """
    hist = readings.where(
        F.col("device_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & (F.col("event_timestamp") < F.lit(until).cast("timestamp_ntz"))
        & F.col("value").isNotNull()
        & (F.col("value") != F.lit(FAULT_CODE))
    )
    return hist.groupBy("device_id", "signal_id").agg(
        F.count(F.lit(1)).alias("training_count"),
        F.avg("value").alias("expected_mean"),
        F.stddev_samp("value").alias("expected_stddev"),
    )


def score_readings(readings: DataFrame, profile: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Score readings against the profile; works on batch or streaming input."""
    p = broadcast_if_small(profile) if not readings.isStreaming else F.broadcast(profile)
    j = readings.join(p, ["device_id", "signal_id"], "left")
    score = (F.col("value") - F.col("expected_mean")) / F.col("expected_stddev")
    reason = (
        F.when(F.col("value") == F.lit(FAULT_CODE), F.lit("fault_code"))
        .when(F.col("expected_mean").isNull(), F.lit("no_profile"))
        .when(F.abs(score) > F.lit(z), F.lit("out_of_range"))
    )
    return j.select(
        "device_id",
        "signal_id",
        "event_timestamp",
        "value",
        "expected_mean",
        "expected_stddev",
        F.when(F.col("expected_stddev") > 0, score).alias("z_score"),
        reason.isNotNull().alias("is_anomaly"),
        reason.alias("reason"),
    )


def signal_anomaly_model(readings: DataFrame, signal_master: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Learn each known signal's range before ``cutoff`` and score the readings
    from ``cutoff`` on; readings of signals missing from the master are scored
    too and flagged when they have no profile."""
    known = broadcast_if_small(signal_master.select("device_id", "signal_id").distinct())
    profile = signal_profile(readings.join(known, ["device_id", "signal_id"], "left_semi"), cutoff)
    recent = readings.where(
        F.col("device_id").isNotNull()
        & (F.col("event_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
        & F.col("value").isNotNull()
    )
    return score_readings(recent, profile)
