"""Raw table schemas and readers.

Every raw table is read with an explicit schema: a drifting file schema then
fails at the scan instead of silently changing types downstream, and Spark
skips schema inference over thousands of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Conversion history: measurement and inspection record of each finished coil.
R_CNVACT = _schema(
    ("c_piecename", S), ("c_historykeytm", S), ("gt_historykeytm", T),
    ("c_coilid", S), ("c_palletno", S), ("i_dcno", I),
    ("f_fmdelthktarg", D), ("f_fmdelwidtarg", D), ("f_fmdelthkave", D),
    ("f_fmdelwidave", D), ("f_coildiainner", D), ("f_coildiaouter", D),
    ("b_weightopeflag", I), ("gt_weighttm", T), ("f_coilcalwt", D),
    ("f_coilactwt", D), ("i_routingcode", I), ("c_coilshape", S),
    ("c_coilshapereason", S), ("c_stripsurface", S), ("c_stripsurfacereason", S),
    ("gt_ejecttm", T), ("b_isrejected", I), ("c_rejectarea", S),
    ("c_rejectreasoncode", S), ("c_rejectreason", S), ("gt_rejecttm", T),
    ("b_inspectcomp", I), ("b_holdmove", I), ("b_insprequest", I),
    ("i_strapnumber", I),
)

# Tracking times of each coil.
R_TRKACT = _schema(("c_coilid", S), ("gt_fceextracttm", T), ("gt_dczdotm", T))

# Production input data: the plan each coil is rolled to.
R_PDI = _schema(
    ("c_piecename", S), ("c_historykeytm", S), ("gt_historykeytm", T),
    ("c_slabid", S), ("c_coilid", S), ("b_iserrordata", I), ("gt_expiretm", T),
    ("i_ghostcoilmode", I), ("b_mdllrnskip", I), ("c_gradename", S),
    ("f_slabthkcold", D), ("f_slablencold", D), ("f_slabwidcold", D),
    ("f_slabwt", D), ("i_slabidctr", I), ("f_rmdelthktarg", D),
    ("f_rmdeltemptarg", D), ("f_rmdeltemptolpos", D), ("f_rmdeltemptolneg", D),
    ("f_rmdelthkcold", D), ("f_rmdelwidcold", D), ("f_fmenttemptarg", D),
    ("f_rsucalcxfrthick", D), ("b_isrecharged", I), ("f_fmdelthktarg", D),
    ("f_fmdelthktargorg", D), ("f_fmdelthknom", D), ("f_fmdelwidtarg", D),
    ("f_fmdelwidtargorg", D), ("f_fmdelwidnom", D), ("c_producttype", S),
    ("i_dividecuts", I), ("b_isdivided", I), ("i_routingcode", I),
    ("f_slabthkcoldorg", D), ("f_slablencoldorg", D), ("f_slabwidcoldorg", D),
    ("f_slabwtorg", D), ("i_sequenceno", I), ("c_plannedcoilid", S),
    ("c_plannedslabid", S),
)

# Shift calendar, one full copy per extract.
R_SHIFT = _schema(
    ("c_shiftcode", S), ("gt_starttime", T), ("gt_endtime", T), ("i_shiftno", I),
    ("c_groupname", S), ("c_locstarttime", S), ("c_locendtime", S),
    ("gt_extracttm", T),
)

# Raw sensor readings as landed in the lake.
SIGNALS = _schema(
    ("device_id", S), ("signal_id", S), ("event_timestamp", T), ("value", D),
    ("batch_id", L), ("source_file", S), ("arrived_at", T),
)

# Device and signal master data.
SIGNAL_MASTER = _schema(
    ("device_id", S), ("signal_id", S), ("unit", S), ("description", S),
)

# State of file ingestion, one row per lake file.
INGEST_MANIFEST = _schema(
    ("source_file", S), ("file_size", L), ("file_modified_at", T), ("file_hash", S),
    ("detected_at", T), ("started_at", T), ("loaded_at", T), ("batch_id", L),
    ("status", S), ("row_count", L), ("error_message", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "r_cnvact": R_CNVACT,
    "r_trkact": R_TRKACT,
    "r_pdi": R_PDI,
    "r_shift": R_SHIFT,
    "signals": SIGNALS,
    "signal_master": SIGNAL_MASTER,
    "ingest_manifest": INGEST_MANIFEST,
}


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    """Read several raw tables from one folder."""
    return {n: read_raw(spark, base, n) for n in names}
