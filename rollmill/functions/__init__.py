"""Column expressions shared by the mill's jobs."""

from rollmill.functions.columns import (
    EPOCH,
    SURROGATE_NULL,
    compact_timestamp,
    elapsed_seconds,
    elapsed_seconds_double,
    epoch_to_null,
    measure,
    null_safe_equal_all,
    surrogate_key,
    time_bucket,
    tristate_flag,
    zero_to_null,
)

__all__ = [
    "EPOCH",
    "SURROGATE_NULL",
    "compact_timestamp",
    "elapsed_seconds",
    "elapsed_seconds_double",
    "epoch_to_null",
    "measure",
    "null_safe_equal_all",
    "surrogate_key",
    "time_bucket",
    "tristate_flag",
    "zero_to_null",
]
