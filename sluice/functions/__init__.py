"""Column expressions shared by the jobs; all are built-in Spark functions."""

from sluice.functions.parsing import (
    blank_to_null_double, epoch_seconds_to_timestamp, is_missing, nan_to_null,
    plain_int32,
)

__all__ = ["blank_to_null_double", "epoch_seconds_to_timestamp", "is_missing", "nan_to_null",
           "plain_int32"]
