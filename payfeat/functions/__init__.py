"""Column expressions shared by the jobs."""

from payfeat.functions.columns import (
    days,
    epoch_micros,
    group_code,
    month_start,
    nan_to_null,
    ntz,
    reciprocal_rank,
    whole_days,
)

__all__ = ["days", "epoch_micros", "group_code", "month_start", "nan_to_null", "ntz", "reciprocal_rank", "whole_days"]
