"""Column expressions shared by the operators; all are Spark built-ins."""

from keyledger.functions.columns import (
    add_seconds,
    normalize_status,
    seconds_between,
    utc_day,
    utc_param,
)

__all__ = ["add_seconds", "normalize_status", "seconds_between", "utc_day", "utc_param"]
