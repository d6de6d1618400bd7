"""Column expressions shared by the operators."""

from ratewatch.functions.columns import (
    code_key,
    safe_ratio,
    sigma,
    control_limits_cols,
    utc_date,
    is_month_end,
    months_between_whole,
    cast_double,
)

__all__ = [
    "code_key",
    "safe_ratio",
    "sigma",
    "control_limits_cols",
    "utc_date",
    "is_month_end",
    "months_between_whole",
    "cast_double",
]
