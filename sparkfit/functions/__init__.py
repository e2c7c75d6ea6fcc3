"""Column expressions shared by the operators; all run inside Spark's generated code."""

from sparkfit.functions.columns import (
    MissingColumnsError,
    argmax_first,
    format_percent,
    hash_unit_hex8,
    log1p_or_null,
    nan_to_null,
    one_hot,
    percent_label,
    recode,
    require_columns,
)

__all__ = [
    "MissingColumnsError",
    "argmax_first",
    "format_percent",
    "hash_unit_hex8",
    "log1p_or_null",
    "nan_to_null",
    "one_hot",
    "percent_label",
    "recode",
    "require_columns",
]
