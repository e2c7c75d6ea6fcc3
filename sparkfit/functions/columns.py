"""Scalar column expressions.

Each helper returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a job's input lacks columns it needs; lists every absent name."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail, naming every absent column, unless ``df`` has all of ``names``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it the way they skip NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def log1p_or_null(c: str | Column) -> Column:
    """ln(1 + x); NULL where x is NULL, NaN or at most -1 (outside the domain)."""
    c = _col(c)
    return F.when((c > -1.0) & ~F.isnan(c), F.log1p(c))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a fixed dictionary; unmapped values and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def percent_label(numerator: str | Column, denominator: str | Column, digits: int = 2) -> Column:
    """``100·num/den`` rounded half up to ``digits`` decimals, written with a '%' sign.

    The rounding is done on the exact ratio of the two integer counts, so a value such
    as 0.125 gives '0.13%' whatever its binary form.
    """
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    scale = 10 ** (digits + 2)
    # units of 10^-digits percent, rounded half up: floor((2·scale·num + den) / (2·den))
    units = F.call_function("div", num * (2 * scale) + den, den * 2).cast("decimal(38,0)")
    return format_percent(units / F.lit(10**digits).cast("decimal(38,0)"), digits)


def format_percent(value: str | Column, digits: int = 2) -> Column:
    """Write a number with exactly ``digits`` decimals (half up) followed by '%'."""
    v = _col(value).cast(f"decimal(38,{min(digits + 8, 30)})")
    fixed = F.round(v, digits).cast(f"decimal(38,{digits})").cast("string")
    return F.concat(fixed, F.lit("%"))


def one_hot(code: str | Column, k: int) -> Column:
    """A length-``k`` array of doubles with 1.0 at position ``code`` and 0.0 elsewhere."""
    code = _col(code)
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == code, 1.0).otherwise(0.0)
    )


def argmax_first(arr: str | Column) -> Column:
    """0-based index of the largest element; the first index wins a tie."""
    arr = _col(arr)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def hash_unit_hex8(prefix: str, key: str | Column) -> Column:
    """The first 8 hex digits of md5('<prefix>' || key) read as an unsigned number.

    Keys are written in decimal for integral types, so Spark and SQL engines agree.
    """
    text = F.concat(F.lit(prefix), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
