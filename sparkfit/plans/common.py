"""SQL text shared by the statements that state several jobs' results."""

from __future__ import annotations


def holdout_sql(table: str, key: str, den: int) -> str:
    """SQL for the seeded holdout: the first ceil(n / den) keys by (md5 prefix, key) are test."""
    return f"""
WITH k AS (SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL),
h AS (SELECT {key}, CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) AS h FROM k),
r AS (SELECT {key}, row_number() OVER (ORDER BY h, {key}) AS rn, count(*) OVER () AS n FROM h)
SELECT {key}, rn <= (n + {den - 1}) // {den} AS is_test FROM r
"""
