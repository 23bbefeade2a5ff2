"""Aggregation helpers: zero-defaulted sums, subtotals and filtered totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.functions.columns import sum_or_zero, sum_when


def group_sums(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per group, skipping NULLs; a group with none gives 0."""
    return df.groupBy(*keys).agg(*[sum_or_zero(m).alias(m) for m in measures])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float", "decimal")
    return [n for n, t in df.dtypes if t.split("(")[0] in numeric and n not in exclude]


def group_sum_numeric(df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Sum every numeric non-key column; IDs are excluded by listing them."""
    return group_sums(df, keys, numeric_columns(df, list(keys) + list(exclude)))


def with_subtotals(df: DataFrame, keys: Sequence[str], total_col: str, measures: Sequence[str],
                   label: str = "Total") -> DataFrame:
    """Rows per (keys, total_col) plus one row per keys with ``total_col`` = label.

    One grouping-sets aggregation computes both levels in a single pass. The
    total row is told apart by ``grouping()``, so a real NULL in ``total_col``
    is never mistaken for a total.
    """
    aggs = [F.sum(m).alias(m) for m in measures] + [F.grouping(total_col).alias("__g")]
    grouped = df.groupingSets([list(keys) + [total_col], list(keys)], *keys, total_col).agg(*aggs)
    return grouped.select(
        *keys,
        F.when(F.col("__g") == 1, F.lit(label)).otherwise(F.col(total_col)).alias(total_col),
        *measures,
    )


def filtered_totals(df: DataFrame, totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Many whole-table sums under predicates in one scan; each is 0 on no rows.

    ``totals`` maps a name to (predicate, column). The result has one row.
    """
    return df.agg(*[sum_when(p, c).alias(n) for n, (p, c) in totals.items()])
