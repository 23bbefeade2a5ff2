"""Row filters, sorts and unions with the semantics the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.functions.columns import contains_text, matches


def exclude_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose text matches; rows with missing text are kept."""
    return df.filter(~matches(column, pattern))


def exclude_literal(df: DataFrame, column: str, literal: str) -> DataFrame:
    """Drop rows whose text contains a literal; rows with missing text are kept."""
    return df.filter(~contains_text(column, literal))


def any_of(preds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def all_of(preds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


def filter_any_nonzero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where any listed column is non-zero (NULL counts as zero)."""
    return df.filter(any_of(F.coalesce(F.col(c) != 0, F.lit(False)) for c in columns))


def filter_all_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is greater than zero."""
    return df.filter(all_of(F.coalesce(F.col(c) > 0, F.lit(False)) for c in columns))


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort with missing values last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def union_many(frames: Iterable[DataFrame | None]) -> DataFrame:
    """Append tables by column name; absent columns become NULL, empty entries are skipped."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present)
