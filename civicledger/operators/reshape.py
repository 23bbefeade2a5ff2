"""Pivots, unpivots and grids.

Pivot values are always passed in, never discovered from the data: discovery
costs an extra job over the whole input and makes the output schema depend on
the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_measures(df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence,
                   measures: dict[str, Column],
                   name: Callable[[str, object], str] = lambda m, v: f"{m}_{v}",
                   fill=None) -> DataFrame:
    """Spread several measures by the values of one column.

    Output names are measure first, then value, grouped by measure (Spark's own
    pivot names them value first). ``fill`` replaces empty cells.
    """
    aliases = {f"__m{i}": m for i, m in enumerate(measures)}
    aggs = [expr.alias(a) for a, expr in zip(aliases, measures.values())]
    wide = df.groupBy(*keys).pivot(pivot_col, list(values)).agg(*aggs)
    out = [F.col(k) for k in keys]
    for a, m in aliases.items():
        for v in values:
            src = f"{v}_{a}" if len(aggs) > 1 else str(v)
            c = F.col(f"`{src}`")
            if fill is not None:
                c = F.coalesce(c, F.lit(fill))
            out.append(c.alias(name(m, v)))
    return wide.select(*out)


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """One pivot key from several columns, e.g. '2024_General Fund'."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def unpivot_prefix(df: DataFrame, ids: Sequence[str], prefix: str, name_col: str,
                   value_col: str) -> DataFrame:
    """Melt the columns that start with a prefix into name and value rows (NULLs kept)."""
    cols = [c for c in df.columns if c.startswith(prefix)]
    return df.unpivot(list(ids), cols, name_col, value_col)


def complete_grid(df: DataFrame, keys: Sequence[str], col: str, values: Sequence,
                  fill: dict[str, object]) -> DataFrame:
    """Add a row for every value of ``col`` missing under each observed key tuple.

    The grid is the distinct key tuples times a literal array of values, so it
    grows with the keys, not with the rows. Measures of added rows take ``fill``.
    """
    grid = df.select(*keys).distinct() \
        .withColumn(col, F.explode(F.array(*[F.lit(v) for v in values])))
    cond = None
    for k in list(keys) + [col]:
        c = grid[k].eqNullSafe(df[k])
        cond = c if cond is None else cond & c
    other = [c for c in df.columns if c not in set(keys) | {col}]
    joined = grid.alias("g").join(df.alias("d"), cond, "left")
    out = [F.col(f"g.{k}").alias(k) for k in list(keys) + [col]]
    for c in other:
        v = F.col(f"d.`{c}`")
        if c in fill:
            v = F.coalesce(v, F.lit(fill[c]))
        out.append(v.alias(c))
    return joined.select(*out)
