"""Equi-joins with the key handling the budget jobs need.

Missing keys match each other in the budget summaries (a program with no
agency ID is still one program), so the joins here compare keys with
``eqNullSafe`` and merge the key columns of both sides. They stay equi-joins:
Spark plans them as sort-merge or, when AQE measures one side as small,
broadcast hash joins, with no cartesian step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_condition(left: DataFrame, right: DataFrame, pairs, null_safe: bool):
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def merged_join(left: DataFrame, right: DataFrame, keys: Sequence[str] | dict[str, str],
                how: str = "full", null_safe: bool = True,
                suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on keys and keep one column per key, taken from whichever side has the row.

    ``keys`` is a list of shared names or a mapping of left name to right name
    (the left names survive). Non-key columns present on both sides get the
    suffixes. ``null_safe`` makes a NULL key match a NULL key.
    """
    pairs = list(keys.items()) if isinstance(keys, dict) else [(k, k) for k in keys]
    lkeys = {lk for lk, _ in pairs}
    rkeys = {rk for _, rk in pairs}
    lcols = [c for c in left.columns if c not in lkeys]
    rcols = [c for c in right.columns if c not in rkeys]
    clash = set(lcols) & set(rcols)
    la = left.select(*[F.col(c).alias(f"__l_{c}") for c in left.columns])
    ra = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = _key_condition(la, ra, [(f"__l_{lk}", f"__r_{rk}") for lk, rk in pairs], null_safe)
    joined = la.join(ra, cond, how)
    out = []
    for lk, rk in pairs:
        if how in ("full", "outer", "full_outer", "right", "right_outer"):
            out.append(F.coalesce(F.col(f"__l_{lk}"), F.col(f"__r_{rk}")).alias(lk))
        else:
            out.append(F.col(f"__l_{lk}").alias(lk))
    out += [F.col(f"__l_{c}").alias(c + suffixes[0] if c in clash else c) for c in lcols]
    out += [F.col(f"__r_{c}").alias(c + suffixes[1] if c in clash else c) for c in rcols]
    return joined.select(*out)


def left_join_suffixed(left: DataFrame, right: DataFrame, keys: Sequence[str],
                       suffix: str, null_safe: bool = True) -> DataFrame:
    """Left join where only the right side's clashing columns get a suffix (chainable)."""
    return merged_join(left, right, keys, how="left", null_safe=null_safe, suffixes=("", suffix))


def natural_left_join(left: DataFrame, right: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left join on every column name the two sides share; repeated right keys multiply rows."""
    shared = [c for c in left.columns if c in set(right.columns)]
    return merged_join(left, right, shared, how="left", null_safe=null_safe)
