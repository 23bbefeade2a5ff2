"""Column selection, renaming and header normalization.

Each helper builds one ``select`` from the schema, so Catalyst sees plain
projections and column pruning still reaches the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column by its raw name; names with dots or spaces are quoted."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_range(df: DataFrame, first: str, last: str, extra: Sequence[str] = ()) -> DataFrame:
    """Keep the inclusive run of columns from ``first`` to ``last``, plus extras."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    keep = cols[i:j + 1] + [c for c in extra if c not in cols[i:j + 1]]
    return df.select(*[q(c) for c in keep])


def drop_range(df: DataFrame, first: str, last: str) -> DataFrame:
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    return df.select(*[q(c) for c in cols[:i] + cols[j + 1:]])


def columns_by_affix(df: DataFrame, prefixes: Iterable[str] = (), suffixes: Iterable[str] = (),
                     ignore_case: bool = True) -> list[str]:
    fold = (lambda s: s.lower()) if ignore_case else (lambda s: s)
    pre = [fold(p) for p in prefixes]
    suf = [fold(s) for s in suffixes]
    return [c for c in df.columns
            if any(fold(c).startswith(p) for p in pre) or any(fold(c).endswith(s) for s in suf)]


def select_by_affix(df: DataFrame, prefixes=(), suffixes=(), keep: bool = True) -> DataFrame:
    """Pick (or with ``keep=False`` drop) columns by prefix or suffix, ignoring case."""
    hit = set(columns_by_affix(df, prefixes, suffixes))
    return df.select(*[q(c) for c in df.columns if (c in hit) == keep])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def relocate(df: DataFrame, column: str, before: str) -> DataFrame:
    rest = [c for c in df.columns if c != column]
    i = rest.index(before)
    return df.select(*[q(c) for c in rest[:i] + [column] + rest[i:]])


def fold_header(name: str) -> str:
    """Case- and whitespace-folded header: 'Job  Number ' -> 'job_number'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def normalize_headers(df: DataFrame, aliases: dict[str, str] | None = None,
                      blank_prefix: str = "col_") -> DataFrame:
    """Map drifting headers to standard snake_case names.

    Headers are folded (case, spaces, punctuation), then looked up in ``aliases``
    (folded form -> standard name). Blank headers get positional names. Two
    headers that land on the same name are an error, not a silent overwrite.
    """
    folded_aliases = {fold_header(k): v for k, v in (aliases or {}).items()}
    names = []
    for i, c in enumerate(df.columns):
        f = fold_header(c)
        if not f or re.fullmatch(r"\.\.\.\d+", c.strip()):
            f = f"{blank_prefix}{i + 1}"
        names.append(folded_aliases.get(f, f))
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"headers collide after normalization: {sorted(dupes)}")
    return df.toDF(*names)


def transform_columns(df: DataFrame, fn: Callable[[Column], Column],
                      names: Iterable[str] | None = None,
                      types: Iterable[str] | None = None,
                      skip: Iterable[str] = ()) -> DataFrame:
    """Apply one function to the columns chosen by name, by type, or to all.

    Columns in ``skip`` (grouping keys, for instance) are left alone.
    """
    chosen_names = set(names) if names is not None else None
    chosen_types = tuple(types) if types is not None else None
    skipped = set(skip)
    out = []
    for n, t in df.dtypes:
        pick = n not in skipped and (
            (chosen_names is None or n in chosen_names)
            and (chosen_types is None or t.split("(")[0] in chosen_types))
        out.append(fn(q(n)).alias(n) if pick else q(n))
    return df.select(*out)
