"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicledger import config

DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fund_class(fund_id: str | Column = "fund_id") -> Column:
    """'General Fund' for the General Fund ID, 'Other Funds' otherwise (NULL included)."""
    return F.when(col(fund_id) == F.lit(config.GENERAL_FUND_ID), F.lit(config.GENERAL_FUND)) \
        .otherwise(F.lit(config.OTHER_FUNDS))


def fund_class_by_name(fund_name: str | Column = "fund_name") -> Column:
    """Fund class from a roster fund name: 'General' is the General Fund."""
    return F.when(col(fund_name) == F.lit(config.GENERAL_FUND_NAME), F.lit(config.GENERAL_FUND)) \
        .otherwise(F.lit(config.OTHER_FUNDS))


def id_text(c: str | Column) -> Column:
    """Whole-number IDs as text ('385', never '385.0')."""
    return col(c).cast("bigint").cast("string")


def service_id(program_id: str | Column = "program_id",
               activity_name: str | Column = "activity_name",
               rules: Iterable[tuple[int, str, str]] = config.SUBSERVICE_RULES) -> Column:
    """Reported service ID: the program ID as text unless a sub-service rule matches.

    Rules are (program ID, case-sensitive substring of the activity name, new ID);
    the first match wins and a NULL activity name matches nothing.
    """
    expr = None
    for program, fragment, new_id in rules:
        cond = (col(program_id) == F.lit(program)) & \
            F.coalesce(col(activity_name).contains(fragment), F.lit(False))
        expr = F.when(cond, F.lit(new_id)) if expr is None else expr.when(cond, F.lit(new_id))
    plain = id_text(program_id)
    return plain if expr is None else expr.otherwise(plain)


def matches(c: str | Column, pattern: str) -> Column:
    """Unanchored regex match that is false, not NULL, on missing text."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def contains_text(c: str | Column, literal: str) -> Column:
    """Literal substring test that is false on missing text."""
    return F.coalesce(col(c).contains(literal), F.lit(False))


def to_number(c: str | Column) -> Column:
    """A plain decimal number (optional sign, digits, optional fraction) as a double;
    anything else, such as '95%', 'N/A' or '', is NULL."""
    return F.when(col(c).rlike(DECIMAL_NUMBER), col(c).cast("double"))


def strip_commas(c: str | Column) -> Column:
    return F.regexp_replace(col(c), ",", "")


def extract_service_digits(c: str | Column) -> Column:
    """The first run of three consecutive digits, NULL when there is none."""
    return F.regexp_substr(col(c), F.lit("[0-9]{3}"))


def strip_service_prefix(c: str | Column) -> Column:
    """Drop everything from the first 'Service ' through the last ':' after it."""
    return F.regexp_replace(col(c), r"(?s)Service .*:", "")


def strip_through_last_colon(c: str | Column) -> Column:
    """Drop everything through the last ':'; text without a colon is unchanged."""
    return F.regexp_replace(col(c), r"(?s)^.*:", "")


def period_year(c: str | Column) -> Column:
    """'FY 2021' and '2021' both give 2021; anything else is NULL."""
    bare = F.regexp_replace(col(c), r"^FY ", "")
    return F.when(bare.rlike(r"^[0-9]+$"), bare.try_cast("int"))


def format_amount(c: str | Column) -> Column:
    """Round half to even to a whole number and add comma thousands separators."""
    return F.format_number(F.bround(col(c), 0), 0)


def digests(*columns: str) -> dict[str, Column]:
    """Two 64-bit digests, by name, that together stand for the values of ``columns``.

    The hash passes over NULLs, so the second digest also covers which values are NULL.
    """
    return {"digest_1": F.xxhash64(*columns),
            "digest_2": F.xxhash64(*[F.isnull(c) for c in columns], *columns)}


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips NULLs and is 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def sum_when(cond: Column, c: str | Column) -> Column:
    """Conditional sum, 0 when no row qualifies."""
    return F.coalesce(F.sum(F.when(cond, col(c))), F.lit(0))


def count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def strict_mean(c: str | Column) -> Column:
    """Mean that is NULL when any input is NULL, or when there are no inputs."""
    return F.when(F.count(col(c)) == F.count(F.lit(1)), F.avg(col(c)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def fiscal_year_close(fy: str | Column = "fy") -> Column:
    """Start of 1 July of year fy, UTC: the first instant after fiscal year fy closed."""
    return F.make_timestamp(col(fy), F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def is_late(posted_at: str | Column = "posted_at", fy: str | Column = "fy") -> Column:
    return col(posted_at) >= fiscal_year_close(fy)
