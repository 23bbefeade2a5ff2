"""Standard names for the headers of the performance site's target export.

The export names the measure column 'Priority Measure' and the two target columns
after the year ('2024' for the calendar year, 'FY 2024' for the fiscal year).
Headers are folded (case, spacing, punctuation) and then looked up here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicledger.sources.csv_text import read_export_csv
from civicledger.sources.tables import schema_of

# Folded target-export header -> standard column name. The legacy 'Service ID'
# column holds the site's service code, not the three-digit service ID.
TARGET_EXPORT_ALIASES = {
    "row_id": "target_row_id",
    "service_id": "service_code",
    "priority_measure": "measure",
}


def read_target_export(spark: SparkSession, path: str, snapshot: str, year: int) -> DataFrame:
    """One target export (CSV files with the site's headers) as target snapshot rows.

    The export's '<year>' and 'FY <year>' columns become the calendar- and
    fiscal-year targets, kept as text as typed; ``snapshot`` labels every row.
    Exports of several dates are stacked with ``union_many``.
    """
    aliases = {**TARGET_EXPORT_ALIASES, str(year): "target_cy", f"fy {year}": "target_fy"}
    return read_export_csv(spark, path, schema_of("target_snapshots"), aliases,
                           fixed={"snapshot": snapshot})
