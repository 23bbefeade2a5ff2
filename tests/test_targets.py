import os

import pytest

from civicledger.plans import targets
from tests.compare import assert_same

CASES = [
    (targets.agency_dimension_job, targets.AGENCY_DIMENSION_SQL),
    (targets.clean_targets_job, targets.CLEAN_TARGETS_SQL),
    (targets.target_diff_job, targets.TARGET_DIFF_SQL),
    (targets.target_changes_job, targets.TARGET_CHANGES_SQL),
    (targets.target_comparison_job, targets.TARGET_DIFF_SQL),
    (targets.consecutive_target_changes_job, targets.CONSECUTIVE_TARGET_CHANGES_SQL),
    (targets.target_history_job, targets.TARGET_HISTORY_SQL),
    (targets.priority_measure_counts_job, targets.PRIORITY_MEASURE_COUNTS_SQL),
    (targets.target_validation_job, targets.TARGET_VALIDATION_SQL),
    (targets.target_csv_roundtrip_job, targets.TARGET_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


SNAP = ("target_row_id bigint, snapshot string, exported_at timestamp, service_code string, "
        "service_name string, type string, pmid string, measure string, priority string, "
        "target_cy string, target_fy string")


def _row(i, snap, pmid, measure, cy, name="Service 101: Parks"):
    return (i, snap, None, None, name, "Outcome", pmid, measure, "Yes", cy, None)


def test_worked_target_comparison(spark):
    # Made-up measures covering unchanged, changed, added, removed, unparseable and excluded targets.
    rows = [
        _row(1, "old", "1", "Visits, total", "1,200"), _row(2, "new", "1", "Visits, total", "1200"),
        _row(3, "old", "2", "Calls", "5"), _row(4, "new", "2", "Calls", "6"),
        _row(5, "new", "3", "Permits", "7"),
        _row(6, "old", "4", "Fines", "0"),
        _row(7, "old", "5", "Audits", "N/A"), _row(8, "new", "5", "Audits", "0"),
        _row(9, "old", "6", None, "1"), _row(10, "new", "6", None, "2"),
        _row(11, "old", "7", "Copyright filings", "1"), _row(12, "new", "7", "Copyright filings", "2"),
    ]
    df = spark.createDataFrame(rows, SNAP)
    approps = spark.createDataFrame([], "fy int, agency_id bigint, agency_name string, program_id bigint")
    got = {r.pmid: r for r in targets.target_diff(df, approps, "old", "new").collect()}
    assert set(got) == {"1", "2", "3", "4", "5", "6"}
    assert not got["1"].diff and got["1"].measure_new == "Visits total"
    assert got["2"].diff and got["3"].diff and got["3"].target_cy_old == 0.0
    assert not got["4"].diff and not got["5"].diff and got["6"].diff
    assert got["1"].service_name_old == " Parks" and got["1"].service_id == "101"


def test_csv_roundtrip_keeps_null_empty_and_spaces(spark, scratch):
    import datetime as dt

    from civicledger.sources.csv_text import read_csv_table, write_csv_table
    from civicledger.sources.tables import schema_of
    # Made-up rows with tricky text: NULL, empty, the NULL marker itself, quotes and newlines.
    rows = [(1, "s", dt.datetime(2024, 1, 2, 3, 4, 5, 6), None, "", "\\N", " lead", 'a"b,\nc',
             "ü trail ", "\\\\x", "1,200")]
    df = spark.createDataFrame(rows, schema_of("target_snapshots"))
    write_csv_table(df, f"{scratch}/csv")
    assert read_csv_table(spark, f"{scratch}/csv", schema_of("target_snapshots")).collect() == df.collect()


def test_read_versions_labels_each_export(spark, sf_small, odd_dir):
    from civicledger.sources.tables import read_table, read_versions
    both = read_versions(spark, {"2024-01": sf_small, "2024-07": odd_dir}, "target_snapshots")
    counts = {r.snapshot: r["count"] for r in both.groupBy("snapshot").count().collect()}
    assert counts == {"2024-01": read_table(spark, sf_small, "target_snapshots").count(),
                      "2024-07": read_table(spark, odd_dir, "target_snapshots").count()}
    assert both.columns == read_table(spark, sf_small, "target_snapshots").columns


def test_read_export_csv_maps_drifting_headers_and_keeps_text(spark, scratch):
    from civicledger.sources.csv_text import read_export_csv
    from civicledger.sources.tables import schema_of
    # Made-up export with upper-case headers, a quoted multi-line cell, thousands
    # separators, an unparseable ID, no service_code column, and an unquoted (NULL)
    # and a quoted ("") empty field.
    text = ('TARGET ROW ID,Exported At,Service Name,Type,PMID,Measure,Priority,Target CY,Target FY\n'
            '1,2024-07-01 10:00:00,"Service 101: Parks, Rec",Outcome,007,"Visits,\nall",Yes,"1,200",95%\n'
            'x2,2024-07-01 10:00:00,Service 102: Roads,Output,8, padded ,No,,""\n')
    os.makedirs(f"{scratch}/export")
    with open(f"{scratch}/export/targets.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_export_csv(spark, f"{scratch}/export", schema_of("target_snapshots"),
                         fixed={"snapshot": "2024-07"})
    assert df.schema.simpleString() == schema_of("target_snapshots").simpleString()
    rows = sorted(df.collect(), key=lambda r: r.pmid)
    assert [r.target_row_id for r in rows] == [1, None]
    assert rows[0].pmid == "007" and rows[0].measure == "Visits,\nall" and rows[0].target_cy == "1,200"
    assert rows[0].service_name == "Service 101: Parks, Rec" and rows[0].service_code is None
    assert rows[1].measure == " padded " and rows[1].target_cy is None and rows[1].target_fy == ""
    assert {r.snapshot for r in rows} == {"2024-07"}
    cleaned = {r.pmid: r.target_cy for r in targets.clean_targets(df, "2024-07").collect()}
    assert cleaned == {"007": 1200.0, "8": None}
