"""The stored ledger: exports in buckets by line, reports without moving lines."""

import re

import pytest

from civicledger.plans import budget, ledger
from civicledger.sinks.bucketed import append_export, read_stored
from civicledger.sources.tables import read_table
from tests.compare import assert_same


def test_reports_from_the_store(spark, sf_small, odd_dir, scratch):
    """The same rows as from the export itself, and no shuffle by line."""
    for name, data in (("a", sf_small), ("b", odd_dir)):
        got = ledger.stored_ledger_summary_job(spark, data, f"{scratch}/{name}", buckets=4)
        assert_same(got, data, budget.EXPENDITURE_SUMMARY_SQL)
        plan = got._jdf.queryExecution().executedPlan().toString()
        shuffled = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
        assert shuffled and not any("line_id" in keys for keys in shuffled), plan


def test_repeated_exports_change_nothing(spark, sf_small, scratch):
    path = f"{scratch}/ledger"
    once = ledger.stored_ledger_summary_job(spark, sf_small, path, buckets=4).collect()
    again = ledger.stored_ledger_summary_job(spark, sf_small, path).collect()
    assert sorted(once, key=str) == sorted(again, key=str)
    assert read_stored(spark, path).count() == 2 * read_table(spark, sf_small, "spend_lines").count()


def test_a_store_keeps_its_key(spark, scratch):
    rows = spark.createDataFrame([(1, "x"), (2, None)], "id long, name string")
    append_export(rows, f"{scratch}/t", "id", 2)
    append_export(rows.select("name", "id"), f"{scratch}/t", "id", 8)
    assert sorted(read_stored(spark, f"{scratch}/t").collect(), key=str) == sorted([*rows.collect()] * 2, key=str)
    with pytest.raises(ValueError, match="stored by id"):
        append_export(rows, f"{scratch}/t", "name", 2)
    with pytest.raises(ValueError, match="no bucketed table"):
        read_stored(spark, f"{scratch}/absent")
