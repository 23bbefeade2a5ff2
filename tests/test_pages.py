"""Service pages: the upload file, and the pages that changed between two dates."""

import csv
import io

import pytest

from civicledger.plans import pages, services
from civicledger.sources.csv_text import csv_records
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_changed_pages_against_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(pages.changed_service_pages_job(spark, data), data, pages.CHANGED_SERVICE_PAGES_SQL)


def test_upload_file_gives_the_pages_back(spark, sf_small):
    records = [r.record for r in pages.page_upload_file_job(spark, sf_small).collect()]
    assert records.count("id,title,Service ID,HTML") == 1
    rows = list(csv.reader(io.StringIO("\n".join(records), newline="")))
    wanted = [tuple(v or "" for v in r) for r in services.service_html_job(spark, sf_small).collect()]
    assert sorted(map(tuple, rows)) == sorted([("id", "title", "Service ID", "HTML"), *wanted])


def test_dates_turned_round_turn_the_changes_round(spark, sf_small, scratch):
    there = pages.changed_service_pages_job(spark, sf_small, out_dir=f"{scratch}/a").collect()
    back = pages.changed_service_pages_job(spark, sf_small, old="2023-03-20", new="2022-12-10", out_dir=f"{scratch}/b").collect()
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there and sorted(map(str, ((r.id, turned[r.change], r.values_changed) for r in there))) == sorted(
        map(str, ((r.id, r.change, r.values_changed) for r in back)))
    sent = csv_records(spark, f"{scratch}/a/pages_csv").count() - 1
    assert sent == sum(r.change != "removed" for r in there)
    same = pages.changed_service_pages_job(spark, sf_small, old="2023-03-20", new="2023-03-20", out_dir=f"{scratch}/c")
    assert same.isEmpty()
