import re
from decimal import Decimal

import pytest

from civicledger.config import FiscalCalendar
from civicledger.plans import services
from tests.compare import assert_same

CASES = [
    (services.subservice_recode_job, services.SUBSERVICE_RECODE_SQL),
    (services.service_dollars_job, services.SERVICE_DOLLARS_SQL),
    (services.dollars_by_activity_job, services.DOLLARS_BY_ACTIVITY_SQL),
    (services.active_service_funds_job, services.ACTIVE_SERVICE_FUNDS_SQL),
    (services.fully_funded_services_job, services.FULLY_FUNDED_SERVICES_SQL),
    (services.service_positions_job, services.SERVICE_POSITIONS_SQL),
    (services.service_budget_job, services.SERVICE_BUDGET_SQL),
    (services.service_budget_report_job, services.SERVICE_BUDGET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


SPEND = ("line_id bigint, fy int, ledger string, agency_id bigint, agency_name string, "
         "program_id bigint, program_name string, activity_name string, fund_id bigint, "
         "amount decimal(18,2)")
ROSTER = ("roster_row_id bigint, fy int, agency_name string, program_id bigint, program_name string, "
          "activity_name string, fund_name string")
RESP = ("response_id bigint, endpoint string, parent_id string, page int, fetched_at timestamp, "
        "status int, body string")


def test_worked_service_budget(spark):
    import datetime as dt
    act = "Pre and Postnatal Care"
    # Made-up ledger lines, roster rows and catalog response for two services.
    lines = [
        (1, 2022, "Actual", 1, "Health", 385, "Maternal", act, 1001, Decimal("1000.50")),
        (2, 2023, "Adopted", 1, "Health", 385, "Maternal", act, 1001, Decimal("2000")),
        (3, 2024, "CLS", 1, "Health", 385, "Maternal", act, 1001, Decimal("3000")),
        (4, 2022, "Actual", 1, "Health", 385, "Maternal", act, 4000, Decimal("500.50")),
        (5, 2024, "CLS", 1, "Health", 385, "Maternal", act, 5000, Decimal("700")),
        (6, 2022, "Actual", 2, "Parks", 200, "Parks", "Admin", 1001, Decimal("10")),
        (7, 2023, "Adopted", 2, "Parks", 200, "Parks", "Admin", 1001, Decimal("20")),
        (8, 2024, "CLS", 2, "Parks", 200, "Parks", "Admin", 1001, Decimal("30")),
    ]
    counts = {("General", 2022): 1, ("General", 2023): 2, ("General", 2024): 2,
              ("Federal", 2022): 1, ("Federal", 2023): 1, ("Federal", 2024): 1,
              ("State", 2024): 3, ("Special", 2022): 4}
    roster, i = [], 0
    for (fund, fy), n in counts.items():
        for _ in range(n):
            i += 1
            roster.append((i, fy, "Health", 385, "Maternal", act, fund))
    body = ('[{"id": "1", "title": "Service 385a: Family Health"},'
            ' {"id": "2", "title": "Service 200: Parks"}]')
    resp = [(1, "catalog", None, 1, dt.datetime(2024, 1, 1), 200, body)]
    out = services.service_budget(spark.createDataFrame(lines, SPEND), spark.createDataFrame(roster, ROSTER),
                                  spark.createDataFrame(resp, RESP), FiscalCalendar(2024)).collect()
    got = {(r.service_id, r.fund): (r.actual, r.budget, r.cls, r.actual_positions, r.budget_positions,
                                    r.cls_positions) for r in out}
    assert got[("385a", "General Fund")] == ("1,000", "2,000", "3,000", "1", "2", "2")
    assert got[("385a", "Other Funds")] == ("500", "0", "700", "1", "1", "4")
    assert got[("385a", "Total")] == ("1,501", "2,000", "3,700", "2", "3", "6")
    assert got[("200", "General Fund")] == ("10", "20", "30", "0", "0", "0")
    assert got[("200", "Other Funds")] == ("0", "0", "0", "0", "0", "0")
    assert got[("200", "Total")] == ("10", "20", "30", "0", "0", "0")


def test_service_html_has_all_cells(spark, sf_small):
    rows = services.service_html_job(spark, sf_small).collect()
    budget = services.service_budget_job(spark, sf_small).collect()
    assert len(rows) == len({(r.id, r.title, r.service_id) for r in budget}) > 0
    cells = {}
    for b in budget:
        cells.setdefault((b.id, b.title, b.service_id), {})[b.fund] = b
    funds = ("General Fund", "Other Funds", "Total")
    for r in rows:
        # Per stage: dollars, then jobs, of the General Fund, other funds and all funds.
        by_fund = cells[(r.id, r.title, r.service_id)]
        expected = [by_fund[f][c] for amount, count in (("actual", "actual_positions"),
                                                         ("budget", "budget_positions"),
                                                         ("cls", "cls_positions"))
                    for f in funds for c in (amount, count)]
        assert re.findall(r"<td>([^<]*)</td>", r.html) == expected
        assert re.findall(r"<caption>([^<]*)</caption>", r.html) == [
            "Spent, FY2022", "Approved, FY2023", "Proposed, FY2024"]


def test_report_writes_html_csv(spark, sf_small, scratch):
    from civicledger.sources.csv_text import read_export_csv
    from pyspark.sql import types as T
    services.service_budget_report_job(spark, sf_small, out_dir=scratch).collect()
    schema = T._parse_datatype_string("id string, title string, service_id string, html string")
    back = read_export_csv(spark, f"{scratch}/service_html_csv", schema).collect()
    direct = services.service_html_job(spark, sf_small).collect()
    assert sorted(back) == sorted(direct)


def test_activity_dollars_sum_to_service_dollars(spark, odd_dir):
    from pyspark.sql import functions as F
    from civicledger.sources.tables import read_table
    spend = read_table(spark, odd_dir, "spend_lines")
    keys = ["agency_id", "agency_name", "service_id", "program_name", "fund_class"]
    rolled = services.dollars_by_activity(spend).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("actual", "budget", "cls")])
    direct = services.service_dollars(spend)
    assert rolled.exceptAll(direct.select(*rolled.columns)).count() == 0
    assert direct.select(*rolled.columns).exceptAll(rolled).count() == 0


def test_service_budget_keeps_only_matched_entries(spark):
    import datetime as dt
    # Made-up ledger lines for services 200 and 400, and a catalog listing 200 and 300.
    lines = [(1, 2022, "Actual", 2, "Parks", 200, "Parks", "Admin", 1001, Decimal("10")),
             (2, 2022, "Actual", 4, "Roads", 400, "Roads", "Admin", 1001, Decimal("99"))]
    body = ('[{"id": "2", "title": "Service 200: Parks"},'
            ' {"id": "3", "title": "Service 300: Libraries"}]')
    resp = [(1, "catalog", None, 1, dt.datetime(2024, 1, 1), 200, body)]
    roster = spark.createDataFrame([], ROSTER)
    out = services.service_budget(spark.createDataFrame(lines, SPEND), roster,
                                  spark.createDataFrame(resp, RESP), FiscalCalendar(2024)).collect()
    assert {(r.service_id, r.fund) for r in out} == {
        ("200", "General Fund"), ("200", "Other Funds"), ("200", "Total")}


def test_report_years_follow_the_planning_year(spark, sf_small):
    html = services.service_html_job(spark, sf_small, planning_year=2025).collect()
    assert html and all("Spent, FY2023" in r.html and "Approved, FY2024" in r.html
                        and "Proposed, FY2025" in r.html for r in html)
