import pytest

from civicledger.plans import measures, review, services
from tests.compare import assert_same

@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_packet_adds_up_its_sources(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(review.service_review_packet_job(spark, data_dir), data_dir, review.SERVICE_REVIEW_PACKET_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_site_targets_against_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(review.site_target_check_job(spark, data_dir), data_dir, review.SITE_TARGET_CHECK_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_reconciliation_matches_the_tables_it_checks(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.stage, r.fund_class): r for r in review.publish_reconciliation_job(spark, data_dir).collect()}
    assert len(got) == 6
    spend, roster, responses = review._tables(spark, data_dir)
    dollars = services.service_dollars(spend).collect()
    placed = services.service_positions(roster).collect()
    listed = {r.service_id for r in measures.service_catalog(responses).collect()}
    held = roster.select("roster_row_id", "fy", "fund_name").distinct().collect()
    paid = {(r.service_id, r.fund_class) for r in dollars if r.service_id in listed}
    for (stage, cls), row in got.items():
        mine = [r for r in dollars if r.fund_class == cls]
        year = {"actual": 2022, "budget": 2023, "cls": 2024}[stage]
        assert row.dollars == sum(r[stage] for r in mine)
        assert row.dollars_published == sum(r[stage] for r in mine if r.service_id in listed)
        assert row.positions == sum(r.fy == year and (r.fund_name == "General") == (cls == "General Fund") for r in held)
        assert row.positions_published == sum(r[review.STAGE_POSITIONS[stage]] for r in placed
                                              if r.fund_class == cls and (r.service_id, cls) in paid)
        assert row.positions_left_out == row.positions - row.positions_published >= 0
