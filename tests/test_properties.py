"""Properties of the budget, target, recode and API jobs, on generated inputs checked by
brute force.

The generated ledgers, rosters and snapshots are made up for the tests. They include
the odd rows the real tables have: NULL keys and amounts, exported copies, negative
amounts, names differing only in case, and repeated measure keys.
"""

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicledger.config import FiscalCalendar
from civicledger.plans import budget, services, targets
from civicledger.sources.tables import schema_of

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
CAL = FiscalCalendar(2024)
STAGE = {("Actual", 2022): "actual", ("Adopted", 2023): "budget", ("CLS", 2024): "cls"}

amounts = st.one_of(st.none(), st.decimals(min_value=-5000, max_value=5000, places=2,
                                           allow_nan=False, allow_infinity=False))
spend_line = st.tuples(
    st.integers(2021, 2025), st.sampled_from(["Actual", "Adopted", "CLS"]),
    st.sampled_from([1, 2, None]), st.sampled_from(["Parks", "PARKS", "Parks "]),
    st.sampled_from([385, 493, 625]),
    st.sampled_from(["Parks Ops", "Parks Ops (Renamed)"]),
    st.sampled_from(["Legal Aid", "legal aid", "Pre and Postnatal Care", "Maryland Zoo", None]),
    st.sampled_from([1001, 2002, None]), amounts)


def _ledger(spark, lines, copies):
    """Ledger rows with line IDs 0..n-1; the lines listed in ``copies`` are exported twice."""
    rows = []
    for i, (fy, ledger, agency, aname, program, pname, activity, fund, amount) in enumerate(lines):
        row = (i, fy, ledger, agency, aname, program, pname, i, activity, fund, None, "Salaries",
               "Regular", amount, None, None)
        rows.append(row)
        if i in copies:
            rows.append(row)
    return spark.createDataFrame(rows, schema_of("spend_lines"))


def _fund_class(fund):
    return "General Fund" if fund == 1001 else "Other Funds"


@given(lines=st.lists(spend_line, min_size=1, max_size=40), copies=st.sets(st.integers(0, 39)))
@SETTINGS
def test_expenditure_summary_matches_brute_force(spark, lines, copies):
    df = _ledger(spark, lines, copies)
    want = defaultdict(lambda: {"actual": Decimal(0), "budget": Decimal(0), "cls": Decimal(0)})
    for fy, ledger, agency, aname, program, pname, _, fund, amount in lines:
        stage = STAGE.get((ledger, fy))
        if stage is None:
            continue
        sums = want[(agency, aname, program, pname, _fund_class(fund))]
        sums[stage] += amount or 0
    got = {(r.agency_id, r.agency_name, r.program_id, r.program_name, r.fund_class):
           {"actual": r.actual, "budget": r.budget, "cls": r.cls}
           for r in budget.expenditure_summary(df, CAL).collect()}
    assert got == dict(want)


@given(lines=st.lists(spend_line, min_size=1, max_size=40), copies=st.sets(st.integers(0, 39)))
@SETTINGS
def test_matrix_and_recode_keep_sums(spark, lines, copies):
    df = _ledger(spark, lines, copies)
    summary = budget.expenditure_summary(df, CAL).filter(F.col("agency_id").isNotNull())
    matrix = budget.expenditure_matrix(df, CAL)
    for stage in ("actual", "budget", "cls"):
        total = summary.agg(F.sum(stage)).first()[0] or 0
        spread = matrix.agg(F.sum(F.col(f"{stage}_general_fund") + F.col(f"{stage}_other_funds"))).first()[0]
        assert (spread or 0) == total
        everything = budget.expenditure_summary(df, CAL).agg(F.sum(stage)).first()[0] or 0
        recoded = services.service_dollars(df, CAL).agg(F.sum(stage)).first()[0] or 0
        assert recoded == everything


roster_row = st.tuples(
    st.integers(2021, 2025), st.sampled_from(["00000001", "00000002", None]),
    st.sampled_from(["Funded", "funded", "Funded ", "Unfunded", None]),
    st.sampled_from(["Full Time", "PPT (Perm PT)", "Contractual", None]),
    st.sampled_from([1001, 3003, None]), st.sampled_from([1, None]),
    st.sampled_from(["Health", "HEALTH"]), st.sampled_from([101, 102]))


@given(rows=st.lists(roster_row, min_size=1, max_size=40), copies=st.sets(st.integers(0, 39)))
@SETTINGS
def test_position_counts_match_brute_force(spark, rows, copies):
    data = []
    for i, (fy, job, funding, status, fund, agency, aname, program) in enumerate(rows):
        row = (i, fy, job, funding, status, "Clerk", fund, None, agency, aname, program, "P", None,
               Decimal("50000.00"), None)
        data.append(row)
        if i in copies:
            data.append(row)
    df = spark.createDataFrame(data, schema_of("roster_positions"))
    want = Counter()
    for fy, job, funding, status, fund, agency, aname, program in rows:
        counted = (fy in CAL.years and job is not None and status is not None
                   and status != "PPT (Perm PT)" and (fy == 2024 or funding == "Funded"))
        if counted:
            want[(fy, agency, aname, program, "P", _fund_class(fund))] += 1
    got = {(r.fy, r.agency_id, r.agency_name, r.program_id, r.program_name, r.fund_class): r.positions
           for r in budget.position_counts(df, CAL).collect()}
    assert got == dict(want)


target_row = st.tuples(
    st.sampled_from(["Service 101: Parks", "Service 102: Roads", None]),
    st.sampled_from(["Outcome", "Output"]), st.sampled_from(["1", "2", "3"]),
    st.sampled_from(["1,200", "1200", "0", "", "95%", None, "3.5"]))


def _number(text):
    if text is None:
        return None
    t = text.replace(",", "")
    try:
        return float(t) if t and t.replace(".", "", 1).isdigit() else None
    except ValueError:
        return None


@given(old=st.lists(target_row, max_size=12), new=st.lists(target_row, max_size=12))
@SETTINGS
def test_target_diff_matches_brute_force(spark, old, new):
    rows = [(i, snap, None, None, name, typ, pmid, "Measure", "Yes", cy, None)
            for snap, side in (("old", old), ("new", new))
            for i, (name, typ, pmid, cy) in enumerate(side, start=0 if snap == "old" else 100)]
    df = spark.createDataFrame(rows, schema_of("target_snapshots"))

    def keyed(side):
        out = defaultdict(list)
        for name, typ, pmid, cy in side:
            sid = name[8:11] if name else None
            out[(sid, typ, pmid)].append(_number(cy) or 0.0)
        return out

    o, n = keyed(old), keyed(new)
    want = Counter()
    for key in set(o) | set(n):
        for a in o.get(key, [None]):
            for b in n.get(key, [None]):
                want[key + (a or 0.0, b or 0.0, (a or 0.0) != (b or 0.0))] += 1
    clean_old, clean_new = targets.clean_targets(df, "old"), targets.clean_targets(df, "new")
    got = Counter((r.service_id, r.type, r.pmid, r.target_cy_old, r.target_cy_new, r.diff)
                  for r in targets.compare_snapshots(clean_old, clean_new).collect())
    assert got == want


def test_snapshot_against_itself_has_no_changes(spark, sf_small):
    from civicledger.sources.tables import read_table
    snap = targets.clean_targets(read_table(spark, sf_small, "target_snapshots"), "2024-07") \
        .filter(F.col("service_id").isNotNull())
    counts = snap.groupBy(*targets.DIFF_KEYS).count()
    unique = snap.join(counts.filter("count = 1").drop("count"), targets.DIFF_KEYS, "left_semi")
    assert unique.count() > 0
    same = targets.compare_snapshots(unique, unique)
    assert same.count() == unique.count()
    assert same.filter(F.col("diff") | F.col("diff_fy")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from civicledger.sources.tables import read_table
    spend = read_table(spark, sf_small, "spend_lines")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts, shuffle in ((1, "3"), (7, "11")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            df = spend.repartition(parts)
            results.append((sorted(budget.expenditure_matrix(df, CAL).collect()),
                            sorted(services.service_dollars(df, CAL).collect(), key=repr)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _recode(program, activity):
    """The sub-service rules written out by hand: first match wins, case-sensitive."""
    if activity is not None:
        for rule_program, fragment, new_id in (
                (385, "Pre and Postnatal", "385a"), (385, "Legal Aid", "385b"),
                (493, "Baltimore Museum", "493a"), (493, "Walters Art", "493b"),
                (493, "Baltimore Symphony", "493c"), (493, "Maryland Zoo", "493d"),
                (590, "Baltimore Public Markets", "590a"), (590, "Lexington Market", "590b"),
                (590, "Baltimore Heritage Area", "590c")):
            if program == rule_program and fragment in activity:
                return new_id
    return str(program)


activity_pair = st.tuples(
    st.sampled_from([385, 493, 590, 625]),
    st.one_of(st.none(), st.sampled_from(
        ["Legal Aid", "legal aid", "Pre and Postnatal Legal Aid", "Maryland Zoo Walters Art",
         "Walters Art", "Lexington Market", "Baltimore Heritage Area tours", "Admin"])))


@given(pairs=st.lists(activity_pair, min_size=1, max_size=30))
@SETTINGS
def test_subservice_recode_matches_the_rules(spark, pairs):
    rows = [(i, 2022, "Actual", 1, "A", program, "P", i, activity, 1001, None, "o", "s", None, None, None)
            for i, (program, activity) in enumerate(pairs)]
    df = spark.createDataFrame(rows, schema_of("spend_lines"))
    got = {(r.program_id, r.activity_name): r.service_id for r in services.subservice_recode(df).collect()}
    assert got == {(p, a): _recode(p, a) for p, a in pairs}


# Made-up fetches of a few requests: equal fetch times, failed statuses, missing and
# truncated bodies, and a NULL parent ID.
fetch = st.tuples(
    st.sampled_from(["values", "measures"]), st.sampled_from(["m1", "m2", None]), st.integers(1, 2),
    st.integers(0, 3), st.sampled_from([200, 200, 503, 429]),
    st.sampled_from(['[{"a": 1}, {"a": 2}]', "[]", '[{"a": 1}', None, "<html>busy</html>"]))


@given(fetches=st.lists(fetch, min_size=1, max_size=25))
@SETTINGS
def test_latest_usable_fetch_matches_brute_force(spark, fetches):
    import datetime as dt
    from civicledger.plans import measures
    base = dt.datetime(2024, 1, 1)
    rows = [(i, endpoint, parent, page, base + dt.timedelta(days=day), status, body)
            for i, (endpoint, parent, page, day, status, body) in enumerate(fetches)]
    records = {'[{"a": 1}, {"a": 2}]': 2, "[]": 0}
    best = {}
    for rid, endpoint, parent, page, at, status, body in rows:
        if status != 200 or body not in records:
            continue
        key = (endpoint, parent, page)
        if key not in best or (at, rid) > (best[key][1], best[key][0]):
            best[key] = (rid, at, records[body])
    want = {k: (v[0], v[2]) for k, v in best.items()}
    df = spark.createDataFrame(rows, schema_of("api_responses"))
    got = {(r.endpoint, r.parent_id, r.page): (r.response_id, r.records)
           for r in measures.api_latest_responses(df).collect()}
    assert got == want


value_record = st.tuples(
    st.sampled_from(["FY 2021", "2021", "FY 2022", "2022", "Q3", None]),
    st.one_of(st.none(), st.just("absent"), st.integers(0, 100)),
    st.one_of(st.none(), st.just("absent"), st.integers(0, 100)))


@given(values=st.lists(value_record, min_size=1, max_size=10))
@SETTINGS
def test_measure_matrix_strict_means_match_brute_force(spark, values):
    import datetime as dt
    import json
    from civicledger.plans import measures

    def record(period, actual, target):
        r = {} if period is None else {"timePeriod": period}
        for name, v in (("actualValue", actual), ("targetValue", target)):
            if v != "absent":
                r[name] = v
        return r

    at = dt.datetime(2024, 1, 1)
    # Made-up responses: one service, one reportable measure, its generated value records.
    rows = [(1, "services", None, 1, at, 200, '[{"id": "s1", "serviceId": "101", "name": "Parks"}]'),
            (2, "measures", "s1", 1, at, 200,
             '[{"id": "m1", "serviceId": "s1", "type": "Output", "name": "Visits"}]'),
            (3, "values", "m1", 1, at, 200, json.dumps([record(*v) for v in values]))]
    (r,) = measures.measure_matrix(spark.createDataFrame(rows, schema_of("api_responses"))).collect()

    def strict_mean(year, field):
        picked = [v for p, *vals in values if p in (f"FY {year}", str(year))
                  for v in [vals[0] if field == "actual" else vals[1]]]
        if not picked or any(v is None or v == "absent" for v in picked):
            return None
        return sum(picked) / len(picked)

    for year in (2021, 2022, 2023):
        for field in ("actual", "target"):
            want, got = strict_mean(year, field), r[f"{field}_{year}"]
            assert (got is None and want is None) or abs(got - want) < 1e-9, (year, field, got, want)
