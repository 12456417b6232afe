import pytest
from pyspark.sql import Row

from cellforge.operators import grades as G
from cellforge.plans import grades as P
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (P.grade_distribution, P.GRADE_DISTRIBUTION_SQL),
    (P.grade_sums_by_course, P.GRADE_SUMS_BY_COURSE_SQL),
    (P.all_grade_distributions, P.ALL_GRADE_DISTRIBUTIONS_SQL),
    (P.grade_shares, P.GRADE_SHARES_SQL),
    (P.grade_value_histogram, P.GRADE_VALUE_HISTOGRAM_SQL),
    (P.filter_grade_lines, P.FILTER_GRADE_LINES_SQL),
    (P.grade_dashboard_options, P.GRADE_DASHBOARD_OPTIONS_SQL),
    (P.ingest_grade_records, P.INGEST_GRADE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    table_dir = request.getfixturevalue(where)
    assert_same_rows(job(spark, table_dir), duck_for(table_dir), sql)


def _line(line_no, subject="S", instr="I", title="T", **counts):
    row = dict(line_no=line_no, year=2020, term="Fall", year_term="2020-fa", subject=subject,
               number=1, course_title=title)
    for g in ["a_plus", "a", "a_minus", "b_plus", "b", "b_minus", "c_plus", "c", "c_minus",
              "d_plus", "d", "d_minus", "f", "w"]:
        row[g] = counts.get(g, 0)
    row["primary_instructor"] = instr
    return Row(**row)


def test_edge_cases(spark):
    from cellforge.sources.tables import SCHEMAS
    rows = [
        _line(1, title="T1", a=3, b=1),
        _line(2, title="T1", a=3, b=1),                    # repeated line counts twice
        _line(3, title="T2"),                               # zero students
        _line(4, title="T3", d_minus=5),                    # only d_minus: zero totals
        _line(5, title=None, a=9),                          # incomplete: dropped
        _line(6, instr="I ", title="T1", a=7),              # trailing space: other instructor
    ]
    df = spark.createDataFrame(rows, SCHEMAS["grade_records"])
    dist = {(r.course_title, r.grade): (r["count"], r.grade_total)
            for r in G.grade_distribution(df, "S", "I").collect()}
    assert dist[("T1", "a")] == (6, 6)
    assert dist[("T2", "a")] == (0, 6)
    assert len(dist) == 3 * 13
    shares = {(r.course_title, r.grade): r.share for r in G.grade_shares(df, "S", "I").collect()}
    assert shares[("T1", "a")] == pytest.approx(0.75)
    assert shares[("T2", "a")] is None and shares[("T3", "a")] is None
    t1 = sum(v for (c, _), v in shares.items() if c == "T1")
    assert t1 == pytest.approx(1.0)
    hist = G.grade_value_histogram(df, "S", "I").collect()
    per_course = {}
    for r in hist:
        per_course[r.course_title] = per_course.get(r.course_title, 0) + r["values"]
    assert set(per_course.values()) == {13}
    assert G.grade_distribution(df, "S", "nobody").count() == 0
    opts = {(r.subject, r.primary_instructor): (r.subject_order, r.instructor_order)
            for r in G.dashboard_options(df).collect()}
    assert opts == {("S", "I"): (0, 0), ("S", "I "): (0, 1)}
    reasons = {r.line_no: r.reason for r in G.validate_grade_lines(df).collect()}
    assert reasons[5] == "null:course_title" and reasons[1] is None


@pytest.mark.parametrize("table", ["grade_records", "relation_candidates"])
def test_csv_scan_round_trips_parquet(spark, odd, tmp_dir, table):
    import duckdb

    from cellforge.sources.tables import read_csv_table, read_table

    con = duckdb.connect()
    con.execute(f"COPY (SELECT * FROM '{odd}/{table}.parquet') TO '{tmp_dir}/{table}.csv' "
                "(FORMAT csv, HEADER true, QUOTE '\"', ESCAPE '\"')")
    got = read_csv_table(spark, f"{tmp_dir}/{table}.csv", table)
    want = read_table(spark, odd, table)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
