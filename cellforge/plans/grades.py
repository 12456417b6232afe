"""Grade-distribution report jobs.

Jobs that report on one subject and instructor take them as parameters; left
out, they use the dashboard's default choice, the pair of the first complete
line, or of the first one that fits the parameter given alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import grades as G
from cellforge.session import scratch_path
from cellforge.sources.tables import read_csv_table, read_table


def _grades(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "grade_records")


def _pair(grades: DataFrame, subject: str | None, instructor: str | None) -> tuple[str, str]:
    if subject is not None and instructor is not None:
        return subject, instructor
    if subject is not None:
        grades = grades.where(F.col("subject") == subject)
    elif instructor is not None:
        grades = grades.where(F.col("primary_instructor") == instructor)
    return G.default_choice(grades) or (subject or "", instructor or "")


_COMPLETE = "SELECT * FROM grade_records WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in [
        "line_no", "year", "term", "year_term", "subject", "number", "course_title",
        "a_plus", "a", "a_minus", "b_plus", "b", "b_minus", "c_plus", "c", "c_minus",
        "d_plus", "d", "d_minus", "f", "w", "primary_instructor"])
_DEFAULT_PAIR = (f"(SELECT subject, primary_instructor FROM ({_COMPLETE}) "
                 "ORDER BY line_no LIMIT 1)")
_SUMS = ", ".join(f"sum({g})::BIGINT AS {g}" for g in G.SUMMED_GRADES)
_PAIR_SUMS = (f"SELECT course_title, {_SUMS} FROM ({_COMPLETE}) "
              f"WHERE (subject, primary_instructor) IN {_DEFAULT_PAIR} GROUP BY course_title")
_GRADE_LIST = ", ".join(G.SUMMED_GRADES)


def grade_distribution(spark: SparkSession, table_dir: str, subject: str | None = None,
                       instructor: str | None = None) -> DataFrame:
    """Counts per course and grade for one subject and instructor, with bar totals."""
    grades = _grades(spark, table_dir)
    return G.grade_distribution(grades, *_pair(grades, subject, instructor))


GRADE_DISTRIBUTION_SQL = f"""
WITH long AS (UNPIVOT ({_PAIR_SUMS}) ON {_GRADE_LIST} INTO NAME grade VALUE count)
SELECT course_title, grade, count::BIGINT AS count,
       (sum(count) OVER (PARTITION BY grade))::BIGINT AS grade_total FROM long
"""


def grade_sums_by_course(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dashboard's precomputed table: thirteen sums per subject, instructor and course."""
    return G.grade_sums_by_course(_grades(spark, table_dir))


GRADE_SUMS_BY_COURSE_SQL = (f"SELECT subject, primary_instructor, course_title, {_SUMS} "
                            f"FROM ({_COMPLETE}) GROUP BY ALL")


def all_grade_distributions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The chart table for every subject and instructor at once."""
    return G.all_grade_distributions(_grades(spark, table_dir))


ALL_GRADE_DISTRIBUTIONS_SQL = f"""
WITH long AS (UNPIVOT ({GRADE_SUMS_BY_COURSE_SQL}) ON {_GRADE_LIST} INTO NAME grade VALUE count)
SELECT subject, primary_instructor, course_title, grade, count::BIGINT AS count,
       (sum(count) OVER (PARTITION BY subject, primary_instructor, grade))::BIGINT AS grade_total
FROM long
"""


def grade_shares(spark: SparkSession, table_dir: str, subject: str | None = None,
                 instructor: str | None = None) -> DataFrame:
    """Share of each summed grade in its course total for one subject and instructor."""
    grades = _grades(spark, table_dir)
    return G.grade_shares(grades, *_pair(grades, subject, instructor))


GRADE_SHARES_SQL = f"""
WITH long AS (UNPIVOT ({_PAIR_SUMS}) ON {_GRADE_LIST} INTO NAME grade VALUE count)
SELECT course_title, grade,
       count / nullif(sum(count) OVER (PARTITION BY course_title), 0) AS share FROM long
"""


def grade_value_histogram(spark: SparkSession, table_dir: str, subject: str | None = None,
                          instructor: str | None = None, width: int = 10) -> DataFrame:
    """Binned counts of each course's thirteen grade sums for one subject and instructor."""
    grades = _grades(spark, table_dir)
    return G.grade_value_histogram(grades, *_pair(grades, subject, instructor), width)


GRADE_VALUE_HISTOGRAM_SQL = f"""
WITH long AS (UNPIVOT ({_PAIR_SUMS}) ON {_GRADE_LIST} INTO NAME grade VALUE count)
SELECT course_title, (floor(count / 10) * 10)::BIGINT AS bin_start, count(*)::BIGINT AS "values"
FROM long GROUP BY ALL
"""


def filter_grade_lines(spark: SparkSession, table_dir: str, subject: str | None = None,
                       instructor: str | None = None) -> DataFrame:
    """Complete lines of one subject and instructor, unchanged."""
    grades = _grades(spark, table_dir)
    return G.filter_grade_lines(grades, *_pair(grades, subject, instructor))


FILTER_GRADE_LINES_SQL = (f"SELECT * FROM ({_COMPLETE}) "
                          f"WHERE (subject, primary_instructor) IN {_DEFAULT_PAIR}")


def grade_dashboard_options(spark: SparkSession, table_dir: str) -> DataFrame:
    """Subjects and instructors in order of first appearance, with the default choices."""
    return G.dashboard_options(_grades(spark, table_dir))


GRADE_DASHBOARD_OPTIONS_SQL = f"""
WITH pairs AS (SELECT subject, primary_instructor, min(line_no) AS first_line
               FROM ({_COMPLETE}) GROUP BY ALL),
     subj AS (SELECT subject, min(first_line) AS sf FROM pairs GROUP BY subject)
SELECT p.subject, p.primary_instructor,
       ((SELECT count(*) FROM subj s2 WHERE s2.sf < s.sf))::INTEGER AS subject_order,
       (row_number() OVER (PARTITION BY p.subject ORDER BY p.first_line) - 1)::INTEGER
           AS instructor_order
FROM pairs p JOIN subj s USING (subject)
"""


def ingest_grade_records(spark: SparkSession, table_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Validate grade lines, writing clean lines and quarantined lines with a reason.

    Reads with the declared schema, writes ``clean/`` and ``quarantine/`` below
    ``output_path`` and returns ``(line_no, valid, reason)`` for every line. The
    counts of valid and invalid lines are reported by ``ingest_counts``.
    """
    checked = G.validate_grade_lines(_grades(spark, table_dir))
    out = output_path or scratch_path(spark, "ingest_grade_records")
    checked.where("valid").drop("valid", "reason").write.mode("errorifexists").parquet(f"{out}/clean")
    (checked.where(~F.col("valid")).drop("valid")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/clean").select(
        "line_no", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    ).unionByName(spark.read.parquet(f"{out}/quarantine").select(
        "line_no", F.lit(False).alias("valid"), "reason"))


def ingest_counts(result: DataFrame) -> dict[str, int]:
    """Valid and invalid line counts of an ingest result."""
    row = result.agg(F.sum(F.col("valid").cast("long")).alias("valid"),
                     F.sum((~F.col("valid")).cast("long")).alias("invalid")).collect()[0]
    return {"valid": row["valid"] or 0, "invalid": row["invalid"] or 0}


INGEST_GRADE_RECORDS_SQL = "SELECT line_no, reason IS NULL AS valid, reason FROM (SELECT line_no, " + (
    "CASE " + " ".join(f"WHEN {c} IS NULL THEN 'null:{c}'" for c in [
        "line_no", "year", "term", "year_term", "subject", "number", "course_title",
        "a_plus", "a", "a_minus", "b_plus", "b", "b_minus", "c_plus", "c", "c_minus",
        "d_plus", "d", "d_minus", "f", "w", "primary_instructor"]) + " END AS reason"
) + " FROM grade_records)"


def compare_course_instructors(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each course taught by several instructors, each one's grade shares beside those of all others.

    Spelling variants of an instructor (case, outer white space) are one person. Counts are summed per course and
    instructor first, so what is compared is small however many lines a course has.
    """
    course = ["subject", "course_title"]
    instructor = F.lower(F.regexp_replace("primary_instructor", r"^\s+|\s+$", ""))
    sums = (G.complete_lines(_grades(spark, table_dir)).groupBy(*course, instructor.alias("instructor"))
            .agg(*[F.sum(grade).alias(grade) for grade in G.SUMMED_GRADES]))
    long = (sums.withColumn("total", sum(F.col(grade) for grade in G.SUMMED_GRADES))
            .unpivot([*course, "instructor", "total"], G.SUMMED_GRADES, "grade", "count"))
    everyone = long.groupBy(*course, "grade").agg(F.sum("count").alias("all"), F.sum("total").alias("all_totals"), F.count("*").alias("instructors"))

    def share(part, whole):
        return F.when(whole != 0, part / whole)

    return (long.join(everyone.where("instructors > 1"), [*course, "grade"])
            .select(*course, "instructor", "grade", "count", share(F.col("count"), F.col("total")).alias("share"),
                    share(F.col("all") - F.col("count"), F.col("all_totals") - F.col("total")).alias("others_share")))


_INSTRUCTOR_SUMS = (f"SELECT subject, course_title, lower(trim(primary_instructor)) AS instructor, {_SUMS} "
                    f"FROM ({_COMPLETE}) GROUP BY ALL")
COMPARE_COURSE_INSTRUCTORS_SQL = f"""
WITH long AS (UNPIVOT ({_INSTRUCTOR_SUMS}) ON {_GRADE_LIST} INTO NAME grade VALUE count),
t AS (SELECT *, sum(count) OVER (PARTITION BY subject, course_title, instructor) AS total FROM long),
e AS (SELECT *, sum(count) OVER c AS every, sum(total) OVER c AS totals, count(*) OVER c AS n
      FROM t WINDOW c AS (PARTITION BY subject, course_title, grade))
SELECT subject, course_title, instructor, grade, count::BIGINT AS count,
       count / nullif(total, 0) AS share, (every - count) / nullif(totals - total, 0) AS others_share
FROM e WHERE n > 1
"""


def load_grade_csv(spark: SparkSession, path: str) -> DataFrame:
    """Complete grade lines of the CSV files at ``path``, as the dashboard loads them."""
    return G.complete_lines(read_csv_table(spark, path, "grade_records"))
