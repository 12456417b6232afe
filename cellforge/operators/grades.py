"""Grade-distribution reports over course grade records.

Every report starts from complete lines: a line with a null in any column is
dropped before anything is projected, so a null in a column the report never
uses still removes the line. The thirteen summed grades leave out ``d_minus``.
Strings compare exactly: instructors spelled with a trailing space or in upper
case are different instructors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The thirteen grade columns a course total sums, in chart order (d_minus is left out).
SUMMED_GRADES = ["a_plus", "a", "a_minus", "b_plus", "b", "b_minus", "c_plus", "c",
                 "c_minus", "d_plus", "d", "f", "w"]

KEYS = ["subject", "primary_instructor", "course_title"]


def complete_lines(grades: DataFrame) -> DataFrame:
    """Lines with no null in any column."""
    return grades.dropna(how="any")


def for_pair(grades: DataFrame, subject: str, instructor: str) -> DataFrame:
    """Complete lines of one subject and instructor (exact comparison)."""
    return complete_lines(grades).where(
        (F.col("subject") == subject) & (F.col("primary_instructor") == instructor))


def grade_sums_by_course(grades: DataFrame) -> DataFrame:
    """The thirteen grade sums per subject, instructor and course over complete lines."""
    return (complete_lines(grades).groupBy(*KEYS)
            .agg(*[F.sum(g).alias(g) for g in SUMMED_GRADES]))


def _unpivot(sums: DataFrame, ids: list[str]) -> DataFrame:
    return sums.unpivot(ids, SUMMED_GRADES, "grade", "count")


def grade_distribution(grades: DataFrame, subject: str, instructor: str) -> DataFrame:
    """Counts per course and grade for one subject and instructor, with each grade's bar total."""
    sums = (for_pair(grades, subject, instructor).groupBy("course_title")
            .agg(*[F.sum(g).alias(g) for g in SUMMED_GRADES]))
    long = _unpivot(sums, ["course_title"])
    return long.withColumn("grade_total", F.sum("count").over(Window.partitionBy("grade")))


def all_grade_distributions(grades: DataFrame) -> DataFrame:
    """The chart table of every subject and instructor at once.

    The bar total is a window over (subject, instructor, grade); the rows are
    already hash-partitioned by subject and instructor after the sums, so the
    window adds a sort but no shuffle of its own beyond that key.
    """
    long = _unpivot(grade_sums_by_course(grades), KEYS)
    bar = Window.partitionBy("subject", "primary_instructor", "grade")
    return long.withColumn("grade_total", F.sum("count").over(bar))


def grade_shares(grades: DataFrame, subject: str, instructor: str) -> DataFrame:
    """Share of each summed grade in its course's total (null when the total is 0)."""
    sums = (for_pair(grades, subject, instructor).groupBy("course_title")
            .agg(*[F.sum(g).alias(g) for g in SUMMED_GRADES]))
    total = sum((F.col(g) for g in SUMMED_GRADES[1:]), F.col(SUMMED_GRADES[0]))
    shares = sums.select("course_title", *[
        F.try_divide(F.col(g).cast("double"), F.nullif(total, F.lit(0)).cast("double")).alias(g)
        for g in SUMMED_GRADES])
    return shares.unpivot(["course_title"], SUMMED_GRADES, "grade", "share")


def grade_value_histogram(grades: DataFrame, subject: str, instructor: str,
                          width: int = 10) -> DataFrame:
    """How many of each course's thirteen grade sums fall in each bin of ``width``."""
    sums = (for_pair(grades, subject, instructor).groupBy("course_title")
            .agg(*[F.sum(g).alias(g) for g in SUMMED_GRADES]))
    long = _unpivot(sums, ["course_title"])
    bin_start = (F.floor(F.col("count") / F.lit(width)) * F.lit(width)).cast("long")
    return (long.groupBy("course_title", bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("values")))


def filter_grade_lines(grades: DataFrame, subject: str, instructor: str) -> DataFrame:
    """Complete lines of one subject and instructor, unchanged, repeats kept."""
    return for_pair(grades, subject, instructor)


def dashboard_options(grades: DataFrame) -> DataFrame:
    """Subjects and their instructors in order of first appearance (by ``line_no``).

    ``subject_order`` 0 is the default subject and ``instructor_order`` 0 each
    subject's default instructor. Ranks are taken over the distinct pairs and
    subjects only, so the windows see one row per pair, never a raw line.
    """
    pairs = (complete_lines(grades).groupBy("subject", "primary_instructor")
             .agg(F.min("line_no").alias("first_line")))
    subject_first = F.min("first_line").over(Window.partitionBy("subject"))
    pairs = pairs.withColumn("subject_first", subject_first)
    subjects = (pairs.select("subject", "subject_first").distinct()
                .withColumn("subject_order",
                            F.row_number().over(Window.orderBy("subject_first")) - 1))
    ranked = pairs.withColumn(
        "instructor_order",
        F.row_number().over(Window.partitionBy("subject").orderBy("first_line")) - 1)
    return (ranked.join(subjects.select("subject", "subject_order"), "subject")
            .select("subject", "primary_instructor",
                    F.col("subject_order").cast("int"), F.col("instructor_order").cast("int")))


def default_choice(grades: DataFrame) -> tuple[str, str] | None:
    """The dashboard's default subject and instructor: the pair of the first complete line."""
    row = (complete_lines(grades).select("line_no", "subject", "primary_instructor")
           .orderBy("line_no").limit(1).collect())
    return (row[0]["subject"], row[0]["primary_instructor"]) if row else None


def validate_grade_lines(grades: DataFrame) -> DataFrame:
    """Each line with ``valid`` and ``reason`` = ``'null:'`` + its first null column in table order."""
    reason = F.lit(None).cast("string")
    for c in reversed(grades.columns):
        reason = F.when(F.col(c).isNull(), F.lit(f"null:{c}")).otherwise(reason)
    return grades.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
