"""Jobs that run again on the same tables, and input at the edge of what they accept."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cellforge.functions.text import cover, word_tokens
from cellforge.operators import cluster
from cellforge.plans import cells, grades
from cellforge.sources import cell_store
from cellforge.sources.tables import SCHEMAS, read_table
from tests.conftest import duck_for

NOW = dt.datetime(2025, 5, 1)


def test_second_snapshot_replaces_the_first(spark, tmp_dir):
    def one_cell(value):
        return spark.createDataFrame([("r", "p", "message", NOW, 1, value)], cell_store.CELL_SCHEMA)

    for value in ("old", "new"):
        assert cells.write_cell_snapshot(one_cell(value), f"{tmp_dir}/table").first()["value"] == value


def test_long_runs_of_apostrophes(spark):
    text = "a'" * 15_000
    row = spark.createDataFrame([(text,)], "text string").select(word_tokens(F.col("text")).alias("words"), cover(F.col("text")).alias("cover")).first()
    assert row["words"] == [text[:-1]] and row["cover"] == [text[:-1], "'"]


GOOD = {"row": "r", "columnFamily": "data", "qualifier": "message", "timestamp": "1735712029300", "value": 'it\'s "é" \\ \n'}


def test_subject_alone_brings_its_own_instructor(spark, sf01):
    table = read_table(spark, sf01, "grade_records")
    subjects = [row["subject"] for row in table.dropna().groupBy("subject").count().orderBy("count").limit(3).collect()]
    assert all(grades.grade_distribution(spark, sf01, subject=subject).count() == 13 * grades.grade_distribution(spark, sf01, subject=subject).select("course_title").distinct().count() > 0
               for subject in subjects)


def test_equal_vectors_still_make_two_clusters(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0])], "row_key string, vector array<double>")
    centres = cluster.centres_of(cluster.fit_kmeans(vectors))
    assert centres == [[1.0, 2.0]] * 2 and {row["cluster"] for row in cluster.assign(vectors, centres).collect()} == {0}
    assert cluster.assign(vectors, []).count() == 0


def test_csv_fields_come_back_unchanged(spark, tmp_dir):
    header = [f.name for f in SCHEMAS["grade_records"].fields]
    odd = ' a "quoted", \\ back\\slash\r\nline é '
    lines = [[k, 2025, "fa", "2025-fa", "CS", 1, title, *[0] * 14, "Doe, J"] for k, title in enumerate([odd, "NA", "", "na", "n/a"])]
    with open(f"{tmp_dir}/part.csv", "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n").writerows([header, *lines])
    found = grades.load_grade_csv(spark, tmp_dir).orderBy("line_no").collect()
    assert [(row["line_no"], row["course_title"]) for row in found] == [(0, odd), (3, "na")]


def plain(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [(cells.write_forum_tables, cells.WRITE_FORUM_TABLES_SQL), (cells.annotation_review_queue, cells.ANNOTATION_REVIEW_QUEUE_SQL), (grades.compare_course_instructors, grades.COMPARE_COURSE_INSTRUCTORS_SQL)])
def test_reports_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    found = duck_for(tables).execute(sql)
    names = [column[0] for column in found.description]
    assert plain(job(spark, tables).select(*names).collect()) == plain(found.fetchall())
