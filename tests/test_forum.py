import datetime as dt
import json
import math

import pytest

from cellforge.operators import cluster as K
from cellforge.sources.tables import SCHEMAS


T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _line(row, qualifier, value, family="data", ts="1735712029299"):
    return json.dumps({"qualifier": qualifier, "timestamp": ts, "columnFamily": family,
                       "row": row, "type": "Put", "value": value})


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["forum_rows"])


def test_cluster_cost_fixed_centre(spark):
    pts = spark.createDataFrame([("p", [0.0, 0.0]), ("q", [6.0, 8.0])], "row_key string, vector array<double>")
    row = K.cost(K.assign(pts, [[3.0, 4.0], [100.0, 100.0]])).first()
    assert (row.points, row.sum_distance, row.sum_squared_distance) == (2, 10.0, 50.0)
    ties = {r.row_key: r.cluster for r in K.assign(pts, [[3.0, 4.0], [3.0, 4.0]]).collect()}
    assert ties == {"p": 0, "q": 0}


def test_kmeans_recovers_blobs(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"a{i}", [rnd.gauss(0, 0.1), rnd.gauss(0, 0.1)]) for i in range(30)]
    rows += [(f"b{i}", [rnd.gauss(5, 0.1), rnd.gauss(5, 0.1)]) for i in range(30)]
    pts = spark.createDataFrame(rows, "row_key string, vector array<double>")
    model = K.fit_kmeans(pts, seed=7)
    labels = {r.row_key: r.cluster for r in K.assign(pts, K.centres_of(model)).collect()}
    assert len({labels[f"a{i}"] for i in range(30)}) == 1
    assert len({labels[f"b{i}"] for i in range(30)}) == 1
    assert labels["a0"] != labels["b0"]
