"""Annotation works within each post: it neither sorts nor shuffles single tokens, and leaves no tables behind."""

import contextlib
import io
import os

import pytest
from cellforge.streaming import cells as stream_cells


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as shown:
        df.explain()
    return shown.getvalue()


def checkpoints(spark) -> int:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(len(files) for path, _, files in os.walk(folder) if "/rdd-" in path)


@pytest.mark.parametrize("job", [
    stream_cells.stream_annotate_new_posts,
])
def test_no_window_over_tokens(spark, sf001, job):
    before = checkpoints(spark)
    plan = plan_of(job(spark, sf001))
    assert "Window" not in plan and "posexplode" not in plan
    assert checkpoints(spark) == before
