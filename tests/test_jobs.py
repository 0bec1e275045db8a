"""Jobs write their table, and a rerun replaces rather than appends."""

import os
import tempfile

import pytest

from larder.jobs import JOBS, run
from tests.conftest import data_root


def test_rerun_replaces(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="jobs-")
    for _ in range(2):
        path = run(spark, "ingest_website_activity", base, out)
    written = spark.read.parquet(path)
    from larder.plans.clickstream import ingest_website_activity
    want = ingest_website_activity(spark, base)
    assert written.count() == want.count()
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
    assert "event_day" in written.columns


@pytest.mark.parametrize("name", ["supplier_coverage_gaps", "recipe_similar_recipes"])
def test_report_rerun_replaces(spark, name):
    base = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="jobs-")
    for _ in range(2):
        path = run(spark, name, base, out)
    assert spark.read.parquet(path).count() == JOBS[name].build(spark, base).count() > 0
