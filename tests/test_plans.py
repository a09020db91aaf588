"""Physical plans keep the properties large inputs need."""

import os
import re

import pytest

from support import data_root

from urbanflow.plans import dashboard, incidents, ticks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_planning(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))


def test_scans_read_only_used_columns(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(ticks.tick_join(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("brand" not in s and "snapshot" not in s and "description" not in s
                           for s in schemas)
    count_plan = _plan(dashboard.vehicle_count(spark, root))
    assert re.search(r"ReadSchema: struct<>", count_plan)
