import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from support import data_root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="urbanflow-tests-")
    s = (SparkSession.builder.master("local[4]")
         .appName("urbanflow-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a local folder stands in for the shared one.
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(data_root(), "sf0.01")
