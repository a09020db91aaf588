"""Clean tables, arrival estimates and published journeys."""

import os

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck_frame

from urbanflow.feeds import FEEDS
from urbanflow.functions.payload import parse_payload
from urbanflow.plans import cleaning, journeys
from urbanflow.session import local_path, shared_dir
from urbanflow.sources.tables import read_feed, table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_sql_and_cleaning_again_changes_nothing(spark, folder, tmp_path):
    root, out = os.path.join(data_root(), folder), str(tmp_path / "clean")
    assert_same_rows(cleaning.clean_feeds(spark, root, out), duck_frame(root, cleaning.CLEAN_FEEDS_SQL))
    assert cleaning.clean_feeds(spark, out, str(tmp_path / "again")).count() == 0
    for name in FEEDS:
        assert read_feed(spark, out, name).count() == read_feed(spark, root, name).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_estimates_match_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(journeys.journey_eta(spark, root), duck_frame(root, journeys.JOURNEY_ETA_SQL))


def test_published_journeys_come_back_from_their_topics(spark):
    root = os.path.join(data_root(), "odd")
    before = set(os.listdir(f"{local_path(shared_dir(spark))}/urbanflow"))
    messages = journeys.publish_journeys(spark, root).cache()
    (out,) = [n for n in set(os.listdir(f"{local_path(shared_dir(spark))}/urbanflow")) - before
              if n.startswith("published")]
    kept = journeys.until_arrival(spark, root)
    steps = messages.groupBy("journey_id", "seq").agg(F.countDistinct("topic").alias("n"))
    assert steps.where("n = 5").count() == kept.count() and messages.count() == 5 * kept.count()
    ids = messages.select("id").unionByName(messages.where("incident_id IS NOT NULL").select(
        F.col("incident_id").alias("id")))
    assert ids.distinct().count() == 6 * kept.count()
    assert ids.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-"
                                        "[0-9a-f]{12}$")).count() == 0
    for name, spec in FEEDS.items():
        fields = [c for c in ("id", "device_id", "incident_id", "timestamp", "location")
                  if c in spec.field_names]
        sent = parse_payload(spark.read.parquet(f"{shared_dir(spark)}/urbanflow/{out}/{name}"), spec)
        own = messages.where(F.col("topic") == name).select(*fields)
        assert sent.where("malformed").count() == 0
        assert own.exceptAll(sent.select(*fields)).count() == 0 and sent.count() == own.count()
    assert os.path.exists(local_path(table_path(root, "journeys")))
