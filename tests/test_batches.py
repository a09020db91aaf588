"""Micro-batch outputs are written once and only committed attempts are read."""

from urbanflow.streaming import batches


def test_write_once_and_read_committed(spark, tmp_path):
    root = str(tmp_path / "out")
    schema = "k int"
    first = spark.createDataFrame([(1,), (2,)], schema)
    assert batches.write_batch(first, root, 0)
    # A replay of batch 0 with other rows adds nothing.
    assert not batches.write_batch(spark.createDataFrame([(9,)], schema), root, 0)
    assert batches.write_batch(spark.createDataFrame([(3,)], schema), root, 1)
    # An attempt cut short before its marker: written, never committed.
    spark.createDataFrame([(99,)], schema).write.parquet(f"{root}/batch_id=2/attempt=cut")
    rows = sorted(r.k for r in batches.read_batches(spark, root, first.schema).collect())
    assert rows == [1, 2, 3]
    assert sorted(r.k for r in batches.read_batches(spark, root, first.schema, before=1)
                  .collect()) == [1, 2]
    assert [r.k for r in batches.latest(spark, root, first.schema).collect()] == [3]
    # The cut-short batch can still be written and committed later.
    assert batches.write_batch(spark.createDataFrame([(4,)], schema), root, 2)
    assert sorted(r.k for r in batches.read_batches(spark, root, first.schema).collect()) == [
        1, 2, 3, 4]
