"""Relational store connector: parallel reads and replay-safe appends over JDBC.

Reads split a statement's result into ranges of a numeric or time column, one
range per task, so a large table is read by many tasks at once.  Appends from
a stream go through a per-batch staging table and one ``INSERT ... SELECT``
that skips keys already present, so a replayed micro-batch adds nothing and
the table's primary key is never violated.

Needs the database's JDBC driver on the classpath; credentials come from the
caller's ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(spark: SparkSession, url: str, statement: str, properties: dict,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read the result of ``statement``, in ``num_partitions`` ranges when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({statement}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", statement)
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a table (plain append; see ``jdbc_append_batch`` for streams)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table)
    w = w.option("batchsize", batch_size)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    for k, v in properties.items():
        w = w.option(k, v)
    w.mode("append").save()


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements on one driver-side JDBC connection, in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        conn.commit()
    finally:
        conn.close()


def jdbc_append_batch(df: DataFrame, batch_id: int, url: str, table: str, key: str,
                      columns: list[str], properties: dict, batch_size: int = 10_000) -> None:
    """Replay-safe append of one micro-batch: stage it, then insert only new keys."""
    staging = f"{table}_stage_{batch_id}"
    w = (df.select(*columns).write.format("jdbc").option("url", url).option("dbtable", staging)
         .option("batchsize", batch_size))
    for k, v in properties.items():
        w = w.option(k, v)
    w.mode("overwrite").save()
    cols = ", ".join(columns)
    _execute(df.sparkSession, url, properties, [
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})",
        f"DROP TABLE {staging}",
    ])
