"""Exchange with an external relational database over JDBC.

`write_jdbc` bulk-appends a DataFrame in batches of `batch_size` rows per
insert round trip, from `partitions` parallel connections; each task commits
its own rows, so a failed task leaves rows that other tasks committed in place.
`read_jdbc` reads a query result split into `partitions` ranges of a numeric
column, one connection per range, so the read is parallel rather than a single
cursor on the Spark driver.

The JDBC driver jar of the target database must be on Spark's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append `df` to `table`, matching columns by name, `batch_size` rows per batch."""
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .options(**properties)
     .mode("append").save())


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str],
              split_column: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Read the result of `query`, split by `split_column` into `partitions` ranges."""
    return (spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", f"({query}) AS q")
            .option("partitionColumn", split_column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
            .options(**properties)
            .load())
