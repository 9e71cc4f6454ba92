"""Reading and writing tables in a JDBC database.

Reads are split into ``num_partitions`` range queries on a numeric column, so a large
table is fetched by many tasks at once; zone-less timestamps stay zone-less.  The JDBC
driver for the database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if column is not None:
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the database table's schema and rows with ``df``."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
