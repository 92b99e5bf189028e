"""Tables written one folder per batch, so replaying a batch replaces its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_batch(df: DataFrame, root: str, batch: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch`` of the table at ``root``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={int(batch)}")


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of the table at ``root`` (``batch`` is a column), empty if none yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)


def mark_done(spark: SparkSession, root: str, name: str) -> None:
    """Record that a unit of work committed (an empty marker file)."""
    fs, jpath = _fs(spark, f"{root}/_done/{name}")
    fs.create(jpath, True).close()


def is_done(spark: SparkSession, root: str, name: str) -> bool:
    return exists(spark, f"{root}/_done/{name}")
