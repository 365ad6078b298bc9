"""Stored tables, and intermediate ones in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.slices import new_scratch_path
from spendlens.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def in_small_batches(docs: DataFrame, rows: int = 1_000) -> DataFrame:
    """``docs``, whose session hands texts to Python ``rows`` at a time from now on.

    The JVM and the Python worker each hold a whole batch, so long texts in batches
    of Spark's usual 10,000 rows take much memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return docs


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and continue from the written rows.

    Later steps then neither repeat the work nor depend on an executor that may
    be lost.  The folder is deleted when the session's JVM exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    df.write.option("compression", "zstd").parquet(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def small(table: DataFrame, max_bytes: int = 16_000_000) -> DataFrame:
    """A stored table, marked for broadcast if its files are small; else Spark shuffles both sides of a join."""
    spark = table.sparkSession
    files = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f) for f in table.inputFiles()]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    size = sum(f.getFileSystem(conf).getFileStatus(f).getLen() for f in files)
    return F.broadcast(table) if size <= max_bytes else table
