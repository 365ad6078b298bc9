"""Loading delivered daily card-fact files into the day-partitioned fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.periods import days_between_keys
from spendlens.operators.slices import blank_partitions, path_exists, read_table
from spendlens.sources.schemas import CARD_TXNS_SCHEMA

DAY_FOLDER = "day"


def delivery_folder(landing: str, day: int) -> str:
    """Folder that holds the files delivered for one day: ``<landing>/day=<yyyyMMdd>``."""
    return f"{landing.rstrip('/')}/{DAY_FOLDER}={day}"


def read_delivery(spark: SparkSession, landing: str, days: list[int]) -> DataFrame:
    """Delivered rows of the given days, read with the declared schema (never inferred).

    ``delivery_day`` is the day named by the file's folder.
    """
    paths = [delivery_folder(landing, d) for d in days]
    df = (spark.read.schema(CARD_TXNS_SCHEMA).option("basePath", landing)
          .option("ignoreMissingFiles", "true").parquet(*paths))
    folder_day = F.regexp_extract(F.col("_metadata.file_path"), rf"/{DAY_FOLDER}=(\d{{8}})/", 1)
    return df.withColumn("delivery_day", folder_day.cast("int")).select(
        *[f.name for f in CARD_TXNS_SCHEMA.fields], "delivery_day")


def validate(rows: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, else why it is quarantined."""
    real_day = F.try_to_timestamp(F.col("par_dt").cast("string"), F.lit("yyyyMMdd"))
    is_real = real_day.isNotNull() & (F.date_format(real_day, "yyyyMMdd").cast("int") == F.col("par_dt"))
    reason = (F.when(F.col("merchant_id").isNull(), "merchant_id is null")
              .when(F.col("par_dt").isNull(), "par_dt is null")
              .when(~F.coalesce(is_real, F.lit(False)), "par_dt is not a calendar day")
              .when(F.col("par_dt") != F.col("delivery_day"), "par_dt differs from the delivery folder"))
    return rows.withColumn("reason", reason)


def load_days(spark: SparkSession, landing: str, table_path: str, quarantine_path: str,
              first_day: int, last_day: int) -> DataFrame:
    """Load the deliveries of ``first_day``..``last_day`` into the table at ``table_path``.

    Valid rows replace the delivered days' partitions (a day is replaced, never
    appended), so loading again or resuming after a stop gives the same
    table.  Days without a delivery folder, and days outside the load, keep
    what they have.  Invalid rows replace the delivered days' rows of the
    quarantine table, with their reason.  Returns the table's rows of
    ``first_day``..``last_day``.
    """
    days = days_between_keys(first_day, last_day)
    delivered = [d for d in days if path_exists(spark, delivery_folder(landing, d))]
    if delivered:
        checked = validate(read_delivery(spark, landing, delivered))
        valid = checked.where(F.col("reason").isNull()).select(*CARD_TXNS_SCHEMA.names)
        _replace_days(checked.where(F.col("reason").isNotNull()), quarantine_path, "delivery_day", delivered)
        _replace_days(valid, table_path, "par_dt", delivered)
    if read_table(spark, table_path) is None:
        return spark.createDataFrame([], CARD_TXNS_SCHEMA)
    return (spark.read.schema(CARD_TXNS_SCHEMA).parquet(table_path).where(F.col("par_dt").isin(*days))
            .select(*CARD_TXNS_SCHEMA.names))


def _replace_days(rows: DataFrame, path: str, day_col: str, days: list[int]) -> None:
    """Make ``rows`` all that the table at ``path`` holds for ``days``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))
    table = read_table(rows.sparkSession, path)
    if table is not None:
        filled = {r[0] for r in rows.select(day_col).distinct().collect()}
        blank_partitions(table, path, day_col, set(days) - filled)
