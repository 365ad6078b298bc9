"""Writing result slices into partitioned Parquet tables.

Output tables are folders of Parquet files partitioned by a period column
(``par_dt``, ``par_ym`` or ``year``).  A job run replaces the slice it
recomputed and keeps every other row:

* ``overwrite_table`` replaces a whole table;
* ``replace_slice`` replaces the rows of a scope (a partition range, and
  optionally one tenant) idempotently;
* ``compact_slice`` rewrites one partition into fewer files clustered on the
  table's keys.

Slices are staged in the session's shared scratch folder before the target is
overwritten, so a failure while computing leaves the old table in place.  The
final overwrite is per partition and not atomic across partitions, and there
must be a single writer per table.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def shared_scratch(spark: SparkSession) -> str:
    """Folder for intermediate files, shared by all executors.

    Uses the session's ``spark.checkpoint.dir`` (the cluster's shared folder).
    Only when the session names none, as in a local test run, a local folder
    is created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="spendlens-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{shared_scratch(spark)}/{label}-{uuid.uuid4().hex}"


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def interleaved_ranks(df: DataFrame, cols: list[str], bits: int = 6, sample_rows: int = 20_000, rows: int | None = None) -> Column:
    """A Z-order key: the bits of each column's range rank in turn, so that near keys are near in every column.

    A rank tells between which of ``2**bits - 1`` boundaries a value lies.  They split a sample
    of about ``sample_rows`` rows evenly; a value that fills several ranges takes the first.
    NULL has rank zero.  ``rows`` is the number of rows, counted here if not given.
    """
    share = min(1.0, sample_rows / max(df.count() if rows is None else rows, 1))
    sample = df.select(*cols).sample(share, seed=3).limit(2 * sample_rows).collect()
    key = F.lit(0).cast("long")
    for at, name in enumerate(cols):
        values = sorted(r[at] for r in sample if r[at] is not None)
        bounds = sorted({values[i * len(values) >> bits] for i in range(1, 1 << bits)}) if values else []
        if bounds:
            bounds = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{dict(df.dtypes)[name]}>")
            value = F.col(name)
            rank = F.when(value.isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b < value))).cast("long")
            for bit in range(bits):
                key = key + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(cols) + len(cols) - 1 - at)
    return key


def _clustered(df: DataFrame, cols: list[str], first: list[str] | None = None, files: int | None = None,
               rows: int | None = None) -> DataFrame:
    """``df`` in files that each hold a narrow range of every column in ``cols``, so readers can skip most of them.

    ``first`` are columns that files are split by before, as a table's partition column.
    """
    first = first or []
    if not cols:
        # Spark joins small partitions and splits large ones by their size, without a sample of the rows.
        return df.hint("rebalance", *first) if first else df
    if len(cols) == 1:
        keys = [*first, *cols]
        return (df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    keyed = df.withColumn("_z", interleaved_ranks(df, cols, rows=rows))
    # The columns themselves part rows that share a key, as those of one busy store do.
    keys = [*first, "_z", *cols]
    placed = keyed.repartitionByRange(files, *keys) if files else keyed.repartitionByRange(*keys)
    return placed.sortWithinPartitions(*keys).drop("_z")


def cluster_table(df: DataFrame, path: str, cluster_cols: list[str], files: int, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as a new table clustered on all of ``cluster_cols`` alike.

    It has about ``files`` files, or more where these would hold over ``rows_per_file`` rows
    each: a task sorts the rows of one file, so its memory doesn't grow with the table.
    """
    rows = df.count()
    _clustered(df, cluster_cols, files=max(files, -(-rows // rows_per_file)), rows=rows).write.parquet(path)


def file_bounds(table: DataFrame, cols: list[str]) -> DataFrame:
    """Per file of a stored table, the smallest and largest value of each column (``min_<col>``, ``max_<col>``).

    Every batch of rows is brought down to its bounds first.  Spark sorts rows to find the
    smallest text of a group, and would otherwise hold all rows of a task for it.
    """
    def bounds(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        for batch in batches:
            for file in pc.unique(batch["file"]):
                part = batch.filter(pc.equal(batch["file"], file))
                found = {c: pc.min_max(part[c]) for c in cols}
                ends = {f"{m}_{c}": pa.array([found[c][m].as_py()], part[c].type) for c in cols for m in ("min", "max")}
                yield pa.RecordBatch.from_pydict({"file": pa.array([file.as_py()], batch["file"].type), **ends})

    kinds = dict(table.dtypes)
    schema = ", ".join(["file string", *[f"`{m}_{c}` {kinds[c]}" for c in cols for m in ("min", "max")]])
    return (table.select(F.col("_metadata.file_path").alias("file"), *cols).mapInArrow(bounds, schema)
            .groupBy("file").agg(*[f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for c in cols for f in (F.min, F.max)]))


def files_to_read(table: DataFrame, cols: list[str]) -> DataFrame:
    """How well a stored table is clustered: per column, its ``files`` and the mean number that a filter on one value reads.

    A reader skips files whose smallest and largest value of the column don't enclose the one
    asked for.  The mean is over the column's distinct values; NULLs are left out.
    """
    files = file_bounds(table, cols)
    out = None
    for c in cols:
        # One row, read as a value: the sorted bounds of all files.
        lows, highs = (files.agg(F.sort_array(F.collect_list(f"{m}_{c}"))).scalar() for m in ("min", "max"))
        values = table.select(F.col(c).alias("v")).where("v is not null").distinct().select("v", lows.alias("lows"), highs.alias("highs"))
        read = F.size(F.filter("lows", lambda x: x <= F.col("v"))) - F.size(F.filter("highs", lambda x: x < F.col("v")))
        part = values.agg(F.lit(c).alias("key_column"), files.agg(F.count("*")).scalar().alias("files"), F.avg(read).alias("files_read"))
        out = part if out is None else out.unionByName(part)
    return out


def overwrite_table(df: DataFrame, path: str, cluster_cols: list[str] | None = None) -> None:
    """Replace the whole table at ``path``, in files clustered on ``cluster_cols``."""
    spark = df.sparkSession
    stage_path = new_scratch_path(spark, "table")
    try:
        df.write.parquet(stage_path)
        stage = spark.read.schema(df.schema).parquet(stage_path)
        _clustered(stage, cluster_cols or []).write.mode("overwrite").parquet(path)
    finally:
        remove_own_path(spark, stage_path)


def blank_partitions(table: DataFrame, path: str, partition_col: str, values: set) -> None:
    """Leave those of the given partitions that have rows without any (an empty file replaces theirs)."""
    if not values:
        return
    filled = table.where(F.col(partition_col).isin(*values)).select(partition_col).distinct().collect()
    empty = table.sparkSession.createDataFrame([], table.drop(partition_col).schema)
    for v in sorted(r[0] for r in filled):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{partition_col}={v}")


def replace_slice(new_rows: DataFrame, path: str, partition_col: str, partition_values: list,
                  scope: Column, cluster_cols: list[str] | None = None) -> DataFrame:
    """Idempotently replace the in-scope rows of the table at ``path`` with ``new_rows``.

    ``partition_values`` lists the partitions the scope can touch (for
    example the days of a run range) and ``scope`` is a predicate over the
    table's columns (for example day range and tenant).  Afterwards the table
    holds its old rows for which ``scope`` is not true (false or NULL) plus
    every new row; partitions outside ``partition_values`` are not read or
    written.  New rows outside the scope are an error and leave the table
    unchanged.  With ``cluster_cols`` the files of a partition each hold a
    narrow range of these columns.  Returns the rows of the touched
    partitions as now stored.
    """
    spark = new_rows.sparkSession
    in_scope = F.coalesce(scope, F.lit(False)) & F.col(partition_col).isin(*partition_values)
    old = read_table(spark, path)
    stage_path = new_scratch_path(spark, "slice")
    try:
        staged = new_rows.withColumn("_new_row", F.lit(True))
        if old is not None:
            kept = (old.where(F.col(partition_col).isin(*partition_values))
                    .where(~F.coalesce(scope, F.lit(False))))
            staged = (kept.withColumn("_new_row", F.lit(False))
                      .unionByName(new_rows.select(*old.columns).withColumn("_new_row", F.lit(True))))
        # The new rows' plan runs once, into the stage; one pass over the staged files then checks them.
        # The stage isn't partitioned, which would take a file per task and partition.
        staged.write.mode("overwrite").parquet(stage_path)
        stage = spark.read.schema(staged.schema).parquet(stage_path)
        found = stage.agg(F.count_if(F.col("_new_row") & ~in_scope).alias("outside"), F.count("*").alias("rows"),
                          F.collect_set(partition_col).alias("present")).first()
        if found["outside"] > 0:
            raise ValueError("new rows fall outside the scope of the slice being replaced")
        stage = stage.select(*[c for c in staged.columns if c != "_new_row"])
        # A range over the partition column first: about one file per task, not one per task and partition.
        (_clustered(stage, cluster_cols or [], [partition_col], rows=found["rows"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
        if old is not None:
            blank_partitions(old, path, partition_col, set(partition_values) - set(found["present"]))
    finally:
        remove_own_path(spark, stage_path)
    schema = new_rows.schema if old is None else old.schema
    return spark.read.schema(schema).parquet(path).where(F.col(partition_col).isin(*partition_values))


def compact_slice(spark: SparkSession, path: str, partition_col: str, value, cluster_cols: list[str],
                  rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite one partition into fewer files, range-clustered and sorted on ``cluster_cols``.

    Rows are unchanged (same multiset).  Each file holds a narrow range of every
    key, so Parquet min/max statistics let readers skip files on any of them.  Other partitions are untouched.
    """
    table = spark.read.parquet(path)
    part = table.where(F.col(partition_col) == F.lit(value))
    rows = part.count()
    files = max(1, -(-rows // rows_per_file))
    stage_path = new_scratch_path(spark, "compact")
    try:
        (_clustered(part, cluster_cols, files=files)
         .write.mode("overwrite").partitionBy(partition_col).parquet(stage_path))
        staged = spark.read.parquet(stage_path).select(*table.columns)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
    finally:
        remove_own_path(spark, stage_path)
    return spark.read.parquet(path)
