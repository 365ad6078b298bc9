"""Structured Streaming versions of the fact-driven jobs.

Facts arrive as files (in arrival order) and may belong to days weeks in the
past; no row is dropped as late.  Each job keeps its progress and state in a
checkpoint folder, so a stopped job restarted on the same checkpoint neither
loses nor double-counts rows:

* sums live in the output table alone: every micro-batch is summed by key and
  added to the touched partitions (``add_by_key``).  A partition notes the last
  batch it holds (column ``last_batch``), so a replayed batch counts once;
* converters are deduplicated in state and appended through the file sink,
  whose commit log makes the append exactly-once;
* conversation replies are merged by conversation, asking the model only
  for turns that have no stored answer yet.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.columns import card_type
from spendlens.functions.periods import date_key, month_key
from spendlens.operators.joins import broadcast_checked
from spendlens.operators.slices import read_table, replace_slice
from spendlens.plans.volumes import VOLUME_COLUMNS, store_categories
from spendlens.settings import DEFAULT_SETTINGS, Settings


def _trigger(available_now: bool) -> dict:
    """Process everything available and stop, or keep running with default micro-batches."""
    return {"availableNow": True} if available_now else {"processingTime": "0 seconds"}


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream, in arrival order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def kept_while_merging(merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``merge`` with its micro-batch kept until it ends: else every action repeats the batch's aggregation and state update."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint folder; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def add_by_key(sums: DataFrame, table_path: str, partition_col: str, keys: list[str], batch: str,
               finish: Callable[[DataFrame], DataFrame] | None = None, together: list[str] | None = None) -> list:
    """Add one micro-batch's ``sums`` by key to the table's touched partitions; returns these.

    Columns beside the keys are summed in their own type, and keys compare NULL-safely.
    ``batch`` names the micro-batch.  Partitions that hold it already, since a run stopped
    before its end, are left as they are.  ``finish`` may recompute columns that depend on
    the whole partition (for example a customer's monthly total).  ``together`` are the keys that it
    groups by: rows are then shuffled once, by these, for the sums and for ``finish``.
    """
    spark = sums.sparkSession
    touched = sorted(r[0] for r in sums.select(partition_col).distinct().collect())
    old, todo, merged = read_table(spark, table_path), touched, sums
    if touched and old is not None:
        current = old.where(F.col(partition_col).isin(*touched))
        seen = {r[0]: r[1] for r in current.groupBy(partition_col).agg(F.max("last_batch")).collect()}
        todo = [v for v in touched if seen.get(v) != batch]
        if seen and todo:
            both = current.select(*sums.columns).unionByName(sums).where(F.col(partition_col).isin(*todo))
            both = both.repartition(*together) if together else both
            merged = both.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.dtypes if c not in keys])
    if todo:
        merged = merged.where(F.col(partition_col).isin(*todo))
        merged = merged if finish is None else finish(merged)
        replace_slice(merged.withColumn("last_batch", F.lit(batch)), table_path, partition_col, todo, F.lit(True))
    return touched


def _adding(facts: DataFrame, sums: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame, str], None],
            checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that hands every micro-batch of ``facts``, summed by ``sums``, to ``merge`` with its name."""
    def run(batch: DataFrame, batch_id: int) -> None:
        name = f"{_checkpoint_id(batch.sparkSession, checkpoint)}-{batch_id}"
        kept_while_merging(lambda rows, _: merge(rows, name))(sums(batch), batch_id)

    return (facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
            .trigger(**_trigger(available_now)).start())


def _add_wallet(df: DataFrame) -> DataFrame:
    wallet = F.sum("monthly_amount").over(Window.partitionBy("par_ym", "customer_id"))
    return df.withColumn("total_wallet", wallet.cast("decimal(15,2)")).select(*VOLUME_COLUMNS)


def sector_volumes_stream(facts: DataFrame, stores: DataFrame, categories: DataFrame, table_path: str,
                          checkpoint: str, settings: Settings = DEFAULT_SETTINGS,
                          available_now: bool = False) -> StreamingQuery:
    """Keep monthly customer sector volumes current as facts arrive (late months included)."""
    cats = broadcast_checked(store_categories(stores, categories), settings.broadcast_row_limit)
    keyed = facts.join(cats, facts["merchant_id"] == cats["merchantid"], "left")

    def sums(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.col("customer_id"), month_key(F.col("par_dt")).alias("par_ym"),
                              F.col("category").alias("sector"), F.col("hyper_category"),
                              F.coalesce(F.col("country") == F.lit(settings.domestic_country),
                                         F.lit(False)).alias("gr_ind"),
                              F.col("ecommerce_ind"))
                .agg(F.sum("amount").cast("decimal(15,2)").alias("monthly_amount"),
                     F.sum("number_of_transactions").cast("int").alias("frequency")))
    keys = ["customer_id", "par_ym", "sector", "hyper_category", "gr_ind", "ecommerce_ind"]

    def merge(batch: DataFrame, name: str) -> None:
        add_by_key(batch, table_path, "par_ym", keys, name, _add_wallet, ["par_ym", "customer_id"])

    return _adding(keyed, sums, merge, checkpoint, available_now)


def store_daily_sales_stream(facts: DataFrame, table_path: str, detail_path: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Maintain daily store sales; sums are kept per store, day and customer in a detail table,
    from which distinct buyers are counted."""
    def sums(batch: DataFrame) -> DataFrame:
        online = F.col("ecommerce_ind") == F.lit(True)
        return (batch.groupBy("merchant_id", "par_dt", "customer_id")
                .agg(F.sum("number_of_transactions").alias("transactions"), F.sum("amount").alias("amount"),
                     F.sum(F.when(online, F.col("number_of_transactions"))).alias("online_transactions")))
    keys = ["merchant_id", "par_dt", "customer_id"]

    def merge(batch: DataFrame, name: str) -> None:
        spark = batch.sparkSession
        days = add_by_key(batch, detail_path, "par_dt", keys, name)
        if not days:
            return
        d = spark.read.parquet(detail_path).where(F.col("par_dt").isin(*days))
        sales = (d.groupBy("merchant_id", "par_dt")
                 .agg(F.sum("transactions").alias("transactions"),
                      F.sum("amount").cast("decimal(25,2)").alias("amount"),
                      F.count("customer_id").alias("customers"),
                      F.sum("online_transactions").alias("online_transactions")))
        replace_slice(sales, table_path, "par_dt", days, F.lit(True))

    return _adding(facts, sums, merge, checkpoint, available_now)


def loyalty_rollup_stream(lines: DataFrame, tenant_store_ids: DataFrame, table_path: str, checkpoint: str,
                          settings: Settings = DEFAULT_SETTINGS, available_now: bool = False) -> StreamingQuery:
    """Maintain daily loyalty earn and burn per tenant store, customer and card type."""
    ids = F.broadcast(tenant_store_ids)
    at_tenants = lines.join(ids, lines["filler_2"] == ids["merchantid"], "left_semi")

    def sums(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(date_key(F.col("transactiondate")).alias("par_dt"),
                              F.col("filler_2").alias("merchant_id"),
                              F.col("customerkey").cast("string").alias("customer_id"),
                              card_type(F.col("cardnumbermasked"), settings.card_prefixes).alias("card_type"))
                .agg(F.sum("actualcollectedpoints").alias("rewarded_points"),
                     F.sum("amount").cast("decimal(25,2)").alias("rewarded_amount"),
                     F.sum("redeemedamount").cast("decimal(25,2)").alias("redeemed_amount"),
                     F.sum("redeempoints").alias("redeemed_points")))
    keys = ["par_dt", "merchant_id", "customer_id", "card_type"]

    def merge(batch: DataFrame, name: str) -> None:
        add_by_key(batch, table_path, "par_dt", keys, name)

    return _adding(at_tenants, sums, merge, checkpoint, available_now)


def promotion_converters_stream(facts: DataFrame, tenant_store_rows: DataFrame, targets: DataFrame,
                                table_path: str, checkpoint: str, settings: Settings = DEFAULT_SETTINGS,
                                available_now: bool = False) -> StreamingQuery:
    """Append each (tenant, day, customer, promotion) conversion once, as domestic purchases arrive."""
    dom = facts.where(F.col("country") == F.lit(settings.domestic_country))
    stores = F.broadcast(tenant_store_rows.select("merchantid", "merchant_user_id"))
    t = targets.select("promotion_id", "promo_tenant", "customercode", "start_key", "end_key")
    at = dom.join(stores, dom["merchant_id"] == stores["merchantid"])
    cond = ((at["merchant_user_id"] == t["promo_tenant"]) & (at["customer_id"] == t["customercode"])
            & (at["par_dt"] >= t["start_key"]) & (at["par_dt"] <= t["end_key"]))
    conv = (at.join(t, cond)
            .select(F.lit("insights").alias("tbl"), "merchant_user_id", "par_dt", "customer_id",
                    F.lower(F.col("promotion_id")).alias("promotion_id"))
            .dropDuplicates(["merchant_user_id", "par_dt", "customer_id", "promotion_id"]))
    return (conv.writeStream.outputMode("append").format("parquet").option("path", table_path)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(available_now)).start())


def conversation_replies_stream(turns: DataFrame, turns_path: str, replies_path: str, checkpoint: str,
                                system: str | None, model_factory, available_now: bool = False) -> StreamingQuery:
    """Answer conversations whose latest message is from the user, as turns arrive.

    Arriving turns are stored per micro-batch (a replayed batch overwrites its
    own slice).  For the touched conversations the latest message is found
    again; a conversation ending in a user turn gets a reply unless the stored
    reply already answers that turn, and a stored reply to a turn that is no
    longer last is removed.  Replies are merged into ``replies_path`` by
    conversation.
    """
    from spendlens.corpus.conversations import open_conversations
    from spendlens.corpus.generation import batch_generate

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.withColumn("batch_id", F.lit(batch_id))
        replace_slice(arrived, turns_path, "batch_id", [batch_id], F.lit(True))
        touched = batch.select("conv_id").distinct()
        buckets = sorted(r[0] for r in touched.select(_bucket(F.col("conv_id"))).distinct().collect())
        all_turns = spark.read.parquet(turns_path).join(touched, "conv_id", "left_semi").drop("batch_id")
        wanted = open_conversations(all_turns, system)
        old = read_table(spark, replies_path)
        ask, kept = wanted, None
        if old is not None:
            old = old.where(F.col("bucket").isin(*buckets)).drop("bucket")
            answered = old.where(F.col("error").isNull()).select("conv_id", "turn")
            ask = wanted.join(answered, ["conv_id", "turn"], "left_anti")
            untouched = old.join(touched, "conv_id", "left_anti")
            still_last = (old.where(F.col("error").isNull()).join(touched, "conv_id", "left_semi")
                          .join(wanted.select("conv_id", "turn"), ["conv_id", "turn"], "left_semi"))
            kept = untouched.unionByName(still_last)
        fresh = batch_generate(ask, model_factory, ["conv_id", "turn"])
        fresh = fresh.select("conv_id", "turn", F.lit("assistant").alias("role"),
                             F.col("reply").alias("text"), "error")
        result = fresh if kept is None else kept.unionByName(fresh)
        result = result.withColumn("bucket", _bucket(F.col("conv_id")))
        replace_slice(result, replies_path, "bucket", buckets, F.lit(True))

    return (turns.writeStream.option("checkpointLocation", checkpoint).foreachBatch(kept_while_merging(merge)).trigger(**_trigger(available_now)).start())


REPLY_BUCKETS = 64


def _bucket(conv_id):
    """Hash bucket of a conversation: the reply table is partitioned by it, so a micro-batch
    rewrites only the buckets of the conversations it touched."""
    return F.pmod(F.xxhash64(conv_id), F.lit(REPLY_BUCKETS)).cast("int")
