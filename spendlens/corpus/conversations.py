"""Conversation tables: ordered message histories and model replies to open user turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.corpus.generation import batch_generate


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Per conversation: turns sorted by (turn, role, text), binary order, NULLs first."""
    return (turns.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("_turns"),
                 F.count(F.lit(1)).alias("n_turns"),
                 F.max("turn").alias("last_turn")))


def conversation_history(turns: DataFrame, system: str | None = None) -> DataFrame:
    """One row per conversation: ``messages`` (optional system message first) and ``n_turns``."""
    g = _ordered_turns(turns)
    msgs = F.transform(F.col("_turns"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    if system is not None:
        sys_msg = F.struct(F.lit("system").alias("role"), F.lit(system).alias("text"))
        msgs = F.concat(F.array(sys_msg), msgs)
    return g.select("conv_id", msgs.alias("messages"), "n_turns")


def open_conversations(turns: DataFrame, system: str | None = None) -> DataFrame:
    """Conversations whose last message has role 'user', with their history and next turn number."""
    g = _ordered_turns(turns)
    last_role = F.element_at(F.col("_turns"), -1)["role"]
    msgs = F.transform(F.col("_turns"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    if system is not None:
        msgs = F.concat(F.array(F.struct(F.lit("system").alias("role"), F.lit(system).alias("text"))), msgs)
    return (g.where(last_role == F.lit("user"))
            .select("conv_id", (F.col("last_turn") + 1).cast("bigint").alias("turn"), msgs.alias("messages")))


def conversation_reply(turns: DataFrame, system: str | None, model_factory, store_path: str | None = None,
                       table_path: str | None = None) -> DataFrame:
    """One new assistant row per conversation that ends in a user turn (reply stored, never re-asked).

    With ``table_path``, the stored conversation table that ``turns`` come from,
    the replies are appended to it; a conversation whose call failed stays open
    for the next run.
    """
    prompts = open_conversations(turns, system)
    replies = batch_generate(prompts, model_factory, ["conv_id", "turn"], store_path)
    out = replies.select("conv_id", "turn", F.lit("assistant").alias("role"), F.col("reply").alias("text"), "error")
    if table_path:
        new = out.where("error is null").select(*[F.col(f.name).cast(f.dataType) if f.name in out.columns
                                                  else F.lit(None).cast(f.dataType).alias(f.name) for f in turns.schema])
        new.write.mode("append").parquet(table_path)
    return out
