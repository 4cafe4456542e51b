"""Chat formatting: keep the longest snapshot of each logged conversation, then render it.

Chat systems log a conversation again after every turn, so most logged
conversations are beginnings of longer ones.  A rolling hash identifies every
beginning of every conversation; an anti-join drops those that a longer
conversation begins with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table, staged


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that no other one continues or repeats: ``conv_id``, ``position``, ``role``, ``text``.

    Turns are ordered by ``turn``, nulls last; equal turn numbers by role and
    text.  A null role or text equals only another null.  Of equal conversations
    the smallest conv_id stays.  Rows without conv_id are dropped.
    """
    order = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc_nulls_last("text")]
    by_turn = Window.partitionBy("conv_id").orderBy(*order)
    placed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").withColumn(
        "position", F.row_number().over(by_turn))
    # Each turn's hash holds its position, so sums without carry identify a beginning.
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    null_marks = F.struct(F.col("role").isNull(), F.col("text").isNull())
    marks = [F.expr("bit_xor(mark)").over(so_far).alias("a"), F.expr("bit_xor(mark2)").over(so_far).alias("b")]
    prefixes = staged(placed.withColumn("mark", F.xxhash64("position", "role", "text", null_marks))
                      .withColumn("mark2", F.xxhash64("text", "role", "position", null_marks, F.lit(1)))
                      .select("conv_id", "position", *marks), "prefixes")
    whole = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("position", "a", "b"), "position").alias("end"))
    ends = whole.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "end.*")
    inner = prefixes.join(whole.select("conv_id", F.col("end.position").alias("turns")), "conv_id").where(
        "position < turns").select("position", "a", "b").distinct()
    kept = ends.join(inner, ["position", "a", "b"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "position", "role", "text")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and the rendered ``chat``.

    A null role is written as ``unknown`` and a null text as empty.
    """
    line = format_turn(F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit("")))
    lines = F.sort_array(F.collect_list(F.struct("position", line.alias("line"))))
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), lines.alias("lines"))
            .select("conv_id", "n_turns", F.array_join("lines.line", "").alias("chat")))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as one text with role marks."""
    return render_conversations(read_table(spark, folder, "conversations"))
