"""Chat formatting of logged conversations, with DataFrame functions only.

Chat services log a conversation again after every exchange, so most logged conversations are the
beginning of a longer one. Each conversation gets a rolling hash after every turn; one whose last
hash equals an earlier hash of a longer conversation adds nothing and is left out. What remains is
rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turn_hash(place: Column, seed: int) -> Column:
    """Hash of a turn at its place; null and empty values differ."""
    parts = [x for name in ("role", "text") for x in (F.col(name).isNull(), F.coalesce(name, F.lit("")))]
    return F.xxhash64(F.lit(seed), place, *parts)


def _hashed_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place, the conversation's length and two rolling hashes of all turns so far."""
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.withColumn("place", F.row_number().over(order))
            .withColumn("length", F.count("*").over(Window.partitionBy("conv_id")))
            .withColumn("hash_a", F.bit_xor(_turn_hash(F.col("place"), 1)).over(so_far))
            .withColumn("hash_b", F.bit_xor(_turn_hash(F.col("place"), 2)).over(so_far)))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Render every conversation that is not the beginning of a longer one.

    Returns conv_id, n_turns and text. Of equal conversations the one with the smallest conv_id
    stays. Turns are ordered by turn number, unnumbered ones last, equal numbers by role and text;
    exact repeats of a turn count once. A null role reads `unknown`, a null text is empty. Turns
    without a conversation are left out.
    """
    turns = _hashed_turns(conversations)
    hashes = ["place", "hash_a", "hash_b"]
    whole = turns.where("place = length").groupBy(*hashes).agg(F.min("conv_id").alias("conv_id"))
    begun = turns.where("place < length").select(*hashes).distinct()
    kept = whole.join(begun, hashes, "left_anti").select("conv_id")

    before, middle, after = TURN.replace("{role}", "{text}").split("{text}")
    rendered = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(middle),
                        F.coalesce("text", F.lit("")), F.lit(after))
    return (turns.select("conv_id", "place", rendered.alias("rendered")).join(kept, "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.count("*").alias("n_turns"),
                                    F.array_sort(F.collect_list(F.struct("place", "rendered"))).alias("turns"))
            .select("conv_id", "n_turns", F.array_join("turns.rendered", "").alias("text")))


def chat_training_texts(spark: SparkSession, root: str) -> DataFrame:
    """Render the logged conversations as training texts, each conversation once and at full length."""
    return maximal_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
