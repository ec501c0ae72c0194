"""Items that follow one another in many histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toastline.session import cut_lineage

BUSY_TIMES = 100_000  # owners with events at more times than this are spread over many tasks; there are few


def _next_items(baskets: DataFrame, ends: DataFrame) -> DataFrame:
    """The earliest of each item of an owner between two times at which sequences end.

    An item follows the sequences whose end is among the first `passed` ends, but not among the first
    `before`: the item came earlier after those.
    """
    passed = F.size(F.filter("ends", lambda end: end < F.col("at")))
    return (baskets.join(ends, "owner").withColumn("passed", passed).where("passed > 0")
            .select("owner", "passed", "at", F.explode("items").alias("item"))
            .groupBy("owner", "item", "passed").agg(F.min("at").alias("at"))
            .withColumn("before", F.lag("passed", 1, 0).over(Window.partitionBy("owner", "item").orderBy("passed"))))


def _longer(held: DataFrame, following: DataFrame) -> DataFrame:
    """Sequences of each owner with one more item, and the earliest time at which each is complete.

    Each sequence meets each item once, so the many longer sequences are never gathered in memory.
    """
    ended = held.select("owner", "ends", F.inline("sequences")).select(
        "owner", "items", F.array_position("ends", F.col("end")).alias("place"))
    return (ended.join(following, "owner").where("before < place and place <= passed")
            .select("owner", F.concat("items", F.array("item")).alias("items"), F.col("at").alias("end")))


def frequent_sequences(events: DataFrame, percent: float = 5, busy_times: int = BUSY_TIMES) -> DataFrame:
    """Sequences of items, of any length, that at least `percent` of all owners hold: items, owners, share.

    `events` has the columns owner, item and at, without NULLs. An owner holds a sequence if its items occur
    in that order, each at a later time than the one before; others may lie between.

    Sequences grow by one item per round. For each owner only the earliest time is kept at which a sequence is
    complete, since whatever follows any later occurrence follows that one too. So an owner's events are
    never multiplied by the number of sequences. Events and sequences are sent to their owner's task once a
    round; the events of an owner with more than `busy_times` times stay where they are, and the owner's
    few end times go to them.
    """
    # Owners are only told apart, so 128 bits stand for each, however long its id.
    baskets = cut_lineage(events.groupBy(F.unhex(F.md5("owner")).alias("owner"), "at").agg(
        F.collect_set("item").alias("items")), "baskets", "zstd")
    owners = cut_lineage(baskets.groupBy("owner").agg(F.count(F.lit(1)).alias("times")), "owners")
    total = owners.count()
    busy = cut_lineage(owners.where(F.col("times") > busy_times).select("owner"), "busy")
    crowded = not busy.isEmpty()

    def of_busy(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.join(F.broadcast(busy), "owner", how) if crowded else rows

    def first_items(rows: DataFrame) -> DataFrame:
        return (rows.select("owner", "at", F.explode("items").alias("item")).groupBy("owner", "item")
                .agg(F.min("at").alias("end")).select("owner", F.array("item").alias("items"), "end"))

    held = first_items(of_busy(baskets, "left_anti").repartition("owner"))
    if crowded:
        held = held.union(first_items(of_busy(baskets)))
    found = None
    while True:
        held = cut_lineage(held, "held", "zstd")
        frequent = cut_lineage(held.groupBy("items").agg(F.count(F.lit(1)).alias("owners"))
                               .where(F.col("owners") * 100 >= F.lit(total * percent)), "frequent")
        found = frequent if found is None else found.union(frequent)
        last = [row[0] for row in frequent.select(F.element_at("items", -1)).distinct().collect()]
        if not last:
            return found.select("items", "owners", (F.col("owners") / total if total else F.lit(0.0)).alias("share"))
        held = (held.join(frequent, "items", "left_semi").groupBy("owner")
                .agg(F.collect_list(F.struct("items", "end")).alias("sequences"))
                .withColumn("ends", F.array_sort(F.array_distinct("sequences.end"))))
        # Without its first item, a frequent sequence is frequent too. So only items that end one can follow.
        useful = baskets.withColumn("items", F.filter("items", lambda item: item.isin(last))).where(F.size("items") > 0)
        ends = held.select("owner", "ends")
        longer = _longer(held, _next_items(of_busy(useful, "left_anti"), ends))
        if crowded:
            longer = longer.union(_longer(held, _next_items(of_busy(useful), F.broadcast(of_busy(ends)))))
        tails = frequent.select(F.col("items").alias("tail"))
        held = longer.join(tails, F.slice("items", 2, F.size("items") - 1) == F.col("tail"), "left_semi")
