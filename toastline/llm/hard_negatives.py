"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

All vectors are stored along a Hilbert curve, in blocks of rows with the least and greatest value of
each dimension (a zone map). For an anchor, interval arithmetic over a zone map bounds the scores that
a block can hold, so an anchor reads only blocks that can reach one of its windows of scores. Scores
are inner products of whole numbers and therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toastline.llm.vector_blocks import Arrays, finite, matrix, pack, pairs
from toastline.session import cut_lineage

BLOCK = 2048
ANCHORS = 256
ZONES = 1024
CURVE_BITS = 4
LEAST, GREATEST = -2**62, 2**62


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each cell of a grid along the Hilbert curve, as bytes that sort in the curve's order.

    `cells` has a row per cell and a column per dimension, with values below 2**bits.
    """
    axes = cells.T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[-1])
    for bit in range(1, bits):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    planes = np.stack([(axes >> bit) & 1 for bit in reversed(range(bits))])
    return [key.tobytes() for key in np.packbits(planes.reshape(-1, len(cells)).astype(np.uint8), axis=0).T]


def _curve_key(vector: Column, width: int, least: int, greatest: int) -> Column:
    @F.arrow_udf("binary")
    def key(vectors: pa.Array) -> pa.Array:
        share = (matrix(vectors, width) - least) / max(greatest - least, 1)
        cells = np.minimum(share * 2**CURVE_BITS, 2**CURVE_BITS - 1).astype(np.int64)
        return pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary())
    return key(vector)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector inside each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _arrays(row: dict[str, object], prefix: str, *names: str, rows: str = "") -> list[np.ndarray]:
    """Columns of a block of whole numbers; lists become matrices with a row for each key."""
    count = len(row[prefix + (rows or names[0])]) // 8
    found = [np.frombuffer(row[prefix + name], np.int64) for name in names]
    return [array.reshape(count, -1) if name in ("vector", "least", "most") else array
            for name, array in zip(names, found)]


def _best(row: dict[str, object], same_label: bool, count: int) -> pa.RecordBatch:
    """The `count` highest scores of a block within each window of each anchor, ties by smaller key."""
    keys, labels, vectors = _arrays(row, "", "key", "label", "vector")
    anchor, own, directions, least, most = _arrays(row, "other_", "key", "label", "vector", "least", "most")
    scores = directions @ vectors.T
    order = np.argsort(-scores, axis=1, kind="stable")
    scores = np.take_along_axis(scores, order, axis=1)
    wanted = ((labels[order] == own[:, None]) == same_label) & (keys[order] != anchor[:, None])
    parts = []
    for window in range(least.shape[1]):
        inside = wanted & (scores >= least[:, [window]]) & (scores <= most[:, [window]])
        at, place = np.nonzero(inside & (np.cumsum(inside, axis=1) <= count))
        parts.append((anchor[at], np.full(len(at), window, np.int32), keys[order[at, place]], scores[at, place]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)],
                                      ["anchor", "window", "key", "score"])


class ZonedVectors:
    """Vectors of whole numbers in stored blocks along a Hilbert curve, with a zone map for each block.

    `rows` has key, label, vector and a true or false column `anchor`. Vectors shorter than the longest
    have zeros in the missing dimensions.
    """

    def __init__(self, rows: DataFrame):
        self.count, anchors, width, least, greatest = rows.agg(
            F.count("key"), F.count_if("anchor"), F.max(F.size("vector")), F.min(F.array_min("vector")),
            F.max(F.array_max("vector"))).first()
        self.width, self.groups = width or 1, max(1, -(-anchors // ANCHORS))
        curve = _curve_key(F.col("vector"), self.width, least or 0, greatest or 0)
        ordered = (rows.select("key", "label", "vector", F.col("anchor").cast("long").alias("anchor"), curve.alias("_curve"))
                   .repartitionByRange(max(1, -(-self.count // BLOCK)), "_curve", "key")
                   .sortWithinPartitions("_curve", "key").drop("_curve"))

        def shape(block: Arrays) -> dict[str, object]:
            order = np.argsort(block["key"], kind="stable")
            return {name: np.ascontiguousarray(array[order]) for name, array in block.items()} | {
                "zone": np.concatenate((block["vector"].min(axis=0), block["vector"].max(axis=0))).tolist()}

        fields = "key binary, label binary, vector binary, anchor binary, zone array<long>"
        self.blocks = cut_lineage(pack(ordered, BLOCK, {"vector": self.width}, shape, fields), "zoned-vectors")

    def anchors(self, positives: int) -> DataFrame:
        """The anchors, each with the window of scores that its best `positives` must lie in.

        As many rows of the anchor's label score no less than the window's end in the anchor's own block.
        """
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                keys, labels, vectors, anchor = _arrays(row, "", "key", "label", "vector", "anchor")
                own = np.flatnonzero(anchor)
                scores = vectors[own] @ vectors.T
                scores[(labels != labels[own][:, None]) | (keys == keys[own][:, None])] = LEAST
                least = (np.partition(scores, -positives, axis=1)[:, -positives] if len(keys) >= positives
                         else np.full(len(own), LEAST))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), row["block"])), pa.array(keys[own]), pa.array(labels[own]),
                     pa.array(vectors[own].tolist(), pa.list_(pa.int64())), pa.array(least)],
                    ["block", "key", "label", "vector", "least"])

        found = self.blocks.select("block", "key", "label", "vector", "anchor").mapInArrow(
            read, "block long, key long, label long, vector array<long>, least long")
        return found.withColumns({"least": F.array("least"), "most": F.array(F.lit(GREATEST))})

    def best(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """For each window of each anchor, the `count` highest scores with rows of its own or another label.

        Returns anchor, window (from 0), rank (from 1), key and score; ties go to the smaller key.
        """
        groups = self.grouped(anchors)
        reads = groups.join(self.reads(groups).withColumnRenamed("part", "block"), "block").drop("block")
        reads = reads.withColumnsRenamed({name: f"other_{name}" for name in groups.columns if name != "block"})
        met = self.blocks.join(reads.withColumn("block", F.explode("reads")).drop("reads"), "block")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield _best(row, same_label, count)

        found = met.drop("zone").mapInArrow(score, "anchor long, window int, key long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key")
        return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                .select("anchor", "window", "rank", "key", "score"))

    def grouped(self, anchors: DataFrame) -> DataFrame:
        """Anchors that lie close on the curve, packed together."""
        windows = anchors.agg(F.max(F.size("least"))).first()[0] or 1
        near = anchors.repartitionByRange(self.groups, "block", "key").drop("block")
        return cut_lineage(pack(near, ANCHORS, {"vector": self.width, "least": windows, "most": windows}, dict,
                                "key binary, label binary, vector binary, least binary, most binary"), "anchors")

    def reads(self, groups: DataFrame) -> DataFrame:
        """For each group of anchors, the blocks whose zones can hold a score inside one of its windows."""
        width = self.width

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                blocks, zones = _arrays(row, "", "key", "vector")
                vectors, least, most = _arrays(row, "other_", "vector", "least", "most", rows="key")
                low, high = bounds(vectors, zones[:, :width], zones[:, width:])
                read = np.zeros(len(blocks), bool)
                for window in range(least.shape[1]):
                    read |= ((high >= least[:, [window]]) & (low <= most[:, [window]])).any(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(read.sum(), row["other_block"])),
                                                  pa.array(blocks[read])], ["part", "block"])

        zones = pack(self.blocks.select(F.col("block").alias("key"), F.col("zone").alias("vector"))
                     .coalesce(max(1, self.count // (BLOCK * ZONES))), ZONES, {"vector": 2 * width}, dict,
                     "key binary, vector binary")
        met = pairs(zones, groups.drop("label"), max(1, self.count // (BLOCK * ZONES)), self.groups)
        return (met.mapInArrow(choose, "part long, block long").groupBy("part")
                .agg(F.collect_list("block").alias("reads")))


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window of scores.

    An anchor's positives are the rows of its label with the highest scores; a negative has another
    label and `least_percent` to `most_percent` of the positive's score. Components are scaled and
    rounded down to whole numbers first. Rows with a null key or label, or a vector that is null, empty or
    not finite, take no part. Ties go to the smaller key. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; a positive with a negative score has no negatives.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite(F.col(vector))).select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"))
    zoned = ZonedVectors(rows)
    anchors = cut_lineage(zoned.anchors(positives), "anchors")
    found = cut_lineage(zoned.best(anchors, same_label=True, count=positives), "positives")
    reach = found.where("score >= 0").select(
        F.col("anchor").alias("key"), "rank", F.expr(f"({least_percent} * score + 99) div 100").alias("least"),
        F.expr(f"{most_percent} * score div 100").alias("most"))
    windows = reach.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("rank", F.struct("least", "most"))))
                                       .alias("_by_rank"))

    def ends(name: str, missing: int) -> Column:  # a missing positive gets a window without scores
        return F.array(*[F.coalesce(F.try_element_at("_by_rank", F.lit(rank))[name], F.lit(missing))
                         for rank in range(1, positives + 1)])

    ranged = anchors.drop("least", "most").join(windows, "key").select(
        *[name for name in anchors.columns if name not in ("least", "most")],
        ends("least", GREATEST).alias("least"), ends("most", LEAST).alias("most"))
    mined = zoned.best(ranged, same_label=False, count=negatives)
    pair = found.select("anchor", (F.col("rank") - 1).alias("window"), F.col("key").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return mined.join(pair, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
