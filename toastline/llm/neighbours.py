"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order of nearness. Each block of vectors posts them in
an inverted file per pivot, with the pivot's place in the vector's order. A query reads the files of its
own nearest pivots and sums how far the places differ (Spearman's footrule). The vectors with the
smallest sums are then ranked by their inner product with the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.llm.vector_blocks import Arrays, finite, matrix, pack, pairs
from toastline.session import cut_lineage

BLOCK = 16_384
QUERIES = 1024
PIVOTS = 512
POSTED = 4  # a vector is posted under one in so many pivots
READ = 16  # a query reads the files of one in so many pivots
LEAST_SHARE = 0.08  # of a block's vectors are ranked by inner product, besides
PER_RESULT = 20  # so many for each result wanted


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`key` and `vector` of the vectors that can be searched: finite, not all zero, with a key."""
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("key").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the `count` pivots with the largest inner product, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :count].astype(np.int32)


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pick vectors that point away from each other: each next one is the least similar to all before."""
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, likeness = [], np.full(len(sample), -np.inf)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(likeness.argmin()))
        likeness = np.maximum(likeness, directions @ directions[chosen[-1]])
        likeness[chosen] = np.inf
    return sample[chosen]


class InvertedFiles:
    """For each pivot, the vectors that have it among their nearest pivots, and its place there."""

    def __init__(self, near: np.ndarray, pivots: int):
        self.count, self.depth = near.shape
        order = np.argsort(near, axis=None, kind="stable")
        self.vector, self.place = order // self.depth, (order % self.depth).astype(np.int32)
        self.bounds = np.searchsorted(near.ravel()[order], np.arange(pivots + 1)).tolist()

    def footrule(self, near: np.ndarray) -> np.ndarray:
        """Distance of each vector to a query with these nearest pivots; a missing pivot counts as `depth` places away."""
        saved = np.zeros(self.count, np.int32)
        for place, pivot in enumerate(near.tolist()):
            first, last = self.bounds[pivot], self.bounds[pivot + 1]
            saved[self.vector[first:last]] += self.depth - np.abs(self.place[first:last] - place)
        return self.depth * len(near) - saved


def _index_block(pivots: np.ndarray):
    def shape(block: Arrays) -> dict[str, object]:
        order = np.argsort(block["key"], kind="stable")
        keys, vectors = block["key"][order], np.ascontiguousarray(block["vector"][order])
        rows = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
        _, first, number = np.unique(rows, return_index=True, return_inverse=True)
        by_number = np.argsort(number, kind="stable")
        starts = np.searchsorted(number[by_number], np.arange(len(first)))
        copy = np.empty(len(keys), np.int64)
        copy[by_number] = np.arange(len(keys)) - starts[number[by_number]]
        near = nearest_pivots(vectors[first], pivots, max(1, len(pivots) // POSTED))
        return {"key": keys, "vector": vectors, "number": number.astype(np.int64), "copy": copy, "near": near}
    return shape


@dataclass(frozen=True)
class PermutationIndex:
    """Blocks of indexed vectors, stored as a table, and the pivots that order them."""

    blocks: DataFrame
    pivots: np.ndarray
    count: int

    def search(self, queries: DataFrame, nearest: int = 20, key: str = "key", vector: str = "vector") -> DataFrame:
        """The `nearest` vectors of each query by inner product: query_id, rank, key, score.

        A vector with the query's own key is left out. Equal scores are ranked by key. Queries that are
        null, zero or not finite get no rows; dimensions that no indexed vector has don't count.
        """
        spark, width = queries.sparkSession, self.pivots.shape[1]
        wanted = usable(queries, key, vector).withColumn("vector", F.slice("vector", 1, width))
        amount = wanted.count()
        if not self.count or not amount:
            return spark.createDataFrame([], "query_id long, rank int, key long, score double")
        groups = pack(wanted.repartition(-(-amount // QUERIES)), QUERIES, {"vector": width}, dict,
                      "key binary, vector binary")
        pivots = self.pivots

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from _search_block(row, pivots, nearest)

        met = pairs(self.blocks, groups, -(-self.count // BLOCK), -(-amount // QUERIES))
        found = met.mapInArrow(find, "query_id long, key long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
        return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
                .select("query_id", "rank", "key", "score"))


def _search_block(row: dict[str, bytes], pivots: np.ndarray, nearest: int) -> Iterator[pa.RecordBatch]:
    width = pivots.shape[1]
    keys, number, copy = (np.frombuffer(row[name], np.int64) for name in ("key", "number", "copy"))
    vectors, queries = (np.frombuffer(row[name], np.float64).reshape(-1, width) for name in ("vector", "other_vector"))
    query_keys = np.frombuffer(row["other_key"], np.int64)
    files = InvertedFiles(np.frombuffer(row["near"], np.int32).reshape(int(number.max()) + 1, -1), len(pivots))
    ranked = min(files.count, int(nearest * PER_RESULT + LEAST_SHARE * files.count))
    # Of equal vectors only those with the smallest keys can be results.
    able = copy <= nearest
    for query, own, near in zip(queries, query_keys, nearest_pivots(queries, pivots, max(1, len(pivots) // READ))):
        distance = files.footrule(near)
        close = distance <= np.partition(distance, ranked - 1)[ranked - 1]
        rows = np.flatnonzero(close[number] & able & (keys != own))
        score = np.einsum("ij,j->i", vectors[rows], query)
        order = np.lexsort((keys[rows], -score))[:nearest]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), own)), pa.array(keys[rows][order]),
                                          pa.array(score[order])], ["query_id", "key", "score"])


def permutation_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> PermutationIndex:
    """Index every vector that is finite and not zero.

    The pivots are `PIVOTS` vectors that differ most among four times as many rows, which a hash of their
    key chooses; everything else covers all rows. Vectors shorter than the longest have zeros in the missing
    dimensions.
    """
    rows = usable(vectors, key, vector)
    count, width = rows.agg(F.count("key"), F.max(F.size("vector"))).first()
    chosen = rows.orderBy(F.xxhash64("key"), "key").limit(4 * PIVOTS).select("vector").toArrow()["vector"].combine_chunks()
    pivots = spread_pivots(matrix(chosen, width or 1), PIVOTS)
    blocks = pack(rows.repartition(max(1, -(-count // BLOCK))), BLOCK, {"vector": width or 1}, _index_block(pivots),
                  "key binary, vector binary, number binary, copy binary, near binary")
    return PermutationIndex(cut_lineage(blocks, "permutation-index"), pivots, count)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product.

    Returns query_id, rank (from 1), vec_id and score. Embeddings that are null, zero or not finite take
    no part; equal scores are ranked by vec_id.
    """
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    found = permutation_index(embeddings).search(embeddings.where("vec_id % 20 = 0"), 20, "vec_id", "embedding")
    return found.withColumnRenamed("key", "vec_id")
