"""Ranked search of a corpus for a set of items, turned around: the items are indexed, documents stream by.

The items' terms form a small inverted index that every task gets. A task counts the terms of its
documents, passes them through the index and keeps a bounded heap of the best documents for each item;
the heaps are merged at the end. A first pass over the corpus counts its documents and terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from toastline.llm.text_arrays import LETTER_OR_DIGIT, Block, blocks, words

INDEX_BYTES = 32_000_000  # text of the items that are searched in one pass
CELLS = 2_000_000  # scores, or entries read from the index, that a task holds at once


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index: term t, a hash, occurs in the items `items[bounds[t]:bounds[t + 1]]`."""

    names: list[object]
    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(rows: list[tuple[object, str | None]]) -> ItemIndex:
        """Texts that share an item id form one item."""
        names = list(dict.fromkeys(name for name, _ in rows))
        number = {name: i for i, name in enumerate(names)}
        found = [np.zeros((0, 2), np.uint64)]
        for block in blocks(pa.array([text for _, text in rows], pa.large_string())):
            hashes, starts = words(block, LETTER_OR_DIGIT)
            own = np.array([number[name] for name, _ in rows[block.first:block.first + len(block)]], np.uint64)
            found.append(np.column_stack((hashes, np.repeat(own, np.diff(starts)))))
        posted = np.unique(np.concatenate(found), axis=0)
        terms, first = np.unique(posted[:, 0], return_index=True)
        return ItemIndex(names, terms, np.append(first, len(posted)), posted[:, 1].astype(np.int64))

    def counts(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text with repeats, and for each text and indexed term in it: text, term, count."""
        hashes, starts = words(block, LETTER_OR_DIGIT)
        if not len(self.terms) or not len(hashes):
            return np.diff(starts), *[np.zeros(0, np.int64)] * 3
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        text = np.repeat(np.arange(len(block)), np.diff(starts))
        pair, count = np.unique(text[known] * len(self.terms) + term[known], return_counts=True)
        return np.diff(starts), pair // len(self.terms), pair % len(self.terms), count


@dataclass(frozen=True)
class CorpusCounts:
    """Documents with a term, terms with repeats, and the documents that hold each indexed term."""

    documents: int
    terms: int
    holding: np.ndarray


def count_corpus(texts: DataFrame, index: ItemIndex) -> CorpusCounts:
    """Count over all documents; each task sends one number per indexed term it has met."""
    sent = texts.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more counts follow those of the terms: documents with a term, and all terms.
        total = np.zeros(len(sent.value.terms) + 2, np.int64)
        for block in (block for batch in batches for block in blocks(batch["text"])):
            size, _, term, _ = sent.value.counts(block)
            total[:-2] += np.bincount(term, minlength=len(total) - 2)
            total[-2:] += (size > 0).sum(), size.sum()
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["number", "count"])

    total = np.zeros(len(index.terms) + 2, np.int64)
    for row in (texts.select("text").mapInArrow(count, "number long, count long")
                .groupBy("number").agg(F.sum("count").alias("count")).toLocalIterator()):
        total[row["number"]] = row["count"]
    return CorpusCounts(int(total[-2]), int(total[-1]), total[:-2])


def _scores(block: Block, index: ItemIndex, corpus: CorpusCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and score of each pair that shares a term.

    A rare term weighs more, repeats of it add less and less, and long documents need more of them:
    BM25-like saturation in whole numbers, so that every machine ranks alike.
    """
    size, text, term, count = index.counts(block)
    weight = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * corpus.holding + 1))).astype(np.int64)
    length = 100 - 90 + 90 * size * corpus.documents // max(corpus.terms, 1)
    share = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[text]))
    total = np.zeros(len(block) * len(index.names), np.int64)
    posted = np.diff(index.bounds)[term]
    for part in np.split(np.arange(len(term)), np.flatnonzero(np.diff(np.cumsum(posted) // CELLS)) + 1):
        size = posted[part]
        place = np.arange(size.sum()) + np.repeat(index.bounds[term[part]] - np.cumsum(size) + size, size)
        np.add.at(total, np.repeat(text[part], size) * len(index.names) + index.items[place], np.repeat(share[part], size))
    pair = np.flatnonzero(total)
    return pair // len(index.names), pair % len(index.names), total[pair]


class BestDocuments:
    """The `size` best documents of each item so far, equal scores by the smaller key."""

    def __init__(self, items: int, size: int):
        self.size, self.floor = size, np.zeros(items, np.int64)
        self.item, self.key, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, item: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        able = (score >= self.floor[item]) & (score > 0)
        item, key, score = (np.concatenate((old, new[able])) for old, new in
                            ((self.item, item), (self.key, key), (self.score, score)))
        order = np.lexsort((key, -score, item))
        item, key, score = item[order], key[order], score[order]
        nth = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.key, self.score = (column[nth < self.size] for column in (item, key, score))
        last = nth == self.size - 1
        self.floor[item[last]] = score[last]


def _ranked(texts: DataFrame, index: ItemIndex, results: int, kind: pa.DataType) -> DataFrame:
    context = texts.sparkSession.sparkContext
    sent = context.broadcast((index, count_corpus(texts, index)))
    rows = max(1, CELLS // max(len(index.names), 1))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, corpus = sent.value
        best = BestDocuments(len(index.names), results)
        for batch in batches:
            for part in (batch.slice(first, rows) for first in range(0, len(batch), rows)):
                keys = part["key"].to_numpy()
                for block in blocks(part["text"]):
                    text, item, score = _scores(block, index, corpus)
                    best.offer(item, keys[block.first + text], score)
        yield pa.RecordBatch.from_arrays(
            [pa.array([index.names[i] for i in best.item], kind), pa.array(best.key), pa.array(best.score)],
            ["item", "key", "score"])

    return texts.where(F.col("key").isNotNull()).mapInArrow(rank, f"item {from_arrow_type(kind).simpleString()}, key long, score long")


def search_documents(documents: DataFrame, items: DataFrame, results: int = 10, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The `results` best documents for each item: item, rank, key, score.

    Items are a stated set of queries. At most `index_bytes` of their text are indexed and sent at a
    time; a larger set is searched in several passes. Texts with the same item id form one item. Null
    and empty texts have no terms; documents without a key are counted but never returned.
    """
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // index_bytes) or 1
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).distinct().collect()
        ranked = _ranked(texts, ItemIndex.of([tuple(row) for row in part]), results, to_arrow_type(asked.schema["item"].dataType))
        found = ranked if found is None else found.unionByName(ranked)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
            .select("item", "rank", "key", "score"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best: item_id, rank, doc_id, score."""
    found = search_documents(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.withColumnsRenamed({"item": "item_id", "key": "doc_id"})
