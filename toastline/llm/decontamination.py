"""Search of training texts for passages of benchmark items, through an FM-index per shard of texts.

A passage is any run of `WINDOW` consecutive words of an item (a shorter item is one passage). A
shard is a block of texts. Passages can only lie in stretches of words that the benchmark uses, so
the index holds just those stretches, as a sequence of word numbers. Each passage is searched
backwards, word by word, through the ranks of a wavelet matrix over the Burrows-Wheeler transform;
its occurrences are located by walking to the next sampled suffix position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.llm.text_arrays import LETTER_OR_DIGIT, LOWER, Block, blocks, runs, span_hashes

WINDOW = 10
SAMPLED_EVERY = 8


class WaveletMatrix:
    """Counts how often a symbol occurs before a place of a sequence, for many places at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones)))
            self.levels.append((bit, zeros_before))
            symbols = symbols[np.argsort(ones, kind="stable")]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(places)
        for bit, zeros_before in self.levels:
            one = (symbols >> bit) & 1 == 1
            starts, places = (np.where(one, zeros_before[-1] + at - zeros_before[at], zeros_before[at])
                              for at in (starts, places))
        return places - starts


class FMIndex:
    """Full-text index of a sequence of small whole numbers."""

    def __init__(self, symbols: np.ndarray, size: int, sampled_every: int = SAMPLED_EVERY):
        symbols = np.append(symbols + 1, 0)  # 0 ends the sequence and sorts first
        order = _suffix_array(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size + 1))))
        self.ranks = WaveletMatrix(self.last, int(size).bit_length())
        self.sampled = order % sampled_every == 0
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each pattern; patterns are aligned right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for step in range(patterns.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbol = patterns[live, -1 - step] + 1
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the sequence where the suffix of each row starts."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[walking]]
            rows[walking] = self.before[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.samples[self.sample_number[rows]] + steps


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by sorting on prefixes of doubling length until no two are equal."""
    rank, length = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        key = rank * (len(rank) + int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = steps
        if steps[-1] == len(rank) - 1:
            return order
        length *= 2


@dataclass(frozen=True)
class Passages:
    """The distinct passages of a benchmark: word numbers aligned right, and the items they are in."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @staticmethod
    def of(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Passages:
        block = next(blocks(pa.array([text for _, text in items], pa.large_string()), 2**62), None)
        if block is None:
            return Passages(np.zeros(0, np.uint64), np.zeros((0, window), np.int64), np.zeros(0, np.int64), [])
        hashes, starts, _ = _words(block)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        bounds = np.searchsorted(starts, block.bounds)
        found: dict[tuple[int, ...], set[str]] = {}
        for (item, _), first, last in zip(items, bounds, bounds[1:]):
            own = numbers[first:last].tolist()
            for at in range(max(len(own) - window, 0) + 1 if own else 0):
                found.setdefault(tuple(own[at:at + window]), set()).update([] if item is None else [item])
        patterns = np.zeros((len(found), window), np.int64)
        for row, words in zip(patterns, found):
            row[window - len(words):] = words
        return Passages(vocabulary, patterns, np.array([len(w) for w in found], np.int64),
                        [sorted(i) for i in found.values()])


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[block.data]
    starts, ends = runs(LETTER_OR_DIGIT[data], block.bounds)
    return span_hashes(data, starts, ends), starts, ends


def search(block: Block, passages: Passages) -> tuple[np.ndarray, ...]:
    """Find all passages in a block: word starts and ends in bytes, each word's text, the hit words,
    and the occurrences as (text, passage)."""
    hashes, starts, ends = _words(block)
    text = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds)))
    hit, none = np.zeros(len(hashes) + 1, np.int64), np.zeros(0, np.int64)
    if len(passages.lengths) and len(hashes):
        number = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
        known = (passages.vocabulary[number] == hashes).astype(np.uint8)
        first, last = runs(known, np.searchsorted(starts, block.bounds))
        long = last - first >= passages.lengths.min()
        first, last = first[long], last[long]
        if len(first):
            # Stretches of benchmark words, each followed by a separator that no passage holds.
            size = last - first + 1
            at = np.repeat(first - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            symbols = number[np.minimum(at, len(number) - 1)]
            symbols[np.cumsum(size) - 1] = len(passages.vocabulary)
            index = FMIndex(symbols, len(passages.vocabulary) + 1)
            low, high = index.ranges(passages.patterns, passages.lengths)
            count = high - low
            passage = np.repeat(np.arange(len(count)), count)
            rows = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            place = at[index.locate(rows)]
            np.add.at(hit, place, 1)
            np.add.at(hit, place + passages.lengths[passage], -1)
            return starts, ends, text, np.cumsum(hit)[:-1] > 0, text[place], passage
    return starts, ends, text, hit[:-1] > 0, none, none


def benchmark_passages(benchmark: DataFrame, key: str = "item_id", text: str = "text",
                       most_bytes: int = 200_000_000) -> Passages:
    """Collect the benchmark's passages for searching.

    A benchmark is a stated query set that doesn't grow with the corpus. Its size is checked before
    it is sent to all executors; a larger one must be searched in several parts.
    """
    rows = benchmark.select(F.col(key).cast("string"), F.col(text))
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark holds {size} bytes of text; search at most {most_bytes} at a time")
    return Passages.of([tuple(row) for row in rows.distinct().collect()])


def contamination(documents: DataFrame, passages: Passages, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: its key, n_words, n_hit (words inside a benchmark passage) and the items found."""
    sent = documents.sparkSession.sparkContext.broadcast(passages)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                _, _, text_of, hit, texts, found = search(block, sent.value)
                items: dict[int, set[str]] = {}
                for i, passage in set(zip(texts.tolist(), found.tolist())):
                    items.setdefault(i, set()).update(sent.value.items[passage])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(block.first, len(block)),
                     pa.array(np.bincount(text_of, minlength=len(block))),
                     pa.array(np.bincount(text_of[hit], minlength=len(block))),
                     pa.array([sorted(items.get(i, ())) for i in range(len(block))], pa.list_(pa.string()))],
                    ["key", "n_words", "n_hit", "items"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(report, f"key {kind}, n_words long, n_hit long, items array<string>")
            .withColumnRenamed("key", key))


def remove_passages(documents: DataFrame, passages: Passages, text: str = "text") -> DataFrame:
    """Cut every run of hit words out of the texts, from its first word to its last."""
    sent = documents.sparkSession.sparkContext.broadcast(passages)

    @F.arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        cleaned = []
        for block in blocks(texts):
            starts, ends, text_of, hit, _, _ = search(block, sent.value)
            first, last = runs(hit.astype(np.uint8), np.searchsorted(text_of, np.arange(len(block) + 1)))
            spans: dict[int, list[tuple[int, int]]] = {}
            for a, b in zip(first, last):
                spans.setdefault(int(text_of[a]), []).append((starts[a], ends[b - 1]))
            for i in range(len(block)):
                value = texts[block.first + i].as_py()
                if i in spans:
                    at, parts = block.bounds[i], []
                    for a, b in spans[i]:
                        parts.append(block.data[at:a].tobytes())
                        at = b
                    value = b"".join([*parts, block.data[at:block.bounds[i + 1]].tobytes()]).decode()
                cleaned.append(value)
        return pa.array(cleaned, pa.string())

    return documents.withColumn(text, cut(F.col(text)))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark items that leaked into each document of the corpus.

    Returns doc_id, n_words, n_hit, n_items (items found), items_sha256 (digest of their sorted,
    comma-joined ids) and contaminated. Null texts have no words; a null item id counts as a hit but
    names no item.
    """
    passages = benchmark_passages(spark.read.parquet(f"{root}/benchmark.parquet"))
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), passages)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
