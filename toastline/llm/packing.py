"""Packing of tokenized documents into training sequences of fixed capacity.

Sequences are filled by minimum bin slack: the longest piece left opens a sequence, and a subset-sum
search over the available lengths, kept as a bit set, finds the combination that fills it best. Only
the number of pieces per length matters for that choice, and there are never more lengths than the
capacity. So the plan is made on a histogram of bounded size, each combination is taken as often as
the counts allow, and the pieces find their places in parallel by length and rank.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.llm.text_arrays import releasing
from toastline.session import cut_lineage

CAPACITY = 1024
END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# The vocabulary's split rule. Where no two blanks meet, the shorter rule splits alike and faster.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
SPLIT_SINGLE_BLANKS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_TWO_BLANKS = re.compile(r"\s\s")
# The split rule tracks back over every blank of a run, so very long runs are cut out first. A run is one
# piece, but its last blank belongs to what follows. Separators U+001C to U+001F are no blanks here.
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{1000,}+")
_RANK_SHIFT = 44  # ranks stay below 2**44, lengths above them in one sortable number


@functools.cache
def _encoders(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)
                 for name, pattern in (("any", SPLIT), ("single", SPLIT_SINGLE_BLANKS)))


def token_ids(text: str, ranks: bytes) -> list[int]:
    """Token ids of a whole text; a string that names a special token becomes that token."""
    any_blanks, single_blanks = _encoders(ranks)
    if run := LONG_RUN.search(text):
        ids, at = [], 0
        while run:
            ends = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            until = run.end() if ends else run.end() - 1
            ids += token_ids(text[at:run.start()], ranks) + any_blanks.encode_ordinary(text[run.start():until])
            at, run = until, LONG_RUN.search(text, run.end())
        return ids + token_ids(text[at:], ranks)
    return (any_blanks if _TWO_BLANKS.search(text) else single_blanks).encode(text, allowed_special="all")


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END_OF_TEXT,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole documents, end each with `end` and cut those longer than `capacity`.

    Only a document's first piece may be shorter than the capacity. A null text counts as empty.
    Returns per piece the key, piece (from 0), start (the document's ids before it), length and
    ids_crc32, plus task and nth: the piece is the nth of its length that the task wrote.
    """
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    key_type = documents.schema[key].dataType

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, at = [], []
            for i, value in enumerate(batch["text"]):
                ids = np.array([*token_ids(value.as_py() or "", ranks.value), end], np.uint32)
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    length = stop - start
                    at.append(i)
                    rows.append((piece, start, length, zlib.crc32(ids[start:stop].tobytes()), task, seen[length]))
                    seen[length] += 1
            if rows:
                values = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(at)), pa.array(values[0].astype(np.int32)),
                     *map(pa.array, values[1:])],
                    ["key", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(cut, f"key {key_type.simpleString()}, piece int, start long, length long, "
                             "ids_crc32 long, task long, nth long")
            .withColumnRenamed("key", key))


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The longest length left together with the combination that fills its sequence best."""
    longest = max(counts)
    room, reach, steps = capacity - longest, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            steps.append((length, reach))
            reach |= (reach << length) & ((2 << room) - 1)
        if reach >> room & 1:
            break
    chosen, fill = Counter([longest]), reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> fill & 1:
            chosen[length] += 1
            fill -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by length and first rank.

    A row (length, first, copies, offset, sequence) says: from rank `first` on, each sequence from
    number `sequence` on takes `copies` pieces of this length, placed from `offset` on.
    """
    left, taken, sequence, rows = {n: c for n, c in counts.items() if c}, Counter(), 0, []
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, taken[length], copies, offset, sequence))
            taken[length] += copies * times
            offset += copies * length
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and its offset there; sequences have no gaps and no overlap.

    `pieces` comes from `token_pieces` and is stored once, so that ranks stay fixed if a task is
    repeated.
    """
    stored = cut_lineage(pieces, "pieces")
    counted = stored.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counted.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most `capacity` rows reach the driver: one count per length.
    histogram = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    starts = (plan[:, 0] << _RANK_SHIFT) | plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        _, first, copies, offset, sequence = plan[np.searchsorted(starts, (length << _RANK_SHIFT) | rank, "right") - 1].T
        turn, slot = np.divmod(rank - first, copies)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + slot * length)],
                                          ["sequence_id", "offset"])

    placed = stored.join(bases, ["length", "task"]).withColumn("_place", place("length", F.col("base") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "_place.*")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most 1024 tokens."""
    return pack(token_pieces(documents, vocabulary_path()))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document of the corpus in training sequences of 1024 tokens, with few left unfilled.

    Returns per piece of a document: doc_id, piece, start, length, ids_crc32 (of its token ids as
    little-endian 32-bit numbers), sequence_id and offset.
    """
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
