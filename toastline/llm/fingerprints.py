"""Document fingerprints by winnowing.

Every run of `GRAM` bytes of a text is hashed, and of each `WINDOW` neighbouring hashes the smallest
is kept, the rightmost one in a tie, with its place. Two texts that share a passage of at least
GRAM + WINDOW - 1 bytes therefore always share a fingerprint hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from toastline.llm.text_arrays import Block, blocks, gram_hashes, span_hashes

GRAM = 24
WINDOW = 16
BLOCK_BYTES = 1_000_000
_LOW = np.uint64(0xFFFFFFFF)


def winnow(block: Block, gram: int = GRAM, window: int = WINDOW) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, hashes) kept for each text of a block; positions are bytes from the text's start.

    A text shorter than `gram` is one run, an empty text has none.
    """
    size = np.diff(block.bounds)
    hashes = gram_hashes(block.data, gram)
    # The upper half orders by hash, the lower half prefers the later place.
    keys = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    least, reach = keys, 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    kept = []
    for start, length in zip(block.bounds, size):
        grams = length - gram + 1
        if grams >= window:
            found = least[start:start + grams - window + 1]
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif grams > 0:
            found = keys[start:start + grams].min(keepdims=True)
        else:
            whole = slice(start, start + length)
            zero = np.zeros(min(length, 1), np.int64)
            kept.append((zero, span_hashes(block.data[whole], zero, zero + length)))
            continue
        place = (_LOW - (found & _LOW)).astype(np.int64)
        kept.append((place - start, hashes[place]))
    return kept


def fingerprint(text: Column) -> Column:
    """The kept (position, hash) pairs of a text, in order; null for a null text."""
    @F.arrow_udf("array<struct<position: long, hash: long>>")
    def keep(texts: pa.Array) -> pa.Array:
        kept = [own for block in blocks(texts, BLOCK_BYTES) for own in winnow(block)]
        offsets = np.cumsum([0, *(len(place) for place, _ in kept)])
        place, value = (np.concatenate([np.zeros(0, np.int64), *(own[i].astype(np.int64) for own in kept)])
                        for i in (0, 1))
        pairs = pa.StructArray.from_arrays([pa.array(place), pa.array(value)], ["position", "hash"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)

    return F.when(text.isNotNull(), keep(text))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def with_next(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal texts into partitions by descending key, so that each one's successor stands right behind.

    Returns key, text and rank (0: own row; 1: the first text of the following partition, which only
    serves as successor; 2: no key and no successor), sorted. Each text moves once. After the last
    text comes the first.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    cuts = rows.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or []))[:parts - 1]
    limits = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<long>")
    part = F.coalesce(F.size(F.filter(limits, lambda cut: cut < F.col("key"))), F.lit(0))
    # One row per partition reaches the driver: the largest key there.
    largest = [(r["part"], r["top"]) for r in rows.where("key is not null").groupBy(part.alias("part"))
               .agg(F.max("key").alias("top")).orderBy("part").collect()]
    follows = [(top, largest[(i + 1) % len(largest)][0]) for i, (_, top) in enumerate(largest)]
    extra = F.array().cast("array<struct<part:int,rank:int>>")
    if follows:
        target = F.create_map(*[F.lit(x) for pair in follows for x in pair])[F.col("key")]
        extra = F.when(target.isNotNull(), F.array(F.struct(target.alias("part"), F.lit(1).alias("rank")))).otherwise(extra)
    own = F.array(F.struct(part.alias("part"), F.when(F.col("key").isNull(), 2).otherwise(0).alias("rank")))
    return (rows.withColumn("to", F.explode(F.concat(own, extra)))
            .select("key", "text", "to.part", "to.rank").repartitionById(parts, "part")
            .sortWithinPartitions("rank", F.desc("key"), "text").select("key", "text", "rank"))


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited version of it and its successor, and compare them.

    The edited version replaces the last third of the characters by as many from the start of the
    next text in descending key order.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            size = 0
            for row in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), batch["rank"].to_pylist()):
                held.append((row[0], row[1] or "", row[2]))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield report(held)
                    held, size = held[-1:], 0
            if len(held) > 1:
                yield report(held)
                held = held[-1:]
        if held and held[0][2] == 2:
            yield report([*held, (None, "", 1)])

    def report(rows: list[tuple]) -> pa.RecordBatch:
        pairs = [(k, t, after if rank == 0 else "") for (k, t, rank), (_, after, _) in zip(rows, rows[1:]) if rank != 1]
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for _, t, after in pairs]
        texts = dict.fromkeys([x for _, t, after in pairs for x in (t, after)] + edited)
        for value, (place, hashes) in zip(texts, (own for block in blocks(pa.array(texts.keys(), pa.string()), BLOCK_BYTES)
                                                  for own in winnow(block))):
            name = hashlib.blake2b(place.tobytes() + hashes.tobytes(), digest_size=16).hexdigest()
            texts[value] = name, np.unique(hashes)
        own, changed, after = ([texts[x] for x in column] for column in ([t for _, t, _ in pairs], edited, [a for *_, a in pairs]))
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, *_ in pairs], key_type), pa.array([len(t) for _, t, _ in pairs], pa.int64()),
             pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
             pa.array([name for name, _ in own], pa.string()), pa.array([name for name, _ in changed], pa.string()),
             pa.array([likeness(a[1], b[1]) for a, b in zip(own, changed)], pa.float64()),
             pa.array([likeness(a[1], b[1]) for a, b in zip(own, after)], pa.float64())],
            ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    key_type = to_arrow_type(documents.schema[key].dataType)
    return (with_next(documents, key, text)
            .mapInArrow(compare, f"key {documents.schema[key].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                 "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("key", key))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint the corpus and show how well fingerprints tell an edited copy from another text.

    Returns doc_id, n_chars, edited_sha256 (digest of the edited text), fingerprint and
    edited_fingerprint (digests of the kept hashes and places), near_edited and near_next (likeness
    of the text's fingerprint to that of its edited version and of the next document). A null text
    counts as empty.
    """
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
