"""Near-duplicate documents: MinHash candidates by fast similarity sketching, then exact verification.

A text is the set of its five-word shingles. Texts with equal sets form one class, and one text stands
for the class from then on. Its sketch has one coordinate per bin; in each round every shingle is
hashed into some bin, and rounds go on until all bins are filled, at the latest by rounds in which
every shingle visits the same bin. Bands of coordinates propose which texts could be alike. Proposals
join texts to clusters, never to pairs. The texts of a cluster then meet in units of bounded size,
where all their full sets are compared at once by a matrix product, and only a spanning set of the
confirmed links leaves the task.

A cluster too large for one unit is cut into parts that each meet alone, together with a few texts that
all parts share. Copies of one text are linked by then. Only texts that share a band with a text of
another group are compared further, so work grows with the cluster and not with its square.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from toastline.llm.text_arrays import NOT_BLANK, Block, blocks, grams, mix, releasing, words
from toastline.operators.graph import connected_components
from toastline.session import cut_lineage

SHINGLE = 5
# How often the bands may miss a pair that is just similar enough.
MISSED = 3e-7
# A unit compares at most two parts of a cluster, each of about this many texts and shingles.
PART_TEXTS, PART_SHINGLES = 1_024, 1_000_000
# Share of a part's size that the texts common to all parts of its cluster add to it.
COMMON = 1 / 8
COLUMNS, ROWS = 1_024, 256


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, if any."""
    hashes, bounds = words(block, NOT_BLANK)
    shingles, cuts = grams(hashes, bounds, SHINGLE)
    sets = []
    for i in range(len(block)):
        own = hashes[bounds[i]:bounds[i + 1]]
        if 0 < len(own) < SHINGLE:
            sets.append(grams(own, np.array([0, len(own)]), len(own))[0])
        else:
            sets.append(np.unique(shingles[cuts[i]:cuts[i + 1]]))
    return sets


def banding(percent: int) -> tuple[int, int]:
    """Number of bands, and coordinates in each, that find pairs of at least this similarity.

    A band has up to six coordinates, as long as it proposes a pair at the limit in three of ten cases.
    """
    alike = min(percent, 99) / 100
    rows = max([1, *(n for n in range(2, 7) if alike**n > 0.3)])
    return math.ceil(math.log(MISSED) / math.log(1 - alike**rows)), rows


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketch of each set, a row of `size` numbers; an empty set keeps the maximum.

    Two sets agree in a coordinate with the probability of their Jaccard similarity.
    """
    empty = np.uint64(2**64 - 1)
    flat = np.full(len(sets) * size, empty)
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(values):
            break
        hashed = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else turn - size
        np.minimum.at(flat, owner * size + np.asarray(place, np.int64),
                      np.uint64(turn << 32) | (hashed & np.uint64(0xFFFFFFFF)))
        if turn < 8 or turn % 8 == 0:
            open_ = (flat.reshape(-1, size) == empty).any(axis=1)[owner]
            values, owner = values[open_], owner[open_]
    return flat.reshape(-1, size)


def _sketched(documents: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """Per text: key, n_shingles, set_id (digest of the set; null without shingles) and band hashes."""
    n_bands, n_rows = banding(percent)

    @releasing
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                sets = shingle_sets(block)
                rows = sketches(sets, n_bands * n_rows).reshape(len(block), n_bands, n_rows)
                bands = np.arange(n_bands, dtype=np.uint64)[None, :]
                for i in range(n_rows):
                    bands = mix(bands * np.uint64(31) + rows[:, :, i])
                bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().astype(np.int64)), n_bands)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(block.first, len(block)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                               for s in sets], pa.binary()),
                     bands.cast(pa.list_(pa.int64()))], ["key", "n_shingles", "set_id", "bands"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(sketch, f"key {kind}, n_shingles long, set_id binary, bands array<long>"))


def _places(common: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where the values of one sorted array stand in another, for those that do."""
    place = np.searchsorted(common, own)
    found = place < len(common)
    found[found] = common[place[found]] == own[found]
    return place[found].astype(np.int32)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, first of i's group) that join exactly the sets connected by similar pairs.

    Two sets are similar if 100 * intersection >= percent * union.
    """
    size = np.array([len(s) for s in sets])
    # Only shingles of several sets matter; they get small numbers before anything is laid out.
    values = np.sort(np.concatenate(sets))
    common = np.unique(values[1:][values[1:] == values[:-1]])
    del values
    columns = [_places(common, own) for own in sets]
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(own) for own in columns])
    column = np.concatenate(columns)
    del columns
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    del order
    shared = np.zeros((len(sets), len(sets)), np.float32)  # counts below 2**24, which it holds exactly
    parts = [slice(first, first + ROWS) for first in range(0, len(sets), ROWS)]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        present = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        present[row[here], column[here] - first] = 1
        for part in parts:
            shared[part] += present[part] @ present.T
    similar = np.concatenate([shared[part].astype(np.int64) * (100 + percent) >= percent * (size[part, None] + size)
                              for part in parts])
    links, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = np.array([start]) if left[start] else np.zeros(0, np.int64)
        left[start] = False
        while len(reached):
            reached = np.flatnonzero(similar[reached].any(axis=0) & left)
            left[reached] = False
            links += [(int(i), start) for i in reached]
    return links


def _confirmed_links(texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts of the same unit, confirmed on their full shingle sets."""
    @releasing
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, keys, sets = None, [], []
        links: list[tuple] = []
        for batch in batches:
            of_unit = batch["unit"].to_pylist()
            names = batch["key"].to_pylist()
            for block in blocks(batch["text"]):
                for i, own in enumerate(shingle_sets(block), block.first):
                    if of_unit[i] != unit:
                        links += [(keys[a], keys[b]) for a, b in spanning_links(sets, percent)] if len(sets) > 1 else []
                        unit, keys, sets = of_unit[i], [], []
                    keys.append(names[i])
                    sets.append(own)
            yield as_batch(links)
            links = []
        if len(sets) > 1:
            yield as_batch([(keys[a], keys[b]) for a, b in spanning_links(sets, percent)])

    def as_batch(links: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], schema)

    schema = pa.schema([(name, to_arrow_type(texts.schema["key"].dataType)) for name in "ab"])
    kind = texts.schema["key"].dataType.simpleString()
    return (texts.repartition("unit").sortWithinPartitions("unit", "key")
            .mapInArrow(confirm, f"a {kind}, b {kind}"))


def _size() -> Column:
    """How many parts the grouped texts (n shingles each) would fill, as a fraction."""
    return F.greatest(F.count("*") / PART_TEXTS, F.sum("n") / PART_SHINGLES)


def _single_parts(members: DataFrame) -> DataFrame:
    """(key, unit): each part of a cluster by itself, with the texts that all its parts share."""
    parts = members.groupBy("cluster").agg(F.ceil(_size()).cast("int").alias("parts"))
    own = F.pmod(F.hash("key"), F.col("parts"))
    common = F.pmod(F.xxhash64("key"), F.ceil(F.col("parts") / COMMON)) == 0
    part = F.explode(F.when(common, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own)))
    return (members.join(parts, "cluster").select("key", "cluster", part.alias("part"))
            .select("key", F.xxhash64("cluster", "part").alias("unit")))


def _part_pairs(members: DataFrame) -> DataFrame:
    """(key, unit): units in which each text meets all texts of its cluster that are in other groups.

    A group that fills half a part or more has parts of its own, which never meet each other. All
    smaller groups of a cluster share parts, and these meet every part.
    """
    groups = members.groupBy("cluster", "group").agg(_size().alias("size"))
    groups = groups.withColumn("own", F.when(F.col("size") >= 0.5, F.col("group")))
    sides = (groups.groupBy("cluster", "own").agg(F.ceil(F.sum("size")).cast("int").alias("parts"))
             .withColumn("side", F.xxhash64("own")))
    a, b = sides.alias("a"), sides.alias("b")
    met = (a.join(b, F.expr("a.cluster = b.cluster and (a.own is null or b.own is not null and a.own < b.own)"))
           .selectExpr("a.cluster", "a.side side_a", "b.side side_b", "b.parts parts_b",
                       "explode(sequence(0, a.parts - 1)) part_a")
           .selectExpr("*", "explode(sequence(0, parts_b - 1)) part_b")
           .where("side_a != side_b or part_a <= part_b")
           .withColumn("unit", F.xxhash64("cluster", "side_a", "part_a", "side_b", "part_b")))
    units = (met.selectExpr("cluster", "side_a side", "part_a part", "unit")
             .union(met.selectExpr("cluster", "side_b", "part_b", "unit")).distinct())
    part = F.pmod(F.when(F.col("own").isNull(), F.hash("group")).otherwise(F.hash("key")), F.col("parts"))
    placed = (members.join(groups.select("cluster", "group", "own"), ["cluster", "group"])
              .withColumn("side", F.xxhash64("own")).join(sides.select("cluster", "side", "parts"), ["cluster", "side"])
              .withColumn("part", part))
    return placed.join(units, ["cluster", "side", "part"]).select("key", "unit")


def _bands_of_groups(classes: DataFrame, grouped: DataFrame) -> DataFrame:
    """(key, group, band): each text meets its group once and is spread over its bands afterwards."""
    return (classes.select("key", "bands").join(grouped.select("key", "group"), "key")
            .select("key", "group", F.explode("bands").alias("band")))


def near_duplicate_groups(documents: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Words are runs of non-blank characters, compared with A-Z in lower case. Returns per row the key,
    n_shingles, component_id (smallest key in the group, its own included) and kept (the row stands
    for its group). Texts without words are linked with nothing. Rows that share a key count as one
    document; rows without a key stay alone and are kept.
    """
    sketched = cut_lineage(_sketched(documents, percent, key, text), "sketches")
    named = sketched.where("key is not null and set_id is not null")
    classes = cut_lineage(named.groupBy("set_id").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"),
                                                      F.first("bands").alias("bands")), "classes")
    banded = classes.select("key", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"))
               .where("first < last"))
    proposed = banded.join(buckets, "band").where("key > first").select("key", "first").distinct()
    clusters = connected_components(proposed, "key", "first")

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    members = cut_lineage(classes.select("key", "n").join(clusters.selectExpr("node key", "component cluster"), "key"),
                          "members")
    # Units grow with the corpus, so they meet the texts by a sort-merge join at every size.
    units = _single_parts(members).hint("merge")
    links = cut_lineage(_confirmed_links(texts.join(units, "key"), percent), "links")
    groups = connected_components(links, "a", "b")

    split = members.groupBy("cluster").agg(_size().alias("size")).where("size > 1").select("cluster")
    grouped = (members.join(split, "cluster").join(groups.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "n", "cluster", F.coalesce("component", "key").alias("group")))
    in_bands = _bands_of_groups(classes, grouped)
    undecided = (in_bands.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low < high").select("band"))
    apart = cut_lineage(grouped.join(in_bands.join(undecided, "band").select("key").distinct(), "key"), "apart")
    if not apart.isEmpty():
        units = _part_pairs(apart).hint("merge")
        more = _confirmed_links(texts.join(units, "key"), percent)
        groups = connected_components(links.union(more), "a", "b")

    found = (sketched.select("key", "n_shingles", "set_id")
             .join(classes.select("set_id", F.col("key").alias("node")), "set_id", "left")
             .join(groups, "node", "left"))
    component = F.coalesce("component", "node", "key")
    return found.select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), component).alias("component_id"),
                        (F.col("key").isNull() | (F.col("key") == component)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    Of rows that repeat both key and text, one is kept; rows without a key are all kept.
    """
    special = cut_lineage(near_duplicate_groups(documents, percent, key, text).where(F.col(key).isNotNull())
                          .groupBy(key).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
                          .where("not kept or rows > 1"), "dropped")
    repeated = (documents.join(special.where("kept").select(key), key, "left_semi").select(documents.columns)
                .dropDuplicates([key, text]))
    return documents.join(special.select(key), key, "left_anti").select(documents.columns).union(repeated)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the corpus into near duplicates: texts whose shingle sets are at least 85% alike.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept.
    """
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
