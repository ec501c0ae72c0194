"""Searches over vectors and texts against brute force, on small rows with odd ones among them."""

import collections
import math
import re

import numpy as np
from pyspark.sql import functions as F

from toastline.llm import hard_negatives as negatives
from toastline.llm import neighbours, retrieval

VECTORS = "vec_id long, embedding array<float>, label int, key string, rank int, score double"


def _vectors(spark, count=900, width=12, seed=3):
    """Random directions, a group of equal vectors that holds a third of the rows, and unusable rows."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(count, width)).astype(np.float32)
    rows[::3] = rows[0]
    labels = draw.integers(0, 4, count)
    odd = [(-1, None, 1), (-2, [0.0] * width, 1), (-20, [float("nan")] * width, 2), (-40, [None] * width, 1),
           (-60, [], 1), (-100, [float("inf")] + [1.0] * (width - 1), 1), (None, [1.0] * width, 1)]
    table = [(i, row.tolist(), int(label), "x", 1, 0.5) for i, (row, label) in enumerate(zip(rows, labels))]
    table += [(*row, None, None, None) for row in odd]
    return spark.createDataFrame(table, VECTORS), rows.astype(np.float64), labels


def test_neighbours_match_brute_force(spark):
    table, rows, _ = _vectors(spark)
    found = neighbours.permutation_index(table).search(table.where("vec_id % 20 = 0"), 10, "vec_id", "embedding").collect()
    got = collections.defaultdict(dict)
    for row in found:
        got[row["query_id"]][row["rank"]] = (row["key"], row["score"])
    assert sorted(got) == list(range(0, 900, 20))
    hits = 0
    for query, ranked in got.items():
        scores = (rows * rows[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:10]
        assert sorted(ranked) == list(range(1, 11))
        assert all(abs(score - scores[key]) < 1e-9 for key, score in ranked.values())
        hits += len({key for key, _ in ranked.values()} & set(best))
        if query % 3 == 0:  # equal vectors are ranked by key, although they fill whole blocks
            assert [ranked[i][0] for i in range(1, 11)] == best
    assert hits >= 0.9 * 10 * len(got)


def test_neighbours_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(20, [1.0, 2.0]), (40, [2.0]), (41, [0.0, 1.0])], "vec_id long, embedding array<double>")
    index = neighbours.permutation_index(few)
    found = {(r["query_id"], r["rank"]): (r["key"], r["score"]) for r in
             index.search(few.where("vec_id % 20 = 0"), 5, "vec_id", "embedding").collect()}
    assert found == {(20, 1): (40, 2.0), (20, 2): (41, 2.0), (40, 1): (20, 2.0), (40, 2): (41, 0.0)}
    none = few.where("vec_id < 0")
    assert index.search(none, 5, "vec_id", "embedding").count() == 0
    assert neighbours.permutation_index(none).search(few, 5, "vec_id", "embedding").count() == 0


def test_footrule_counts_missing_pivots_as_farthest():
    near = np.array([[0, 1], [1, 0], [2, 3]])
    assert neighbours.InvertedFiles(near, 4).footrule(np.array([0, 1])).tolist() == [0, 2, 4]


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    for name, size in (("BLOCK", 64), ("ANCHORS", 7), ("ZONES", 5)):
        monkeypatch.setattr(negatives, name, size)
    table, rows, labels = _vectors(spark)
    whole = np.floor(256 * rows).astype(np.int64)
    expected = []
    for anchor in range(0, len(rows), 50):
        scores = whole @ whole[anchor]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            top = scores[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 30 * top <= 100 * scores[i] <= 90 * top][:10]
            expected += [(anchor, positive, nth, i, top, scores[i]) for nth, i in enumerate(hard, 1)]
    got = negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert negatives.hard_negatives(table.where("vec_id is null"), F.lit(True)).count() == 0


def test_few_positives_and_negative_scores(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [-1.0, 0.5], 1), (2, [0.5, 0.5], 2), (3, [0.9, 0.0], 1)],
                                  "vec_id long, embedding array<double>, label int")
    got = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in got] == [(0, 3, 1, 2, 230 * 256, 128 * 256)]


def test_curve_visits_neighbouring_cells():
    for width, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * width), axis=-1).reshape(-1, width)
        keys = negatives.hilbert_keys(cells, bits)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_zones_bound_all_scores():
    draw = np.random.default_rng(5)
    block, anchors = draw.integers(-50, 50, (40, 6)), draw.integers(-50, 50, (9, 6))
    low, high = negatives.bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (low <= scores).all() and (scores <= high).all()


def test_anchors_read_only_blocks_that_can_matter(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    rows = spark.createDataFrame([(i, 0, [100 if i < 64 else -100, i % 8], i == 0) for i in range(128)],
                                 "key long, label long, vector array<long>, anchor boolean")
    zoned = negatives.ZonedVectors(rows)
    read = zoned.reads(zoned.grouped(zoned.anchors(5))).first()["reads"]
    zones = {row["block"]: row["zone"] for row in zoned.blocks.collect()}
    assert read and all(zones[block][2] == 100 for block in read) and len(read) < len(zones)


WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return collections.Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranking(documents, items, results):
    counted = [(key, _terms(text)) for key, text in documents]
    filled = sum(1 for _, terms in counted if terms)
    total = sum(sum(terms.values()) for _, terms in counted)
    holding = collections.Counter(term for _, terms in counted for term in terms)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(_terms(text))
    for item, wanted in asked.items():
        scores = []
        for key, terms in counted:
            length = 10 + 90 * sum(terms.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                        * (10**9 * terms[term] // (1000 * terms[term] + 8 * length)) for term in wanted & set(terms))
            if score > 0 and key is not None:
                scores.append((-score, key))
        yield from ((item, nth, key, -score) for nth, (score, key) in enumerate(sorted(scores)[:results], 1))


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "CELLS", 50)
    draw = np.random.default_rng(11)
    words = ["Über", "der", "die", "tea", "TEA", "x1", "night", "café", "rain", "9"] + [f"w{i}" for i in range(40)]
    documents = [(i, " ".join(draw.choice(words, draw.integers(0, 60)))) for i in range(150)]
    documents += [(150 + i, "tea rain tea") for i in range(30)]  # equal texts: ties by key
    documents += [(500, None), (501, ""), (502, "-- !"), (None, "tea rain"), (503, "night " * 50_000)]
    items = [("a", "Tea, rain and night!"), ("b", "w1 w2 w3 über"), ("b", "w4"), ("c", None), ("d", "unknown"), (None, "café")]
    table = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, item string, score int")
    asked = spark.createDataFrame(items + items[:1], "item_id string, text string")
    expected = sorted(_ranking(documents, items, 10), key=repr)
    for index_bytes in (10**6, 20):  # in one pass and in several
        found = retrieval.search_documents(table, asked, index_bytes=index_bytes).collect()
        assert sorted(map(tuple, found), key=repr) == expected
    assert retrieval.search_documents(table.where("doc_id < 0"), asked).count() == 0
    assert retrieval.search_documents(table, asked.where("item_id = 'z'")).count() == 0
