"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

A text's features are the distinct hashed n-grams and skip-grams of its words. Training visits the
texts one by one; every coordinate has its own learning rate and an L1 term keeps most weights at
exactly zero, so the finished model is a short list of (feature, weight) pairs that any cluster can
broadcast. Scoring is the sparse dot product of a text's features with those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toastline.llm.text_arrays import WORDS_AND_SYMBOLS, Block, blocks, mix, release_memory, releasing, words


@dataclass(frozen=True)
class NgramModel:
    """What a model reads from a text and how it is trained.

    `pairs` lists the word distances that form two-word features: 1 is a bigram, 2 and more are
    skip-grams. `sample` bounds the labelled texts used for training, and so the training task.
    """

    pairs: tuple[int, ...] = (1,)
    lower: bool = True
    bits: int = 20
    sample: int = 16_000
    epochs: int = 3
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    label_weights: tuple[float, float] = (1.0, 1.0)

    def features(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(text number, feature) of every n-gram in a block, in no order, repeats included."""
        hashes, bounds = words(block, WORDS_AND_SYMBOLS, self.lower)
        text = np.repeat(np.arange(len(block)), np.diff(bounds))
        texts, found = [text], [hashes]
        for distance in self.pairs:
            same = text[distance:] == text[:-distance]
            texts.append(text[distance:][same])
            found.append(mix(hashes[:-distance][same] * np.uint64(2 * distance + 1) + hashes[distance:][same]))
        return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - self.bits)).astype(np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray, model: NgramModel) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, features and weights learned from each row's distinct features and its 0/1 label."""
    size = 1 << model.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias
    order = np.random.default_rng(7)

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        w = -(zs - np.sign(zs) * model.l1) / ((model.beta + np.sqrt(n[at])) / model.alpha + model.l2)
        w[np.abs(zs) <= model.l1] = 0
        return w

    for _ in range(model.epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], size)  # one at a time: a second copy of all rows would double the memory
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            g *= model.label_weights[labels[i]]
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / model.alpha * w
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w[:-1])
    return float(w[-1]), kept, w[kept]


def _feature_lists(model: NgramModel, texts: pa.Array) -> Iterator[list[np.ndarray]]:
    for block in blocks(texts):
        text, feature = model.features(block)
        both = np.unique((text << model.bits) | feature)
        cuts = np.searchsorted(both >> model.bits, np.arange(1, len(block)))
        yield np.split((both & ((1 << model.bits) - 1)).astype(np.int32), cuts)


@dataclass(frozen=True)
class Weights:
    """A trained model: the few features with a non-zero weight, and the bias."""

    model: NgramModel
    bias: float
    features: np.ndarray
    values: np.ndarray

    def probability(self, text: Column) -> Column:
        """Probability of label 1 for each whole text; null and empty texts get the bias alone."""
        model, bias, features, values = self.model, self.bias, self.features, self.values

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            table = np.zeros(1 << model.bits, np.float32)
            table[features] = values
            sums = [np.zeros(0)]
            for block in blocks(texts):
                text, feature = model.features(block)
                heavy = table[feature] != 0
                both = np.unique((text[heavy] << model.bits) | feature[heavy])
                weight = table[both & ((1 << model.bits) - 1)]
                sums.append(np.bincount(both >> model.bits, weight, len(block)))
            release_memory()
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + bias, -35, 35))))

        return score(text)


def train(texts: DataFrame, labels: DataFrame, label: str, model: NgramModel,
          key: str = "doc_id", text: str = "text") -> Weights:
    """Learn `label` (0 or 1) of `labels` from the texts with the same key.

    At most `model.sample` labelled rows are used, chosen by a hash of their key, so the one
    training task stays the same size for any corpus. Rows without a label are ignored; without
    any usable row every text scores 0.5.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(model.sample))
    # The sample holds at most model.sample keys, so it is always small enough to broadcast.
    examples = (texts.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                .join(F.broadcast(chosen), "_key").select("_key", "_text", "_label"))

    @releasing
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for lists in _feature_lists(model, batch["_text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["_order"].slice(at, len(lists)), batch["_label"].slice(at, len(lists)),
                     pa.array(lists, pa.list_(pa.int32()))], ["_order", "_label", "features"])
                at += len(lists)

    @releasing
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, targets, rows = [], [], []
        for batch in batches:
            order += batch["_order"].to_pylist()
            targets += batch["_label"].to_pylist()
            rows += [row.values.to_numpy() for row in batch["features"]]
        if not rows:
            return
        by_key = np.argsort(np.array(order, np.int64), kind="stable")
        bias, features, values = fit([rows[i] for i in by_key], np.array(targets)[by_key], model)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(features, -1), pa.int64()),
                                          pa.array(np.append(values, bias))], ["feature", "weight"])

    learned = (examples.select(F.xxhash64("_key").alias("_order"), "_text", "_label")
               .mapInArrow(extract, "_order long, _label int, features array<int>")
               .repartition(1).mapInArrow(learn, "feature long, weight double").toArrow())
    features, values = (learned[name].to_numpy() for name in ("feature", "weight"))
    bias = float(values[features < 0].sum())
    return Weights(model, bias, features[features >= 0], values[features >= 0])


def training_rows(labels: DataFrame, key: str = "doc_id", folds: int = 5) -> DataFrame:
    """Labels outside the held-out fold: those whose crc32(key as text) is not a multiple of `folds`."""
    return labels.where(~held_out(F.col(key), folds))


def held_out(key: Column, folds: int = 5) -> Column:
    return F.crc32(key.cast("string")) % folds == 0
