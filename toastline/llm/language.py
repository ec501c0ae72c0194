"""Language identification by cross-parsing against suffix automata of labelled text.

For each language a suffix automaton is built over a sample of its text. A new text is cut greedily
into the longest phrases that occur in the sample; the language that needs the fewest phrases for its
length wins. Texts are parsed as many short lanes side by side, so each step is a table lookup for a
whole block of texts.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.llm.text_arrays import LOWER, blocks

UNKNOWN = "und"
LANE = 256
SAMPLE_TEXTS = 1_000
PASSAGE = 600
SAMPLE_BYTES = 40_000

# Letters of any script keep their bytes, ASCII letters in lower case; the rest separates words.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts exactly the substrings of `text`."""
    moves, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


@functools.lru_cache(maxsize=64)
def _parser(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each byte, and the table of moves by state and symbol.

    A negative entry ends a phrase: its complement is the state after starting the next phrase with
    the same symbol. Symbol 0 pads lanes and leads to the start without ending a phrase; symbol 1
    stands for bytes that the sample lacks, each a phrase of its own.
    """
    used = sorted(set(sample))
    symbol = np.ones(256, np.uint8 if len(used) < 254 else np.uint16)
    symbol[used] = np.arange(2, len(used) + 2)
    moves = suffix_automaton(sample)
    table = np.empty((len(moves), len(used) + 2), np.int32)
    table[:] = -1
    for byte, state in moves[0].items():
        table[:, symbol[byte]] = ~state
    table[:, 0] = 0
    for state, own in enumerate(moves):
        for byte, target in own.items():
            table[state, symbol[byte]] = target
    return symbol, table


def phrases(lanes: np.ndarray, sample: bytes) -> np.ndarray:
    """Phrases that end in each lane; `lanes` has a row per step, padded with symbol code 256."""
    symbol, table = _parser(sample)
    code = np.append(symbol, 0)
    width, flat = table.shape[1], table.ravel()
    state, count = np.zeros(lanes.shape[1], np.int32), np.zeros(lanes.shape[1], np.int32)
    for step in lanes:
        move = flat[state * width + code[step]]
        ended = move >> 31
        count -= ended
        state = move ^ ended
    return count


@dataclass(frozen=True)
class LanguageModel:
    """A sample of text for each known language."""

    samples: dict[str, bytes]

    def predict(self, text: Column) -> Column:
        """(lang, score) of each whole text; score is the winner's saving over the runner-up, 0 to 1.

        A text that is null or has no letter gets `und` and 0, as does every text if no language is
        known. With a single known language all other texts get it, with score 1.
        """
        languages, samples = list(self.samples), list(self.samples.values())

        @F.arrow_udf("struct<lang: string, score: double>")
        def parse(texts: pa.Array) -> pa.Array:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for block in blocks(texts):
                size = np.diff(block.bounds)
                count = -(-size // LANE)
                text_of = np.repeat(np.arange(len(block)), count)
                start = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * LANE
                start += block.bounds[text_of]
                # Bytes of all lanes, padded past the end of their text.
                data = np.append(_LETTERS[block.data], 0).astype(np.uint16)
                place = start + np.arange(LANE)[:, None]
                lanes = np.where(place < block.bounds[text_of + 1], data[np.minimum(place, len(data) - 1)], 256)
                cost = np.array([np.bincount(text_of, phrases(lanes, sample), len(block)) for sample in samples]) + 1
                order = np.sort(cost, axis=0)
                best.append(cost.argmin(axis=0))
                score.append(1 - order[0] / order[1] if len(samples) > 1 else np.ones(len(block)))
            return pa.StructArray.from_arrays(
                [pa.array(languages).take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))],
                ["lang", "score"])

        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(text.rlike(r"\p{L}"), parse(text)).otherwise(unknown) if languages else unknown


def learn_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Sample text for each language that labels at least one text with a letter.

    Texts come in the order of a hash of their key, at most `SAMPLE_TEXTS` per language. Each gives one
    passage of up to `PASSAGE` characters, whose place in the text the hash decides as well, until the
    language has `SAMPLE_BYTES`. So every part of a text is learned from, whatever the size of the corpus.
    """
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    by_hash = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    chosen = (labelled.select(key, lang).withColumn("_nth", F.row_number().over(by_hash))
              .where(F.col("_nth") <= SAMPLE_TEXTS).select(F.col(key).alias("_key"), "_nth"))
    place = F.pmod(F.xxhash64(key, "_nth"), F.greatest(F.length(text) - PASSAGE, F.lit(0)) + 1).cast("int")
    # SAMPLE_TEXTS keys per language, so always small enough to broadcast.
    rows = (labelled.join(F.broadcast(chosen), F.col(key) == F.col("_key"))
            .select(lang, "_nth", F.substring(text, place + 1, F.lit(PASSAGE)).alias("part")).collect())
    parts: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r[lang], r["_nth"])):
        if len(so_far := parts.get(row[lang], b"")) < SAMPLE_BYTES:
            parts[row[lang]] = so_far + b" " * bool(so_far) + row["part"].encode()
    return LanguageModel({name: _LETTERS[np.frombuffer(own[:SAMPLE_BYTES], np.uint8)].tobytes()
                          for name, own in parts.items()})


def held_out(key: Column) -> Column:
    """Rows that take no part in learning: crc32 of the key as text leaves 1 when divided by 3."""
    return F.crc32(key.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document of the corpus from its text alone.

    Returns doc_id, held_out, lang_pred (`und` for a text without letters) and score (0 to 1).
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.predict(F.col("text")).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score"))
