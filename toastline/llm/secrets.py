"""Scan of texts for secrets, with Spark SQL functions only.

Two kinds of finding are reported with their place in the text: strings of a known form (assigned
passwords and tokens, access keys, long hexadecimal strings), and strings of any form whose
characters look random. For the latter a window slides over every long candidate string; the counts
of its characters, and from them its Shannon entropy, are updated as one character enters and one
leaves. Known harmless strings are suppressed by an allow-list of patterns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
SHORTEST_ASSIGNED = 6

WINDOW = 20
PIECE = 1000  # windows examined together
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Bits per character that a window must reach, by the class of its candidate. Random windows of 20
# characters average 3.4 bits in hexadecimal and 3.9 bits or more in letters and digits.
CLASSES = (("hex", r"^[0-9a-fA-F]+$", 3.0), ("mixed", r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.6))
# Strings that look random but are not secret: version 4 identifiers, paths, and names that join words.
IDENTIFIER = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# Words of a path or name are letters with up to four digits after them. Each pair of patterns says what
# such a string must hold and what it can't hold; neither repeats a group, so length doesn't matter.
JOINED_WORDS = ((r"[A-Za-z0-9]/", r"[_=+-]|//|^/?[0-9]|[0-9][A-Za-z]|[0-9]{5}|/[0-9]{1,4}/"),
                (r"[_=-]", r"^[0-9_=-]|[+/]|[0-9][A-Za-z]|[0-9]{5}|[_=-][0-9]{1,4}[_=-]"))


KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of a pattern's matches, leftmost first, in code points; null without any match.

    The pieces between the matches come from splitting the text by the same pattern, so places are
    running sums of lengths.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.array().cast(SPANS).alias("spans"), F.lit(0).alias("at"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"))
        spans = F.concat(state["spans"], F.array(span))
        if keep is not None:
            spans = F.when(keep(pair["found"]), spans).otherwise(state["spans"])
        return F.struct(spans.alias("spans"), end.alias("at"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["spans"]))


def _gain(character: Column, text: Column, window: int) -> Column:
    """By how much one more `character` raises the sum of c * log2(c) over the counts in `text`."""
    raised = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    gains = F.array(*[F.lit(after - before) for before, after in zip(raised, raised[1:])])
    return F.get(gains, F.length(text) - F.length(F.replace(text, character, F.lit(""))))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of an ASCII string.

    The state holds the window's characters and the sum of c * log2(c) over their counts; each step
    changes the two counts that the window's move touches.
    """
    state = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))

    def step(state: Column, character: Column) -> Column:
        inside = state["inside"]
        full = F.length(inside) == window
        rest = F.when(full, F.substring(inside, 2, window)).otherwise(inside)
        total = (state["total"] + _gain(character, rest, window)
                 - F.when(full, _gain(F.left(inside, F.lit(1)), rest, window)).otherwise(0.0))
        # A sum is complete once the window is; it is compared in the step after.
        least = F.when(full, F.least(state["least"], state["total"])).otherwise(state["least"])
        return F.struct(F.concat(rest, character).alias("inside"), total.alias("total"), least.alias("least"))

    return F.aggregate(F.split(value, ""), state, step, lambda s: F.log2(F.lit(float(window))) - F.when(
        F.length(s["inside"]) == window, F.least(s["least"], s["total"])).otherwise(s["least"]) / window)


def is_allowed(value: Column) -> Column:
    """True for strings of a harmless form, however long."""
    allowed = value.rlike(IDENTIFIER)
    for needed, barred in JOINED_WORDS:
        allowed = allowed | (value.rlike(needed) & ~value.rlike(barred))
    return allowed


def _looks_random(value: Column) -> Column:
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    # Pieces overlap, so that each window lies in one; the search ends with the first random piece.
    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - WINDOW + 1, F.lit(1)), F.lit(PIECE))
    random = F.exists(starts, lambda at: window_entropy(F.substring(value, at, F.lit(PIECE + WINDOW - 1))) >= limit)
    return F.when(limit.isNull() | is_allowed(value), False).otherwise(random)


def scan_secrets(documents: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add a column with every finding in a text: an array of (start, rank, kind, end), in order of place.

    Kinds are assign, access, hex and random; places are code points, the end exclusive. A random
    string inside another finding is not reported again. Null and empty texts have no findings. An
    existing column named as `into` is replaced.
    """
    def long_enough(found: Column) -> Column:
        return F.length(F.regexp_extract(found, ASSIGNED, 2)) >= SHORTEST_ASSIGNED

    value = F.col(text)
    kinds = (_matches(value, ASSIGNED, "assign", long_enough), _matches(value, ACCESS_KEY, "access"),
             _matches(value, HEXADECIMAL, "hex"), _matches(value, CANDIDATE, "random", _looks_random))
    none = F.array().cast(SPANS)
    known = F.concat(*[F.coalesce(spans, none) for spans in kinds[:3]])

    def is_new(span: Column) -> Column:
        return ~F.exists(known, lambda k: (k["start"] <= span["start"]) & (k["end"] >= span["end"]))

    added = F.filter(F.coalesce(kinds[3], none), is_new)
    return documents.withColumn(into, F.array_sort(F.concat(known, added)))


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every finding in the texts by `mark`; all other columns stay as they are."""
    value, spans = F.col(text), F.col("_secrets")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(value, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark)))
            .otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"))

    cleaned = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                          lambda s: F.concat(s["out"], F.substring(value, s["at"] + 1, F.length(value))))
    return (scan_secrets(documents, text, "_secrets")
            .withColumn(text, F.when(F.size(spans) > 0, cleaned).otherwise(value)).drop("_secrets"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Report the secrets in every document of the corpus.

    Returns doc_id, n_assign, n_access and n_hex (findings of known form), base_sha256 (digest of
    those findings) and spans (all findings as kind:start:end, comma-joined).
    """
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
