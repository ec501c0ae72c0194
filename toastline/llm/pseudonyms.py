"""Format-preserving pseudonyms for personal data.

Card numbers, bank accounts, phone and social-security numbers, network addresses, dates and e-mail
addresses are replaced by others of the same form. The replacement is a keyed permutation of all
values of that form, built from a Feistel network: equal values get equal pseudonyms in every
document, different values stay different, and none stays itself. Who holds the key can reverse it.
Numbers and dates are validated first, so order numbers and version strings stay as they are.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

EMAIL = re.compile(r"([A-Za-z0-9][A-Za-z0-9._%+-]*)@((?:[A-Za-z0-9-]+\.)+)([A-Za-z]{2,})")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}\b")
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
# Cards in the groups they are printed in; these are told apart from numbers before and after them.
CARD = re.compile(r"""(?<![\w.+-])(?P<card>
    (?:2[2-7]|[3-6]\d)\d\d([ -]?)\d{4}\2\d{4}\2\d{4}(?:\2\d{3})?
  | 3\d{3}([ -]?)\d{6}\3\d{4,5}
  )(?!\w)(?!\.\d)""", re.VERBOSE)
NUMBER = re.compile(r"""(?<![\w.+-])(?:
    (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4})
  | (?P<card>\d(?:[ -]?\d){12,18})
  | (?P<social>\d{3}-\d{2}-\d{4})
  | (?P<address>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<iso>\d{4}-\d{2}-\d{2})
  | (?P<day_first>\d{2}\.\d{2}\.\d{4})
  | (?P<month_first>\d{2}/\d{2}/\d{4})
  )(?![\w-])(?!\.\d)""", re.VERBOSE)
DATE_FORMS = {"iso": "%Y-%m-%d", "day_first": "%d.%m.%Y", "month_first": "%m/%d/%Y"}


@functools.lru_cache(maxsize=100_000)
def permute(value: int, size: int, key: bytes, form: str) -> int:
    """Another number below `size`: a keyed permutation without fixed points (for size > 1).

    A Feistel network over the next even number of bits gives a permutation P, walked until it lands
    below `size`; the value is moved one step along the cycle that P makes of all numbers.
    """
    half = (max(size - 1, 1).bit_length() + 1) // 2
    mask = (1 << half) - 1

    def scramble(side: int, turn: int) -> int:
        data = f"{form}:{size}:{turn}:{side}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key[:64], digest_size=16).digest()) & mask

    def walk(x: int, turns: range, forward: bool) -> int:
        while True:
            left, right = x >> half, x & mask
            for turn in turns:
                if forward:
                    left, right = right, left ^ scramble(right, turn)
                else:
                    left, right = right ^ scramble(left, turn), left
            x = left << half | right
            if x < size:
                return x

    place = walk(value, range(FEISTEL_ROUNDS - 1, -1, -1), False)
    return walk((place + 1) % size, range(FEISTEL_ROUNDS), True)


def permute_characters(text: str, key: bytes, form: str) -> str:
    """Permute all strings with digits, lower-case and capital letters in the same places."""
    kinds = [next((a for a in ALPHABETS if c in a), None) for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    if size == 1:
        return text
    value, out = permute(value, size, key, form), []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            value, at = divmod(value, len(kind))
            c = kind[at]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """Check digit that completes a card number."""
    digits = [int(c) for c in reversed(payload)]
    return str(-sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10)


def iban_digits(country: str, account: str) -> str:
    """Check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _like(form: str, characters: str) -> str:
    """Put new characters into the places of the old letters and digits."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


def _number(match: re.Match, key: bytes) -> tuple[str, str] | None:
    kind, found = match.lastgroup, match[0]
    digits = re.sub(r"\D", "", found)
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", found)[0]
        return ("phone", code + permute_characters(found[len(code):], key, kind)) if 8 <= len(digits) <= 15 else None
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        payload = permute_characters(digits[:-1], key, kind)
        return "card", _like(found, payload + luhn_digit(payload))
    if kind == "social":
        area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
        if not (0 < area < 900 and area != 666 and group and serial):
            return None
        areas = [a for a in range(1, 900) if a != 666]
        value = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, kind)
        value, serial = divmod(value, 9999)
        area, group = divmod(value, 99)
        return "social", f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"
    if kind == "address":
        parts = [int(p) for p in found.split(".")]
        if max(parts) > 255:
            return None
        return "address", ".".join(map(str, permute(int.from_bytes(parts), 2**32, key, kind).to_bytes(4)))
    try:
        day = datetime.datetime.strptime(found, DATE_FORMS[kind]).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
    return "date", datetime.date.fromordinal(day).strftime(DATE_FORMS[kind])


def _replace(text: str, pattern: re.Pattern, new: Callable[[re.Match], str | None], rest: Callable[[str], str]) -> str:
    """Replace what `new` accepts of the pattern's matches, and apply `rest` to the text between.

    A match may have taken in neighbouring numbers or words. So if it is refused, its parts that end
    before a blank or hyphen are tried, and then the search goes on behind its first blank.
    """
    parts, done, start, refused = [], 0, 0, 0
    while match := pattern.search(text, start):
        first, last = match.span()
        ends = [last, *(i for i in range(last - 1, first, -1) if text[i] in " -")]
        if pattern is IBAN:
            length = IBAN_LENGTHS.get(text[first:first + 2])
            ends.sort(key=lambda end: len(text[first:end].replace(" ", "")) != length)
        for end in ends:
            part = pattern.fullmatch(text, first, end)
            # In long runs of numbers some part always has a valid check digit: only one card is looked for in each.
            if not part or pattern is NUMBER and (first < refused if part.lastgroup == "card" else text[end:end + 1] == "-"):
                continue
            if value := new(part):
                parts += [rest(text[done:first]), value]
                done = start = end
                break
        else:
            blank = text.find(" ", first, last)
            start, refused = (last if blank < 0 else blank), max(refused, last)
    return "".join([*parts, rest(text[done:])])


def pseudonymize_text(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kind of each value replaced."""
    found: list[str] = []

    def email(match: re.Match) -> str:
        found.append("email")
        local, domain, top = match.groups()
        return f"{permute_characters(local, key, 'local')}@{permute_characters(domain, key, 'domain')}{top}"

    def iban(match: re.Match) -> str | None:
        plain = match[0].replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if iban_digits(country, account) != check:
            return None
        found.append("iban")
        account = permute_characters(account, key, country)
        return _like(match[0], country + iban_digits(country, account) + account)

    def number(match: re.Match) -> str | None:
        new = _number(match, key)
        if new is None:
            return None
        found.append(new[0])
        return new[1]

    # New bank accounts, cards and, further on, e-mail addresses are never read again as other numbers.
    text = _replace(text, IBAN, iban, lambda between: _replace(
        between, CARD, number, lambda other: _replace(other, NUMBER, number, str)))
    return (EMAIL.sub(email, text) if "@" in text else text), found


def pseudonymize(documents: DataFrame, key: bytes, text: str = "text", found: str = "found") -> DataFrame:
    """Replace personal data in a text column and add the array of kinds replaced.

    Null texts stay null, with nothing found. An existing column named as `found` is replaced.
    """
    @F.arrow_udf("struct<text: string, found: array<string>>")
    def replace(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if x is None else pseudonymize_text(x, key) for x in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                           pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["text", "found"])

    result: Column = F.col("_replaced")
    return (documents.withColumn("_replaced", replace(F.col(text)))
            .withColumn(text, result["text"]).withColumn(found, result["found"]).drop("_replaced"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace personal data in every document of the corpus by linked pseudonyms.

    The key comes from the session setting `toastline.pseudonyms.key`; set a secret one for real data,
    since the fallback is public. Returns doc_id, text and found (kinds replaced, in no set order).
    """
    key = spark.conf.get("toastline.pseudonyms.key", "public example key").encode()
    return pseudonymize(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
