"""Personal data replaced by pseudonyms of the same format.

Card numbers, phone numbers, network addresses, dates, e-mail addresses and
access keys are found by pattern and checked. Each valid one is permuted by a
keyed Feistel network over all values of its format. Equal values therefore
get equal pseudonyms in every document, different values different ones, and
whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
import warnings
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import read_table

#: Session setting that holds the secret key.
KEY_SETTING = "spark.marketlens.pseudonymKey"
ROUNDS = 8


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of the numbers below ``size``, or the way back.

    A Feistel network permutes the numbers of an even count of bits; what falls
    outside the range goes through it again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8

    def mixed(n: int, part: int) -> int:
        text = b"%d|%d|%s|" % (n, size, kind.encode()) + part.to_bytes(width, "big")
        return int.from_bytes(blake2b(text, key=key, digest_size=width).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for n in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = (right ^ mixed(n, left), left) if back else (right, left ^ mixed(n, right))
        value = left << half | right
        if value < size:
            return value


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALPHABET = {c: a for a in (_DIGITS, _LOWER, _UPPER) for c in a}


def _permute_characters(text: str, key: bytes, kind: str, back: bool) -> str:
    """Digits stay digits and letters keep their case; other characters stay as they are."""
    places = [(i, _ALPHABET[c]) for i, c in enumerate(text) if c in _ALPHABET]
    value, size = 0, 1
    for i, alphabet in places:
        value = value * len(alphabet) + alphabet.index(text[i])
        size *= len(alphabet)
    if size == 1:
        return text
    # The format is part of the key, so that each format has a permutation of its own.
    value = permute(value, size, key, kind + "".join(a[0] for _, a in places), back)
    out = list(text)
    for i, alphabet in reversed(places):
        value, rest = divmod(value, len(alphabet))
        out[i] = alphabet[rest]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """Check digit that follows ``digits`` in a card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(n - 9 if n > 9 else n for n in doubled) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    """A card number with 13 to 19 digits and a right check digit, which stays right."""
    digits = re.sub(r"\D", "", text)
    if digits[-1] != luhn_digit(digits[:-1]):
        return None
    body = _permute_characters(digits[:-1], key, "card", back)
    filled = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(filled), text)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 7 <= len(digits) <= 15:
        return None
    keep = re.match(r"\+\d{1,3}(?=[ (.-])", text)
    start = keep.end() if keep else 0
    filled = iter(_permute_characters(re.sub(r"\D", "", text[start:]), key, "phone", back))
    return text[:start] + re.sub(r"\d", lambda _: next(filled), text[start:])


def _address(text: str, key: bytes, back: bool) -> str | None:
    """A network address; every part keeps its number of digits."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return None
    ranges = [(0, 10) if p < 10 else (10, 90) if p < 100 else (100, 156) for p in parts]
    value, size = 0, 1
    for part, (low, count) in zip(parts, ranges):
        value, size = value * count + part - low, size * count
    value = permute(value, size, key, "address" + str([low for low, _ in ranges]), back)
    out = []
    for low, count in reversed(ranges):
        value, rest = divmod(value, count)
        out.append(str(low + rest))
    return ".".join(reversed(out))


_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY


def _date(text: str, key: bytes, back: bool) -> str | None:
    """A date from 1900 to 2099, year or day first; it stays a date."""
    mark = next(c for c in text if not c.isdigit())
    order = ["%Y", "%m", "%d"] if text[4] == mark else ["%d", "%m", "%Y"]
    form = mark.join(order)
    try:
        day = dt.datetime.strptime(text, form).date().toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    return dt.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key, "date", back)).strftime(form)


def _whole(kind: str) -> Callable[[str, bytes, bool], str]:
    return lambda text, key, back: _permute_characters(text, key, kind, back)


#: Kind, pattern, what a text must contain one of, in any case, to be searched for it, and the replacement.
#: The words before a secret count in any case, since some documents are upper-cased as a whole.
KINDS = (
    ("email", re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?=[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})", re.A), "@",
     _whole("email")),
    ("access_key", re.compile(r"(?<=\bAKIA)[0-9A-Z]{16}\b|(?<=(?ai:password=))\w{6,}"
                              r"|(?<=(?ai:token = \"))\w{16,}(?=\")"),
     ("akia", "password=", 'token = "'), _whole("key")),
    ("card", re.compile(r"(?<![\w.+-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})"
                        r"(?![\w-])", re.A), _DIGITS, _card),
    ("address", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", re.A), _DIGITS, _address),
    ("date", re.compile(r"(?<![\w/.-])(?:\d{4}([-/])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?![\w/-])", re.A), _DIGITS,
     _date),
    ("phone", re.compile(r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])"
                         r"\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<!\w)\+\d{8,15}(?!\w)", re.A), _DIGITS, _phone),
)


def pseudonymize(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """A text with all personal data replaced, and how many values that were.

    What one kind's pattern has matched is not looked at again by later kinds, also where
    the check then fails: a long number with a wrong check digit holds no phone number.
    """
    lowered = text.lower()
    found: list[tuple[int, int, str | None]] = []
    for kind, pattern, needs, replace in KINDS:
        if not any(part in lowered for part in needs):
            continue
        for m in pattern.finditer(text):
            if any(a < m.end() and m.start() < b for a, b, _ in found):
                continue
            found.append((m.start(), m.end(), replace(m[0], key, back)))
    found = sorted(f for f in found if f[2] is not None)
    parts, at = [], 0
    for start, end, new in found:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def pseudonymized(docs: DataFrame, key: bytes, count_column: str | None = None) -> DataFrame:
    """The documents with personal data in ``text`` replaced; all other columns stay.

    A null text stays null and an empty one empty. Formats keep their length, so
    a column with text lengths stays right. ``count_column`` adds the number of
    replaced values under that name.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if t is None else pseudonymize(t, key) for t in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([t for t, _ in done], batch.schema.field(at).type)
            names = list(batch.schema.names)
            if count_column:
                columns.append(pa.array([n for _, n in done], pa.int64()))
                names.append(count_column)
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.schema
    if count_column:
        schema = docs.select("*", F.lit(0).cast("bigint").alias(count_column)).schema
    return docs.mapInArrow(run, schema)


def session_key(spark: SparkSession) -> bytes:
    """The secret key from the session's setting.

    Without the setting the key is random and kept nowhere: nobody can turn the
    pseudonyms back, and equal values are linked within one result only.
    """
    secret = spark.conf.get(KEY_SETTING, None)
    if not secret:
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms of this run can't be linked with other runs")
        return secrets.token_bytes(64)
    return blake2b(secret.encode()).digest()


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without personal data, and how many values were replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymized(docs, session_key(spark), "n_replaced")
