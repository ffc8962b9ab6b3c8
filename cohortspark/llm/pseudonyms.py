"""Personal data replaced by keyed pseudonyms of the same format.

Card and bank account numbers (with valid check digits), telephone numbers, dates, IPv4
addresses, social security numbers, e-mail addresses and secrets are each
mapped to another valid value of their format by a keyed Feistel permutation.
The map is one to one, so equal values stay equal in all documents and
different ones stay different, and no value maps to itself.  Who holds the key can
map back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_ROUNDS = 8
_PIECE = 128  # characters; half of their number of bits fits in one digest
_ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_HEX = "0123456789abcdef"
_CLASS = {c: a for a in _ALPHABETS for c in a}
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


class Permutation:
    """Keyed one-to-one maps of the whole numbers below any ``size``."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def _round(self, tweak: bytes, n: int, value: int, size: int) -> int:
        said = b"%s|%d|%d|%d" % (tweak, size, n, value)
        wide = blake2b(said, key=self.key, digest_size=min(64, size.bit_length() // 8 + 9)).digest()
        return int.from_bytes(wide, "big") % size

    def _sides(self, size: int) -> tuple[int, int]:
        a = isqrt(size - 1) + 1
        return a, -(-size // a)

    def forth(self, x: int, size: int, tweak: bytes) -> int:
        a, b = self._sides(size)
        while True:
            left, right = divmod(x, b)
            for n in range(0, _ROUNDS, 2):
                left = (left + self._round(tweak, n, right, a)) % a
                right = (right + self._round(tweak, n + 1, left, b)) % b
            x = left * b + right
            if x < size:
                return x

    def back(self, x: int, size: int, tweak: bytes) -> int:
        a, b = self._sides(size)
        while True:
            left, right = divmod(x, b)
            for n in reversed(range(0, _ROUNDS, 2)):
                right = (right - self._round(tweak, n + 1, left, b)) % b
                left = (left - self._round(tweak, n, right, a)) % a
            x = left * b + right
            if x < size:
                return x

    def other(self, x: int, size: int, tweak: bytes, step: int = 1) -> int:
        """One to one, and never ``x`` itself (for a size over 1); ``step=-1`` maps back."""
        return self.back((self.forth(x, size, tweak) + step) % size, size, tweak)


def _check_digit(digits: str) -> str:
    total = 0
    for n, c in enumerate(reversed(digits)):
        v = int(c) * (2 - n % 2)
        total += v - 9 * (v > 9)
    return str(-total % 10)


def _characters(value: str, p: Permutation, tweak: bytes, step: int) -> str:
    """Letters and digits permuted within their own alphabets; other characters stay.

    A secret in lower-case hexadecimal stays one.  A long value is permuted
    piece by piece, each in a way that depends on its length and on all that
    stands before the piece, so time grows with the length only.
    """
    own = [_HEX] * len(value) if tweak == b"secret" and re.fullmatch("[0-9a-f]+", value) else [_CLASS.get(c, "") for c in value]
    if len(value) <= _PIECE:
        return _permuted(value, own, p, tweak, step)
    out, before = [], b"%d" % len(value)
    for at in range(0, len(value), _PIECE):
        old = value[at : at + _PIECE]
        out.append(_permuted(old, own[at : at + _PIECE], p, tweak + before, step))
        before = blake2b(before + (old if step > 0 else out[-1]).encode(), digest_size=16).digest()
    return "".join(out)


def _permuted(value: str, own: list[str], p: Permutation, tweak: bytes, step: int) -> str:
    x, size = 0, 1
    for c, a in zip(value, own):
        if a:
            x, size = x * len(a) + a.index(c), size * len(a)
    x, out = p.other(x, size, tweak, step), []
    for c, a in zip(reversed(value), reversed(own)):
        if a:
            x, n = divmod(x, len(a))
            c = a[n]
        out.append(c)
    return "".join(reversed(out))


def _account(m: re.Match, p: Permutation, step: int) -> str | None:
    """An international bank account number with valid check digits: the country stays."""
    def check(country: str, body: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02}"

    plain = m["iban"].replace(" ", "")
    if not 15 <= len(plain) <= 34 or check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    body = _characters(plain[4:], p, b"iban" + plain[:2].encode(), step)
    new = iter(plain[:2] + check(plain[:2], body) + body)
    return re.sub(r"\w", lambda _: next(new), m["iban"])


def _card(m: re.Match, p: Permutation, step: int) -> str | None:
    digits = re.sub(r"\D", "", m["card"])
    if not 13 <= len(digits) <= 19 or _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = _characters(digits[:-1], p, b"card", step)
    while len(set(body + _check_digit(body))) == 1:
        body = _characters(body, p, b"card", step)
    new = iter(body + _check_digit(body))
    return re.sub(r"\d", lambda _: next(new), m["card"])


def _phone(m: re.Match, p: Permutation, step: int) -> str | None:
    def kind(value: str) -> tuple[bool, bool]:
        digits = re.sub(r"\D", "", value)
        return digits[0] == "0", bool(re.fullmatch(r"[2-9]\d\d[2-9]\d{6}", digits))

    if m["country"][:1] == "+" and len(re.sub(r"\D", "", m[0])) < 9:
        return None
    new = _characters(m["phone"], p, b"phone", step)
    while kind(new) != kind(m["phone"]):
        new = _characters(new, p, b"phone", step)
    return m["country"] + new


def _address(m: re.Match, p: Permutation, step: int) -> str | None:
    parts = m["ip"].split(".")
    if any(int(x) > 255 or x != str(int(x)) for x in parts):
        return None
    x = p.other(int.from_bytes(bytes(map(int, parts)), "big"), 2**32, b"ip", step)
    return ".".join(map(str, x.to_bytes(4, "big")))


def _security(m: re.Match, p: Permutation, step: int) -> str | None:
    def valid(s: str) -> bool:
        return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"

    new = m["ssn"]
    if not valid(new):
        return None
    while not valid(new := _characters(new, p, b"ssn", step)):
        pass
    return new


def _date(m: re.Match, p: Permutation, step: int) -> str | None:
    """Another date in the same order of parts: day first, or month first where day first is no date.

    Whether the day is over 12, and whether day or month has one digit, stays,
    so that the new date is read in the same order and with the same digits.
    """
    def kind(d: date) -> tuple[bool, bool]:
        return d.day > 12, min(d.day, d.month) < 10

    mark = m["m"] or m["n"]
    parts = m["date"].split(mark)
    for order in ("Ymd",) if len(parts[0]) == 4 else ("dmY", "mdY"):
        at = dict(zip(order, map(int, parts)))
        try:
            old = date(at["Y"], at["m"], at["d"])
            break
        except ValueError:
            pass
    else:
        return None
    x = old.toordinal() - _FIRST_DAY
    if not 0 <= x <= _LAST_DAY - _FIRST_DAY:
        return None
    while True:
        x = p.other(x, _LAST_DAY - _FIRST_DAY + 1, b"date", step)
        new = date.fromordinal(_FIRST_DAY + x)
        if kind(new) == kind(old):
            break
    width = min(map(len, parts))
    said = {"Y": str(new.year), "m": f"{new.month:0{width}}", "d": f"{new.day:0{width}}"}
    return mark.join(said[c] for c in order)


def _email(m: re.Match, p: Permutation, step: int) -> str:
    return _characters(m["local"], p, b"email", step) + m["domain"]


def _secret(m: re.Match, p: Permutation, step: int) -> str:
    return m["lead"] + _characters(m["secret"], p, b"secret", step)


# Country codes but 1, whose numbers have a pattern of their own.
_COUNTRY = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d"

# Kind, a string or pattern without which a text has none, the pattern, and the new value.
_KINDS: list[tuple[str, re.Pattern, re.Pattern, Callable]] = [
    ("email", re.compile("@"), re.compile(r"(?<![\w.+-])(?P<local>[\w+-]+(?:\.[\w+-]+)*)(?P<domain>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"), _email),
    ("secret", re.compile("[=:]"), re.compile(r"(?P<lead>(?i:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*[\"']?)(?P<secret>[A-Za-z0-9_/+.-]{8,})"), _secret),
    ("secret", re.compile("A[KS]IA"), re.compile(r"\b(?P<lead>A[KS]IA)(?P<secret>[A-Z0-9]{16})\b"), _secret),
    ("secret", re.compile("(?i)bearer"), re.compile(r"\b(?P<lead>(?i:bearer)\s+)(?P<secret>(?=[A-Za-z_/+.-]*\d)[A-Za-z0-9_/+.-]{16,})"), _secret),
    ("iban", re.compile(r"[A-Z]{2}\d\d"), re.compile(r"(?<!\w)(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"), _account),
    ("phone", re.compile(r"\d{3}"), re.compile(r"(?<![\w+])(?<!\d[ .-])(?P<country>)(?P<phone>0\d{2,4} \d{3,4} \d{3,4})(?![\w-]|[ .]\d)"), _phone),
    ("phone", re.compile(r"\d{4}"), re.compile(r"(?<![\w+])(?P<country>\+1[ .-]?)(?P<phone>\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})(?!\d)"), _phone),
    ("phone", re.compile(r"\)"), re.compile(r"(?<![\w+])(?P<country>)(?P<phone>\(\d{3}\)[ .-]?\d{3}[ .-]\d{4})(?!\d)"), _phone),
    ("phone", re.compile(r"\d{4}"), re.compile(r"(?<![\w+])(?<!\d[.-])(?P<country>(?:1[ .-])?)(?P<phone>[2-9]\d\d(?P<gap>[ .-])[2-9]\d\d(?P=gap)\d{4})(?![\w-]|\.\d)"), _phone),
    ("phone", re.compile(r"\+\d"), re.compile(rf"(?<![\w+])(?P<country>\+(?:{_COUNTRY})[ .-]?(?:\(0\)[ .-]?)?)(?P<phone>\(?\d(?:\)?[ .-]?\(?\d){{5,12}})(?!\d)"), _phone),
    ("card", re.compile(r"\d{4}"), re.compile(r"(?<![\w.-])(?P<card>\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}(?P<amex>[ -])\d{6}(?P=amex)\d{5})(?![\w-]|\.\d)"), _card),
    ("ip", re.compile(r"\d\.\d"), re.compile(r"(?<![\w.])(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?!\w|\.\d)"), _address),
    ("ssn", re.compile(r"\d-\d"), re.compile(r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"), _security),
    ("date", re.compile(r"\d{4}"), re.compile(r"(?<![\w./-])(?P<date>\d{4}(?P<m>[-/.])\d\d?(?P=m)\d\d?|\d\d?(?P<n>[-/.])\d\d?(?P=n)\d{4})(?![\w/-]|\.\d)"), _date),
]
KINDS = tuple(dict.fromkeys(k for k, *_ in _KINDS))
_WORTH_A_LOOK = re.compile(r"[\d@=:]|AKIA|ASIA")


def pseudonymise(text: str, permutation: Permutation, step: int = 1) -> tuple[str, dict[str, int]]:
    """A text with its personal data replaced, and the number of each kind.

    Where two finds overlap, the one that starts first counts, then the
    longer.  ``step=-1`` maps pseudonyms back to the first values.
    """
    counts: dict[str, int] = {}
    if not _WORTH_A_LOOK.search(text):
        return text, counts
    finds = [(m.start(), -m.end(), n, m) for n, (_, hint, pattern, _) in enumerate(_KINDS) if hint.search(text) for m in pattern.finditer(text)]
    out, at = [], 0
    for start, end, n, m in sorted(finds, key=lambda x: x[:3]):
        if start >= at and (new := _KINDS[n][3](m, permutation, step)) is not None:
            out += [text[at:start], new]
            at = -end
            counts[_KINDS[n][0]] = counts.get(_KINDS[n][0], 0) + 1
    return "".join([*out, text[at:]]), counts


@lru_cache(maxsize=4)
def _permutation(key: bytes) -> Permutation:
    return Permutation(key)


def pseudonymise_texts(docs: DataFrame, key: bytes, counts: bool = True) -> DataFrame:
    """``docs`` with the personal data of every whole ``text`` replaced.

    All columns and rows stay, in place.  ``counts`` adds n_<kind> (long) for
    each kind of ``KINDS``, in place of columns of those names.  A NULL text
    stays NULL and has none.
    """
    names = [f"n_{k}" for k in KINDS] if counts else []
    frame = docs.drop(*names).withColumn("text", F.col("text").cast("string"))
    schema = StructType([*frame.schema.fields, *(StructField(name, LongType()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = _permutation(key)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                done = [(None, {}) if t is None else pseudonymise(t, p) for t in batch.column("text").to_pylist()]
                columns = dict(zip(batch.schema.names, batch.columns))
                columns["text"] = pa.array([t for t, _ in done], batch.schema.field("text").type)
                for k, name in zip(KINDS, names):
                    columns[name] = pa.array([c.get(k, 0) for _, c in done], pa.int64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return frame.mapInArrow(run, schema)
