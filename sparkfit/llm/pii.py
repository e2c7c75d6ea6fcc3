"""Personal data and secrets in texts: patterns propose spans, checks confirm them, context scores them.

Positions are code points, with the end exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.text import blocks, id_field, map_rows, strings

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Length of an account number by its country code.
IBAN_LENGTHS = {
    code: length
    for length, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}
SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
PASSWORD = re.compile(r"""(?i)(?:pass(?:word|wd|phrase)|pwd|secret|token|key)["']?\s{0,3}[:=]\s{0,3}(["'])([^"'\s]{8,}+)\1""")

# Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "social", "secret")
BASE_KINDS = KINDS[:4]
# What a match that passes its check scores before its surroundings are read.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "social": 0.4, "secret": 0.4}
# Words nearby that make a kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "social": ("ssn", "social", "security"),
    "secret": ("token", "key", "secret", "password", "passwd", "passphrase", "pwd", "bearer", "auth", "credentials"),
}
# Words nearby that speak against personal data.
AGAINST = ("example", "version", "sample", "order", "isbn")
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number passes the mod-97 check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        run = text[done:at]
        start = done + len(run.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass the mod-97 check, whatever words or numbers stand around them.

    A match may run on into the next words, so each word end in it is tried, the longest
    number first.  Where the country is known, only its length counts.
    """
    at = 0
    while match := IBAN.search(text, at):
        at = match.start() + 1
        words = match[0].split(" ")
        for n in range(len(words), 0, -1):
            account = "".join(words[:n])
            if 15 <= len(account) <= 34 and len(account) == IBAN_LENGTHS.get(account[:2], len(account)) and mod_97(account):
                at = match.start() + len(" ".join(words[:n]))
                yield match.start(), at
                break


def looks_random(text: str) -> bool:
    """Whether a string mixes letters and digits as generated keys do and names don't."""
    turns = len(re.findall("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", text))
    shares = [n / len(text) for n in Counter(text).values()]
    return turns >= max(2, len(text) / 16) and -sum(p * math.log2(p) for p in shares) >= 3


def secrets(text: str) -> Iterator[tuple[int, int]]:
    """Generated keys and tokens, and quoted passwords that hold a letter and another character."""
    found = {m.span() for m in SECRET.finditer(text) if looks_random(m[0])}
    for match in PASSWORD.finditer(text):
        inside = any(match.start(2) < end and start < match.end(2) for start, end in found)
        if not inside and re.search("[A-Za-z]", match[2]) and re.search("[^A-Za-z]", match[2]):
            found.add(match.span(2))
    yield from sorted(found)


def _matches(pattern: re.Pattern, check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    def find(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in pattern.finditer(text) if check(m[0]))

    return find


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": emails,
    "ip": _matches(IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
    "card": _matches(CARD, lambda s: len(s) <= 37 and 16 <= len(d := _digits(s)) <= 19 and luhn(d)),
    "phone": _matches(PHONE, lambda s: 8 <= len(_digits(s)) <= 15),
    "iban": ibans,
    "social": _matches(SOCIAL, lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"),
    "secret": secrets,
}


def score(text: str, kind: str, start: int, end: int) -> float:
    """How likely a confirmed match is personal data, from 0 to 1, given the words around it."""
    near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
    words = set(re.findall(r"[^\W\d_]+", near))
    value = BASE_SCORE[kind] + 0.2 * bool(words.intersection(CONTEXT[kind])) - 0.2 * bool(words.intersection(AGAINST))
    return min(1.0, max(0.0, value))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans of a text by kind, then start.

    Matches of the base kinds that pass their check always stay; the others also need a
    score of at least ``MIN_SCORE``.
    """
    found = []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            value = score(text, kind, start, end)
            if kind in BASE_KINDS or value >= MIN_SCORE:
                found.append((kind, start, end, value))
    return found


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in each text: columns ``id_col`` and spans.

    ``spans`` is an array of (kind, start, end, score) ordered by kind and start.  A null or
    empty text has none.  Each input row gives one output row, repeated and null ids
    included; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)] for t in strings(block, "text")]
            yield pa.RecordBatch.from_arrays([block.column("id").combine_chunks(), pa.array(spans, SPAN_TYPE)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"{id_field(docs, id_col)}, spans array<struct<kind: string, start: int, end: int, score: double>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def mask(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """Mask personal data and secrets in ``text_col``; all other columns and all rows stay.

    ``length_col`` names a column that holds the text's length in code points, to be kept
    right.  Null texts stay null.
    """
    at = docs.columns.index(text_col)
    counted = docs.columns.index(length_col) if length_col else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, kinds = [*batch.columns], batch.schema.types
            arrays[at] = pa.array([None if t is None else mask(t) for t in batch.column(at).to_pylist()], kinds[at])
            if counted is not None:
                changed = pc.fill_null(pc.not_equal(arrays[at], batch.column(at)), False)
                arrays[counted] = pc.if_else(changed, pc.utf8_length(arrays[at]).cast(kinds[counted]), batch.column(counted))
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    return map_rows(docs, apply)
