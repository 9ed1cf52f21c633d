"""Find personal data in texts and mask it.

Regular expressions propose spans. Validators then confirm what has a check digit or a range:
Luhn for payment cards, mod 97 for bank accounts, digit counts for telephone numbers. Words
near a span raise or lower its score, so a national telephone number counts only where the
text speaks of one. E-mail addresses, IP addresses, cards and international telephone numbers
are certain by their form alone; context never removes those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table

#: Kinds in the order of reports. The first four are certain by form.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "national_phone", "ssn", "secret")
#: Uncertain spans count from this score on.
MIN_SCORE = 0.5
#: Characters before and after a span in which context words count.
CONTEXT = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Two letters, two check digits, then groups of letters and digits.
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Characters of an account number by country, as registered for ISO 13616.
ACCOUNT_LENGTHS = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
_NATIONAL = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?i)\b(?:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*(\S{8,})")
_DIGIT = re.compile(r"[0-9]")

# Base score, and the words nearby that raise it or lower it.
_UNCERTAIN = {
    "iban": (0.6, r"iban|account|bank|konto|compte|cuenta", r"isbn|serial|version"),
    "national_phone": (0.3, r"phone|call|tel|telefon|fax|mobile|cell", r"isbn|order|invoice|serial|part"),
    "ssn": (0.3, r"ssn|social security|taxpayer", r"isbn|order|invoice|serial|part"),
    "secret": (0.6, r"login|user|account", r"example|placeholder"),
}
_UNCERTAIN = {k: (s, re.compile(rf"(?i)\b(?:{up})\b"), re.compile(rf"(?i)\b(?:{down})\b"))
              for k, (s, up, down) in _UNCERTAIN.items()}
_CONTEXT_WEIGHT = 0.3


class Span(NamedTuple):
    """Personal data at characters ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn sum."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = at = 0
    # From each @ to the left, so that a long run of letters is read once.
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at += 1


def _certain(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while m := _IBAN.search(text, at):
        # Capitals after a number look like a part of it, so its country's length is tried first.
        places = [i for i in range(*m.span()) if text[i] != " "]
        size = ACCOUNT_LENGTHS.get(m[0][:2], len(places))
        at = m.start() + 4
        for end in {places[min(size, len(places)) - 1] + 1: None, m.end(): None}:
            if not text[end:end + 1].isalnum() and passes_mod97(text[m.start():end].replace(" ", "")):
                yield m.start(), end
                at = end
                break


def _uncertain(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _NATIONAL.finditer(text):
        yield "national_phone", *m.span()
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()
    for m in _SECRET.finditer(text):
        yield "secret", *m.span(1)


def find_spans(text: str | None) -> list[Span]:
    """All personal data in a whole text, by kind as in ``KINDS`` and then by place.

    A null text counts as empty. Spans of one kind don't overlap; an uncertain span that
    touches a certain one is left out.
    """
    text = text or ""
    found = [Span(*s, 1.0) for s in _certain(text)]
    taken = sorted((s.start, s.end) for s in found)
    for kind, start, end in _uncertain(text) if _DIGIT.search(text) or "=" in text or ":" in text else ():
        if any(a < end and start < b for a, b in taken):
            continue
        score, up, down = _UNCERTAIN[kind]
        near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
        score += _CONTEXT_WEIGHT * (bool(up.search(near)) - bool(down.search(near)))
        if score >= MIN_SCORE:
            found.append(Span(kind, start, end, round(score, 2)))
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; null stays null."""
    spans = sorted(find_spans(text), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at:s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the spans of each text with kind, start, end and score.

    One row per row of ``docs``, in which other columns are ignored. Starts and ends count
    Unicode characters.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, _FOUND)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        spans, "doc_id long, found array<struct<kind: string, start: int, end: int, score: double>>")


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("score", pa.float64())]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; other columns stay as they are."""

    @F.pandas_udf("string")
    def masked(text: pd.Series) -> pd.Series:
        return text.map(mask, na_action="ignore").astype(object)

    return docs.withColumn("text", masked("text"))


def find_personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the personal data in each document and list all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("found", lambda s: s["kind"].isin(*CERTAIN))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CERTAIN), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
