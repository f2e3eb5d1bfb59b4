"""Find personal data: patterns propose, checksums confirm, context scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import read

#: Kinds that hold whenever pattern and checks agree, in the order of output.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that also need a score of at least ``KEEP_SCORE``.
EXTRA_KINDS = ("iban", "short_card", "local_phone")
KEEP_SCORE = 0.5
#: Score before context is read.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7,
               "iban": 0.6, "short_card": 0.3, "local_phone": 0.3}
#: Words near a span that speak for its kind, and how many characters on each side are read.
CONTEXT = {
    "email": "mail contact write reply", "ip": "ip host server address login",
    "card": "card visa credit debit payment", "phone": "tel phone call mobile fax",
    "iban": "iban account bank transfer", "short_card": "card visa amex credit payment",
    "local_phone": "tel phone call mobile fax"}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

_CONTEXT = {kind: re.compile("|".join(words.split()), re.I) for kind, words in CONTEXT.items()}
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A start inside a run of digits can only fail where the run's first digit failed.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+] )(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [ord(c) - 48 for c in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number's check digits are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, read outwards from each @ in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that fit their pattern and pass their checks."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255
               for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card" if len(digits) >= 16 else "short_card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        found = m[0]
        while len(found) >= 15:  # a following word in capitals may have been taken in
            if mod97(found.replace(" ", "")):
                yield "iban", m.start(), m.start() + len(found)
                break
            found = found.rpartition(" ")[0]
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[dict]:
    """Personal data in one text, by kind and start; offsets count code points."""
    found = []
    for kind, start, end in _proposed(text or ""):
        near = (_CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
                or _CONTEXT[kind].search(text, end, end + CONTEXT_CHARS))
        score = min(1.0, START_SCORE[kind] + CONTEXT_BONUS * bool(near))
        if kind in BASE_KINDS or score >= KEEP_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    order = (*BASE_KINDS, *EXTRA_KINDS)
    return sorted(found, key=lambda s: (order.index(s["kind"]), s["start"]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end, score) of every row.

    Whole texts are read. E-mail and IP addresses, card and phone numbers are
    always reported; account numbers, shorter card numbers and phone numbers
    without country code need a good enough score. A null text has no spans.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = pa.array([find_spans(t.as_py()) for t in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], [id_col, "spans"])

    return rows.mapInArrow(scan, T.StructType([rows.schema[0], T.StructField("spans", SPANS)]))


def document_personal_data(spark, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in each document."""
    told = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
