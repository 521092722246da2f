"""Personal data in texts: patterns propose, checksums confirm, context scores.

Every pattern is matched in time linear in the text. Matches that a check
rejects are dropped. Words near a match raise or lower its score; kinds
without a strict form are reported only above a minimum score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reported in this order where two spans start at the same place.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins: the run's end decides.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Upper-case words after an account number match too; account_end finds where it ends.
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

CONTEXT_CHARS = 48
WORD = re.compile(r"[a-z]+")
# How sure a match of each kind is before its context counts.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4}
MIN_SCORE = {"national_id": 0.6}
SUPPORT = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "login", "client"},
    "card": {"card", "credit", "debit", "visa", "payment"},
    "phone": {"phone", "call", "tel", "mobile", "fax"},
    "iban": {"iban", "bank", "account", "transfer"},
    "national_id": {"ssn", "social", "security", "insurance", "tax"},
}
DOUBT = {"example", "sample", "version", "order", "invoice", "serial", "isbn"}
CONTEXT_STEP = 0.3

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """True when the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(iban: str) -> bool:
    """True when an account number without spaces passes the mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def account_end(match: str) -> int | None:
    """Where the valid account number at the start of a match ends: at a word's end, of its country's length if that is known."""
    length = IBAN_LENGTHS.get(match[:2])
    end = len(match)
    while end > 0:
        account = match[:end].replace(" ", "")
        if (len(account) == length if length else 15 <= len(account) <= 34) and mod_97(account):
            return end
        end = match.rfind(" ", 0, end)
    return None


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers, leftmost first; the search goes on right after each, or after a start that has none."""
    m = IBAN.search(text)
    while m:
        end = account_end(m[0])
        if end:
            yield m.start(), m.start() + end
        m = IBAN.search(text, m.start() + (end or 1))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first; each begins with the whole run before its at sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a kind's pattern and pass its check."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All personal data of a text as (kind, start, end, score), by start and kind.

    Offsets count code points, the end is exclusive. A NULL text has none.
    """
    found = []
    for kind, start, end in proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        words = set(WORD.findall(near.lower()))
        score = BASE_SCORE[kind] + CONTEXT_STEP * (bool(words & SUPPORT[kind]) - bool(words & DOUBT))
        if score >= MIN_SCORE.get(kind, 0):
            found.append((kind, start, end, round(min(max(score, 0.05), 1.0), 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: kind, start, end and score of all personal data in each text.

    Email addresses, IP addresses, payment cards and phone numbers are
    reported whenever their form and checks hold; the score tells how far the
    context agrees. Account numbers need a valid mod-97 checksum, national
    ids a supporting word nearby. NULL and empty texts get an empty array; an
    earlier ``spans`` column is replaced, other columns stay.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)] for t in texts])

    return docs.withColumn("spans", spans(text_col))
