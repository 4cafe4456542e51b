"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby raise or lower the score.

E-mail addresses, IP addresses, long card numbers and international phone
numbers are plain enough to be reported whatever stands around them.  Everything
else that a pattern proposes (bank accounts, national phone numbers, shorter card numbers, tax and social
security numbers, dates of birth, addresses with the @ spelt out) must reach ``LEAST_SCORE``.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table

LEAST_SCORE = 0.6
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 15  # characters in which words count
PLAIN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PLAIN_KINDS, "iban", "tax_id", "ssn", "birth_date"]
SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    plain: bool
    score: float


# --- validators ---------------------------------------------------------------

def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The check of card numbers: every second digit from the right doubled, the sum a multiple of ten."""
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check of bank accounts: first four characters last, letters as 10 to 35, remainder one."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def mod_11_10(number: str) -> bool:
    """The check of German tax numbers: products modulo 11 and sums modulo 10, digit by digit."""
    product = 10
    for digit in number[:-1]:
        product = ((int(digit) + product) % 10 or 10) * 2 % 11
    return (11 - product) % 10 == int(number[-1])


def _card(text: str) -> bool:
    number = digits(text)
    return 13 <= len(number) <= 15 and luhn(number)


def _iban(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and mod_97(account)


def _tax_id(text: str) -> bool:
    number = digits(text)
    return len(number) == 11 and number[0] != "0" and mod_11_10(number)


def _social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area[0] != "9" and group != "00" and serial != "0000"


# --- patterns that need nothing else --------------------------------------------

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right.  The @ is found first, so a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def plain_spans(text: str, has_digits: bool) -> Iterator[Span]:
    for start, end in emails(text):
        yield Span("email", start, end, True, 0.9)
    if not has_digits:
        return
    for m in IP.finditer(text):
        if all(map(_is_byte, m.group().split("."))):
            yield Span("ip", *m.span(), True, 0.6)
    for m in NUMBER.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(number := digits(m.group())) <= 19 and luhn(number):
            yield Span("card", *m.span(), True, 0.9)
    for m in PHONE.finditer(text):
        if 8 <= len(digits(m.group())) <= 15:
            yield Span("phone", *m.span(), True, 0.8)


# --- patterns that need a checksum or the right words nearby ----------------------

class Rule(NamedTuple):
    kind: str
    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float  # without any words nearby
    words: re.Pattern  # add 0.4 if one stands nearby
    against: re.Pattern  # take 0.3 away


def _words(*stems: str) -> re.Pattern:
    return re.compile(r"(?<![^\W\d_])(?:" + "|".join(stems) + ")", re.IGNORECASE)


NOT_PERSONAL = _words("version", "invoice", "order", "rechnung", "bestell", "article", "artikel", "isbn", "serial", "facture",
                      "commande", "factura", "pedido")
RULES = [
    Rule("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         _iban, 0.9, _words("iban", "konto", "account", "compte", "cuenta"), NOT_PERSONAL),
    Rule("card", re.compile(r"(?<![0-9A-Za-z])" + NUMBER.pattern + "(?![0-9A-Za-z])"), _card, 0.4,
         _words("card", "visa", "amex", "mastercard", "kreditkarte", "carte", "tarjeta"), NOT_PERSONAL),
    Rule("tax_id", re.compile(r"(?<![0-9A-Za-z])[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{3}(?![0-9A-Za-z])"), _tax_id, 0.4,
         _words("steuer", "tax id", "idnr", "tin(?![a-z])"), NOT_PERSONAL),
    Rule("ssn", re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"), _social_security, 0.4,
         _words("ssn", "social security"), NOT_PERSONAL),
    Rule("birth_date", re.compile(r"(?<![0-9./-])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"),
         bool, 0.2, _words("born", "birth", "dob(?![a-z])", "geboren", "geb\\.", "née? le", "nacid", "nacimiento", "naissance"),
         NOT_PERSONAL),
    Rule("phone", re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9][ ()./0-9-]*[0-9](?![0-9A-Za-z])"),
         lambda text: 7 <= len(digits(text)) <= 15, 0.3,
         _words("tel(?![a-z])", "telefon", "phone", "call", "fax", "mobil", "handy", "téléphone", "teléfono", "móvil"), NOT_PERSONAL),
]
SPELT_AT = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[{] ?at ?[)\]}] ?[A-Za-z0-9-]{1,63}"
                      r"(?:(?:\.| ?[(\[{] ?dot ?[)\]}] ?)[A-Za-z0-9-]{1,63})+", re.IGNORECASE)


def judged_spans(text: str, has_digits: bool) -> Iterator[Span]:
    """Proposed spans that reach the score; they may overlap."""
    if "at" in text or "AT" in text:
        for m in SPELT_AT.finditer(text):
            yield Span("email", *m.span(), False, 0.8)
    for rule in RULES if has_digits else []:
        for m in rule.pattern.finditer(text):
            if not rule.confirms(m.group()):
                continue
            nearby = text[max(0, m.start() - CONTEXT_BEFORE):m.start()] + " " + text[m.end():m.end() + CONTEXT_AFTER]
            score = rule.score + 0.4 * bool(rule.words.search(nearby)) - 0.3 * bool(rule.against.search(nearby))
            if score >= LEAST_SCORE:
                yield Span(rule.kind, *m.span(), False, round(min(score, 1.0), 2))


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text by kind, then start; judged spans never overlap others."""
    if not text:
        return []
    has_digits = re.search("[0-9]", text) is not None
    found = list(plain_spans(text, has_digits))
    taken: list[tuple[int, int]] = []
    for start, end in sorted((s.start, s.end) for s in found):
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    last = 0
    for span in sorted(judged_spans(text, has_digits), key=lambda s: (s.start, -s.score)):
        at = bisect_right(taken, (span.end - 1, len(text)))  # taken spans that start before this one ends
        if span.start >= last and not (at and taken[at - 1][1] > span.start):
            found.append(span)
            last = span.end
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def _found(texts: pd.Series) -> pd.Series:
    return pd.Series([[span._asdict() for span in find_spans(text)] for text in texts])


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask_text)


def personal_spans(text: str) -> Column:
    """``find_spans`` of a text column: kind, start, end (code points), plain, score."""
    return F.pandas_udf(_found, SPANS)(text)


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, such as ``[email]``; null stays null."""
    return docs.withColumn("text", F.pandas_udf(_masked, "string")("text"))


def mask_text(text: str | None) -> str | None:
    if text is None:
        return None
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: s.start):
        if span.end > done:
            parts += [text[done:span.start], f"[{span.kind}]" if span.start >= done else ""]
            done = span.end
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", personal_spans("text").alias("found"))
    plain = F.filter("found", lambda s: s.plain)
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return docs.select("doc_id", *counts, F.sha2(written_spans(plain), 256).alias("base_sha256"),
                       written_spans(F.col("found")).alias("spans"), "found")
