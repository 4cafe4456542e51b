"""Personal data: plain kinds against their bare patterns, the others by example.  All persons and numbers are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from ledgerloom.llm import personal_data as pii

BARE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind: str, text: str) -> bool:
    number = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number)))
        return 16 <= len(number) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def bare_spans(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, pattern in BARE.items() for m in re.finditer(pattern, text) if passes(kind, m.group())]


def test_plain_kinds_equal_their_patterns():
    luck = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.org", "@@", "+1", "+49 (30) ", "12", "0", "255.", "1.2.3.4", ".5", " ", "-", "4111 1111 1111 1111",
              "378282246310005", "é", "\n", "_", "%", "256.1.1.1", "@mail.example.com", "٣"]
    for _ in range(20_000):
        text = "".join(luck.choices(pieces, k=luck.randint(0, 12)))
        assert [s[:3] for s in pii.find_spans(text) if s.plain] == bare_spans(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("Konto DE89 3704 0044 0532 0130 00 bitte", "iban", "DE89 3704 0044 0532 0130 00"),
    ("Konto DE88 3704 0044 0532 0130 00 bitte", "iban", None),
    ("Amex 3782 822463 10005.", "card", "3782 822463 10005"),
    ("the sum 378282246310005 of all", "card", None),
    ("Telefon: 030 / 123 45 67", "phone", "030 / 123 45 67"),
    ("Bestellung 030 123 45 67", "phone", None),
    ("SSN 219-09-9999", "ssn", "219-09-9999"),
    ("born on 12.03.1980 in", "birth_date", "12.03.1980"),
    ("due on 12.03.1980 in", "birth_date", None),
    ("Steuer-ID 86 095 742 719", "tax_id", "86 095 742 719"),
    ("write jo.doe [at] example (dot) org!", "email", "jo.doe [at] example (dot) org"),
])
def test_checksums_and_words_decide_on_the_others(text, kind, found):
    assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == kind] == ([found] if found else [])


def test_long_runs_are_read_once():
    for text in ("x" * 300_000, "1" * 300_000, "1 " * 150_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 100_000, "(1" * 100_000,
                 "AB12" * 70_000, "call 1" + "/" * 300_000):
        pii.find_spans(text)


def test_masking(spark, docs, no_docs):
    rows = spark.createDataFrame([(1, "jo@x.org calls +1 (234) 555-0101", "s"), (2, None, None), (3, "", "s")],
                                 "doc_id long, text string, spans string")
    masked = {r.doc_id: (r.text, r.spans) for r in pii.mask_personal_data(rows).collect()}
    assert masked == {1: ("[email] calls [phone]", "s"), 2: (None, None), 3: ("", "s")}
    assert pii.mask_personal_data(docs).columns == docs.columns and pii.mask_personal_data(no_docs).collect() == []


def test_document_columns(spark, tmp_path):
    texts = [None, "", "é jo@x.org 1.2.3.4 IBAN DE89370400440532013000 and 10.0.0.1", "nothing"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in pii.document_personal_data(spark, str(tmp_path)).collect():
        spans = bare_spans(texts[row.doc_id] or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == sha256(written.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in BARE]
        assert row.spans == written + (",iban:24:46" if row.doc_id == 2 else "")
