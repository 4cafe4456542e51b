"""Column functions: labels, calendar parts and printed number formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import formatting as fmt
from ledgerloom.functions.calendar import calendar_parts
from ledgerloom.functions.labels import (
    address_line, blank_if_null, contact_line, contact_name, document_label, member_label, status_stamp,
)


def test_labels(spark):
    df = spark.createDataFrame([("4711", "Acme ", dt.datetime(2016, 7, 7, 13, 5)), (None, "x", None)],
                               "code string, name string, ts timestamp_ntz")
    rows = df.select(member_label(F.col("code"), " ", F.col("name")).alias("m"),
                     document_label(F.col("code"), F.col("ts")).alias("d")).collect()
    assert rows[0].m == "4711 Acme " and rows[0].d == "4711 (07.07.2016)"
    assert rows[1].m is None and rows[1].d is None


def test_contact_and_address_blocks(spark):
    df = spark.createDataFrame([("Herr", None, "Max", "Muster", "", "-"), (None, None, None, None, None, "1")],
                               "g string, t string, f string, l string, street string, phone string")
    rows = df.select(contact_name("g", "t", "f", "l").alias("n"), contact_line(F.col("f"), F.col("phone")).alias("c"),
                     address_line("f", "street", "l").alias("a"), blank_if_null("g", " ").alias("b"),
                     status_stamp(F.lit("DR")).alias("s")).collect()
    assert rows[0].n == "Herr Max Muster" and rows[1].n == ""
    assert rows[0].c == "Max / -" and rows[1].c is None
    assert rows[0].a == "Max, , Muster" and rows[1].a == ""
    assert rows[0].b == "Herr " and rows[1].b == ""
    assert rows[0].s == "draft"


def test_calendar_parts(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2024, 12, 30), dt.date(2024, 12, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_parts(F.col("d")).items()]).collect()
    assert (rows[0].year, rows[0].week, rows[0].iso_year, rows[0].dow, rows[0].doy) == (2021, 53, 2020, 5, 1)
    assert rows[1].dow == 0                       # Sunday
    assert (rows[2].week, rows[2].iso_year) == (1, 2025)
    assert (rows[3].week, rows[3].iso_year, rows[3].quarter) == (52, 2024, 4)


def test_printed_numbers_round_half_to_even(spark):
    values = ["2.125", "2.135", "-1234.5", "0.000", "1234567.891", "12.000", "0.5", "-0.004"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "x decimal(24,6)")
    rows = df.select(fmt.display_number("x", fmt.LIST_PRICE).alias("p"),
                     fmt.display_number("x", fmt.CAPACITY).alias("c"),
                     fmt.display_number("x", fmt.QUANTITY).alias("q"),
                     fmt.display_number(fmt.nonzero_price("x"), fmt.LIST_PRICE).alias("np"),
                     fmt.locale_separators(fmt.display_number("x", fmt.QUANTITY), ",", ".").alias("de")).collect()
    assert [r.p for r in rows[:3]] == ["2.12", "2.14", "-1234.50"]
    assert rows[3].np is None and rows[0].np == "2.12"
    assert [r.c for r in rows[5:7]] == ["12", "0.5"]
    assert rows[4].q == "1,234,567.89" and rows[4].de == "1.234.567,89"
    assert rows[2].q == "-1,234.5"
