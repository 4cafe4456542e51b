"""Scan ERP tables through fixed column contracts."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.facts import USUAL_TYPES, DocumentTypes, read_document_types
from ledgerloom.schemas import CONTRACTS


class MissingColumnError(ValueError):
    """A source lacks a column that its contract requires."""


def conform(df: DataFrame, schema: T.StructType, source: str = "table") -> DataFrame:
    """Select exactly the contract's columns, cast to the contract's types.

    Extra source columns are dropped (added ERP columns do no harm); a missing
    one raises :class:`MissingColumnError` naming it.  The projection is a plain
    ``select``, so Catalyst prunes the scan to these columns.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source}: missing required column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = df[present[field.name.lower()]]
        actual = df.schema[present[field.name.lower()]].dataType
        cols.append((src if actual == field.dataType else src.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` through its contract."""
    schema = schema if schema is not None else CONTRACTS[name]
    return conform(spark.read.parquet(f"{root}/{name}.parquet"), schema, name)


class ErpTables:
    """Lazily scanned ERP tables of one extract folder.

    Each access returns a new conformed DataFrame; nothing is read before an
    action, and only the columns a job selects are scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.types: DocumentTypes = USUAL_TYPES

    def with_own_types(self) -> ErpTables:
        """The same tables, with document types numbered as ``ledger_document`` has them."""
        self.types = read_document_types(self.ledger_document)
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name in CONTRACTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, without a contract (for extracts and checks)."""
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")


def without_copies(postings: DataFrame, together: list[str] | None = None) -> DataFrame:
    """One of each set of equal postings, for whole rows.

    Postings are brought together by id and sorted there, which needs far less
    memory than a hash table of whole rows in every task that reads the ledger.
    ``together`` names the columns by which the rows already are together;
    copies must agree in them.
    """
    if together is None:
        together = ["fact_acct_id"]
        postings = postings.repartition(*together)
    columns = postings.columns
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    copies = Window.partitionBy(*dict.fromkeys([*together, "fact_acct_id", "_digest"])).orderBy("fact_acct_id")
    return postings.withColumn("_digest", digest).withColumn("_copy", F.row_number().over(copies)).where(
        "_copy = 1").select(*columns)


def ledger(tables: ErpTables, columns: list[str] | None = None, where=None) -> DataFrame:
    """Distinct postings of the ledger (a repeated delivery counts once).

    Repeated ``fact_acct_id`` rows are identical copies, so removing rows that
    are equal in every selected column (the id always among them) removes
    exactly the copies.  This runs as a hash aggregate on the selected
    columns (a ``first()`` per column would force a sort-based aggregate for
    text columns), with a map-side partial step that drops copies within a
    task before the shuffle.  ``where`` is applied before de-duplication so
    that it reaches the Parquet scan as a pushed filter; ``columns`` prunes
    the scan.  Whole rows (no ``columns``) go through ``without_copies``.
    """
    df = tables.fact_acct
    if where is not None:
        df = df.where(where)
    if columns is None:
        return without_copies(df)
    return df.select(*dict.fromkeys(["fact_acct_id", *columns])).distinct()


def erp_job(fn):
    """Make a job over :class:`ErpTables` callable as ``job(spark, folder, **options)``.

    The folder holds one Parquet extract per table.  The undecorated function
    stays available as ``job.on_tables(tables, **options)`` for callers that
    already hold the tables.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, **options):
        return fn(ErpTables(spark, root), **options)

    run.on_tables = fn
    return run
