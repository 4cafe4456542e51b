"""Extract ERP tables into Parquet: JDBC reads split into key ranges of similar size.

A JDBC table is read by concurrent queries, each covering one range of a
numeric key.  The ranges are cut from row counts per stretch of keys, so gaps
and crowded stretches don't leave one task with most of the table.  The
extracts are written through the same column contracts the jobs read, and the
ledger is partitioned by accounting month on the way out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day, month_key
from ledgerloom.schemas import CONTRACTS
from ledgerloom.sources.tables import conform

# Every table that a job reads, with the key its reads are split on.
EXTRACT_KEYS = {name: contract.fieldNames()[0] for name, contract in CONTRACTS.items()}


def even_ranges(count: Callable[[int, int, int], list[tuple[int, int]]], low: int, high: int, parts: int,
                steps: int = 1000) -> list[tuple[int, int]]:
    """Cut the keys from ``low`` up to ``high`` (excluded) into about ``parts`` ranges of similar row counts.

    ``count(low, high, width)`` returns the start and row count of every stretch of
    ``width`` keys that holds rows.  A stretch with over a quarter of a range's rows is counted again in
    finer steps, down to single keys.
    """
    counted, open_stretches, share = [], [(low, high)], None
    while open_stretches:
        start, end = open_stretches.pop()
        width = max(1, -(-(end - start) // steps))
        rows = count(start, end, width)
        share = share or sum(n for _, n in rows) / parts
        for at, n in rows:
            if n > share / 4 and width > 1:
                open_stretches.append((at, min(at + width, end)))
            else:
                counted.append((at, n))
    ranges, begin, held = [], low, 0
    for at, n in sorted(counted):
        if held and held + n / 2 > share:
            ranges.append((begin, at))
            begin, held = at, 0
        held += n
    return [*ranges, (begin, high)]


@dataclass
class JdbcSource:
    """A database reached over JDBC (driver jar on the classpath)."""
    url: str
    properties: dict = field(default_factory=dict)
    partitions: int = 64

    def read(self, spark: SparkSession, name: str, key: str | None = None) -> DataFrame:
        if key is None or self.partitions <= 1:
            return spark.read.jdbc(self.url, name, properties=self.properties)
        def rows_of(query: str) -> list:
            return spark.read.jdbc(self.url, f"({query}) q", properties=self.properties).collect()

        def count(low: int, high: int, width: int) -> list[tuple[int, int]]:
            step = f"FLOOR(({key} - {low}) / {width})"
            return [(low + int(r[0]) * width, int(r[1])) for r in rows_of(
                f"SELECT {step} AS step, COUNT(*) AS n FROM {name} WHERE {key} >= {low} AND {key} < {high} GROUP BY {step}")]

        low, high = rows_of(f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}")[0]
        if low is None:
            return spark.read.jdbc(self.url, name, properties=self.properties)
        ranges = even_ranges(count, int(low), int(high) + 1, self.partitions)
        wanted = [f"{key} >= {start} AND {key} < {end}" for start, end in ranges]
        return spark.read.jdbc(self.url, name, predicates=[*wanted, f"{key} IS NULL"], properties=self.properties)


@dataclass
class ParquetSource:
    """Tables already exported as ``<root>/<name>.parquet``."""
    root: str

    def read(self, spark: SparkSession, name: str, key: str | None = None) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{name}.parquet")


def extract_tables(spark: SparkSession, source, out_root: str, names=None) -> DataFrame:
    """Write each table through its contract to ``<out_root>/<name>.parquet``.

    The ledger is partitioned by accounting month.  Returns one row per
    table with the number of rows written, counted from the written files.
    """
    names = list(names or EXTRACT_KEYS)
    counts = None
    for name in names:
        df = conform(source.read(spark, name, EXTRACT_KEYS.get(name)), CONTRACTS[name], name)
        target = f"{out_root}/{name}.parquet"
        if name == "fact_acct":
            df.withColumn("acct_month", month_key(accounting_day("dateacct"))).write.mode("overwrite") \
                .partitionBy("acct_month").parquet(target)
        else:
            df.write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))
        counts = written if counts is None else counts.unionByName(written)
    return counts


def extract_erp_tables(spark: SparkSession, root: str, out_root: str | None = None, jdbc_url: str | None = None,
                       properties: dict | None = None, partitions: int = 64) -> DataFrame:
    """Extract the ERP tables the jobs read into ``out_root``.

    With ``jdbc_url`` the tables are read from the database in parallel key
    ranges; without it ``root`` is taken as a folder of exported Parquet
    tables (the same layout the jobs read).  ``out_root`` defaults to a fresh
    folder under the session's checkpoint folder.
    """
    from ledgerloom.session import new_work_dir

    source = JdbcSource(jdbc_url, properties or {}, partitions) if jdbc_url else ParquetSource(root)
    return extract_tables(spark, source, out_root or new_work_dir(spark, "extract"))
