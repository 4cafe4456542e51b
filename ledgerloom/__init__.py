"""Ledger analytics and order check-up datasets on Spark.

The package turns general-ledger postings into an enriched, month-partitioned
fact table (built in one pass, refreshed in bounded batches or loaded from a
file stream), answers multidimensional questions about it (credit, debit and
balance along account and cost-centre trees, partners, products, periods,
calendar days and source documents, with subtotals, cross totals and pivots),
and computes order check-up datasets for every order in one job.

Sub-packages:

* ``sources``   - reading and conforming ERP extracts (Parquet or JDBC).
* ``functions`` - Column expressions: labels, calendar parts, number formats.
* ``operators`` - DataFrame-to-DataFrame building blocks (trees, cube, facts,
  dates, check-up lines, updates).
* ``plans``     - the named jobs that combine operators into whole results.
* ``streaming`` - the Structured Streaming loader of the fact table.
"""

__all__ = ["session"]
