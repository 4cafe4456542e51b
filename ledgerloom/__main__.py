"""Run one job over an extract folder and write its result.

    python -m ledgerloom <job> <extract folder> <output folder> [--format parquet|json|csv]
    python -m ledgerloom --list

The session comes from the environment (spark-submit settings or
spark-defaults); set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from ledgerloom.plans import accounting_facts, checkup_reports, cube_reports, dimension_tables, order_documents
from ledgerloom.plans import maintenance
from ledgerloom.session import build_session
from ledgerloom.sources import jdbc, ledger_extract


def _jobs() -> dict:
    modules = [cube_reports, dimension_tables, checkup_reports, order_documents, accounting_facts]
    jobs = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and hasattr(fn, "on_tables"):
                jobs[name] = fn
    jobs["check_fact_integrity"] = maintenance.check_fact_integrity
    jobs["ledger_load_profile"] = maintenance.ledger_load_profile
    jobs["repair_bank_links"] = maintenance.repair_bank_links_job
    jobs["conform_ledger_extract"] = ledger_extract.conform_ledger_extract
    jobs["extract_erp_tables"] = jdbc.extract_erp_tables
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Run a ledgerloom job")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder with one <table>.parquet per ERP table")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error("give a known job, an extract folder and an output folder (see --list)")
    spark = build_session()
    df = jobs[args.job](spark, args.folder)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
