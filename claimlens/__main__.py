"""Command line: run the claims jobs a data team schedules.

    python -m claimlens land     --data <raw tables> --out <landed tables>
    python -m claimlens export   --data <raw tables> --out <report folders>
    python -m claimlens findings --data <raw tables>
    python -m claimlens query    --data <raw tables> --name <job> [--out <parquet folder>]

``--format csv`` reads ``<table>.csv`` exports instead of Parquet tables.
The session comes from ``spark-submit`` or, when run directly, a local one
with the claims settings (UTC, adaptive execution).
"""

from __future__ import annotations

import argparse
import sys

from claimlens import jobs
from claimlens.plans import metrics, models, pipeline
from claimlens.session import build_session, run_folder
from claimlens.sources.landing import land_tables
from claimlens.sources.tables import CLAIMS_TABLES, ClaimsTables, read_table, table_path


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m claimlens", description="Claims cost and utilization jobs.")
    p.add_argument("command", choices=("land", "export", "findings", "query"))
    p.add_argument("--data", required=True, help="folder holding one <table>.parquet (or .csv) per claims table")
    p.add_argument("--out", help="output folder (replaced on each run)")
    p.add_argument("--name", help="job name for the query command, e.g. by_payer")
    p.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    p.add_argument("--master", help="Spark master when not launched by spark-submit")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("claimlens-cli", master=args.master)
    if args.command == "land":
        _need(args.out, "--out")
        land_tables(spark, args.data, args.out, CLAIMS_TABLES, args.format).show(truncate=False)
    elif args.command == "export":
        _need(args.out, "--out")
        built = pipeline.standard_reports(ClaimsTables(spark, args.data, args.format))
        try:
            pipeline.export_reports(spark, built, args.out).show(truncate=False)
        finally:
            built.release()
    elif args.command == "findings":
        t = ClaimsTables(spark, args.data, args.format)
        enc = models.encounter_claims(t.encounters, t.payers, t.patients)
        pc = models.patient_cost(t.patients, t.encounters)
        metrics.claims_headline_findings(t.patients, t.encounters, t.claims_transactions, enc, pc) \
            .show(vertical=True, truncate=False)
    else:
        _need(args.name, "--name")
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown job {args.name!r}")
        data = args.data
        if args.format == "csv":   # jobs read Parquet tables
            data = run_folder(spark, "csv_tables")
            for name in CLAIMS_TABLES:
                read_table(spark, args.data, name, "csv").write.parquet(table_path(data, name))
        result = job(spark, data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


def _need(value, flag: str) -> None:
    if not value:
        raise SystemExit(f"{flag} is required for this command")


if __name__ == "__main__":
    sys.exit(main())
