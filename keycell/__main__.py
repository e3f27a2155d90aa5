"""Command line: run a load or a report with the current (or a new) Spark session.

    python -m keycell report region_load_profile /data/guests --out /data/out/profile
    python -m keycell load-table src.guest_profiles keyed.guest_master
    python -m keycell load-text /landing/userinfo keyed.guest_master
    python -m keycell apply-changes /landing/changes keyed.guest_master
    python -m keycell load-cells hashed src.guest_profiles cells.guest_hashed \\
        --splits meta.region_splits --splits-name guest_hashed --save

Under spark-submit the session comes from the submission; work folders go under its
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m keycell")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run a report over a folder of <table>.parquet files")
    r.add_argument("name")
    r.add_argument("data_dir")
    r.add_argument("--out", help="write the result as Parquet here instead of printing it")

    t = sub.add_parser("load-table", help="upsert a catalog table into a keyed table by ID")
    t.add_argument("source")
    t.add_argument("target")

    x = sub.add_parser("load-text", help="upsert delimited text files into a keyed table by ID")
    x.add_argument("path")
    x.add_argument("target")

    c = sub.add_parser("apply-changes", help="apply a Parquet change log to a keyed table")
    c.add_argument("path")
    c.add_argument("target")

    lc = sub.add_parser("load-cells", help="bulk load a catalog table as cells")
    lc.add_argument("key", choices=["natural", "hashed"])
    lc.add_argument("source")
    lc.add_argument("table")
    lc.add_argument("--splits", help="catalog table of (table_name, region_no, start_key)")
    lc.add_argument("--splits-name", help="table_name to take from --splits")
    lc.add_argument("--files-per-region", type=int)
    lc.add_argument("--save", action="store_true")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    from keycell.plans import loads, reports

    if args.command == "report":
        fn = getattr(reports, args.name, None)
        if fn is None or args.name.startswith("_") or not callable(fn):
            raise SystemExit(f"no report named {args.name}")
        df = fn(spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
            return {"report": args.name, "out": args.out}
        df.show(truncate=False)
        return {"report": args.name}
    if args.command == "load-table":
        rep = loads.load_table_to_keyed(spark, args.source, args.target)
    elif args.command == "load-text":
        rep = loads.load_text_to_keyed(spark, args.path, args.target)
    elif args.command == "apply-changes":
        rep = loads.apply_keyed_changes(spark, args.target, spark.read.parquet(args.path))
    else:
        from keycell.operators.layout import start_keys_from

        keys = [b""]
        if args.splits:
            keys = start_keys_from(spark.table(args.splits), args.splits_name)
        job = loads.load_cells_natural if args.key == "natural" else loads.load_cells_hashed
        rep = job(spark, spark.table(args.source), args.table, keys, save=args.save,
                  files_per_region=args.files_per_region)
    return {
        "table": rep.table, "loaded": rep.loaded, "counts": rep.counts,
        "staged_path": rep.staged_path, "quarantine_path": rep.quarantine_path,
    }


if __name__ == "__main__":
    print(json.dumps(main(sys.argv[1:])))
