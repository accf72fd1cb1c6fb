"""Command line: run the CRM jobs on a folder of exports.

    python -m dealcraft refresh   --data DIR --out DIR [--stop-after STAGE]
    python -m dealcraft master    --data DIR --out DIR
    python -m dealcraft export    --data DIR --out DIR
    python -m dealcraft quarantine --data DIR --out DIR

``master --text`` reads semicolon-separated ``<table>.csv`` exports instead of Parquet.
"""

from __future__ import annotations

import argparse

from dealcraft.plans.audits import write_quarantine
from dealcraft.plans.jobs import STAGES, bi_export, end_to_end_refresh, master_from_text, write_master
from dealcraft.session import create_session
from dealcraft.sources.tables import load_crm_tables


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="dealcraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=("refresh", "master", "export", "quarantine"))
    parser.add_argument("--data", required=True, help="folder with the five CRM Parquet tables")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--stop-after", choices=STAGES, default=None)
    parser.add_argument("--text", action="store_true", help="the exports are semicolon-separated text (master only)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.text and args.job != "master":
        parser.error("--text goes with the master job")

    spark = create_session(f"dealcraft-{args.job}", args.master)
    if args.job == "refresh":
        end_to_end_refresh(spark, args.data, args.out, args.stop_after).show(truncate=False)
    elif args.job == "master":
        if args.text:
            master = master_from_text(spark, args.data, output_dir=args.out)
        else:
            master = write_master(spark, args.data, args.out)
        print(f"master rows: {master.count()}")
    elif args.job == "export":
        bi_export(spark, args.data, args.out).show(truncate=False)
    else:
        valid, quarantined = write_quarantine(spark, load_crm_tables(spark, args.data), args.out)
        print(f"valid lines: {valid}\nquarantined lines: {quarantined}")


if __name__ == "__main__":
    main()
