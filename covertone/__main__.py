"""Command line: run one job over a data folder and store or show its result.

    python -m covertone outlet_person_report /data/outlets --out /data/reports/people
    python -m covertone csv_folder_report /data/outlets --csv /data/dumps/2016-11-09
    python -m covertone --list
"""

from __future__ import annotations

import argparse
import inspect

from covertone.plans import articles, ingest, insights, model, outputs, people, refresh, report

MODULES = (report, ingest, articles, insights, people, model, outputs, refresh)


def jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job function of the plan modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="covertone", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--csv", help="folder of raw CSV export files, for jobs that start from them")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    from covertone.session import build_session
    spark = build_session(master=args.master)
    df = table[args.job](spark, args.data_dir, **({"csv_dir": args.csv} if args.csv else {}))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=80)


if __name__ == "__main__":
    main()
