"""Command line: run one job over a data folder and show or save its result.

    python -m cinemetrics list
    python -m cinemetrics run tagged_reports --data /data/landed [--out /data/out] [--show 20]
    python -m cinemetrics publish --data /data/landed --dest /data/published [--mode overwrite]
"""

from __future__ import annotations

import argparse
import inspect

from cinemetrics.plans import catalog_jobs, published_jobs, rating_jobs


def jobs() -> dict:
    found = {}
    for module in (catalog_jobs, rating_jobs, published_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinemetrics")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    pub = sub.add_parser("publish")
    pub.add_argument("--data", required=True)
    pub.add_argument("--dest", required=True)
    pub.add_argument("--mode", default="append", choices=["append", "overwrite"])
    pub.add_argument("--reports", nargs="*")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return

    from cinemetrics.session import local_session

    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    if args.cmd == "run":
        df = jobs()[args.job](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        from cinemetrics.plans.publish_jobs import publish_from_folder

        publish_from_folder(spark, args.data, args.dest, args.reports, args.mode)


if __name__ == "__main__":
    main()
