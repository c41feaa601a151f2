"""Command line: run the daily job or one query over a folder of input tables.

    python -m stationflow run --data DIR [--run-ts "2026-04-01 06:00:00"]
    python -m stationflow query temp_trends --data DIR [--out PATH] [--show 20]

``--master`` defaults to the launcher's setting (``spark-submit``) or
``local[*]``.  Written tables go under ``spark.checkpoint.dir`` (or the
warehouse folder when that is unset).
"""

from __future__ import annotations

import argparse
import inspect
import os

from stationflow.plans import queries, runs
from stationflow.session import build_session


def _registry() -> dict:
    found = {}
    for module in (queries, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and params[:2] == ["spark", "data_dir"] and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stationflow", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="the daily run on fresh tables, printing one status row per step")
    run.add_argument("--data", required=True)
    run.add_argument("--run-ts", default=queries.DEFAULT_RUN_TS)
    query = sub.add_parser("query", help="one query; shows rows or writes Parquet")
    query.add_argument("name", choices=sorted(_registry()))
    query.add_argument("--data", required=True)
    query.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    query.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    # spark-submit starts this process with a gateway and its own master setting.
    launched = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = build_session(args.master or ("" if launched else "local[*]"))
    if args.command == "run":
        runs.daily_weather_run(spark, args.data, args.run_ts).show(truncate=False)
    else:
        df = _registry()[args.name](spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
