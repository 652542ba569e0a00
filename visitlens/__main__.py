"""Command line: run one job over a data folder and write or show its result.

    python -m visitlens JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]

JOB is a job name such as conversion_by_source or train_full_model; see
``python -m visitlens --list``. Jobs that write tables or models write below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from visitlens.plans import analysis, ingest, loads, modeling

MODULES = [analysis, ingest, loads, modeling]


def jobs() -> dict:
    """Public job functions of the plan modules: name → function of (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    spark = SparkSession.builder.appName(f"visitlens-{args.job}").getOrCreate()
    df = table[args.job](spark, args.data_dir)
    if args.out:
        writer = df.write
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
