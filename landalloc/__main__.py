"""Run one job from the command line and write its result.

    python -m landalloc allocation_matrix /data/run42 /out/matrix --format csv
    python -m landalloc --list

With ``--exports``, ``matrix`` and ``split`` work on files of your own instead of a data folder; with
``--matrix``, ``split`` takes a matrix that exists already:

    python -m landalloc split /out/split --exports "exports/*.csv" --regions regions.csv --basins basins.csv \\
        --observed observed.csv --target RockIceDesert --classes snow sparse --years 2010 2030 2050
    python -m landalloc split /out/split --matrix projected.csv --observed observed.csv \\
        --target RockIceDesert --classes snow sparse

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
options (master, memory, ``spark.checkpoint.dir``) apply as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landalloc import settings as S
from landalloc.operators.allocation import LookupFields
from landalloc.plans import audits, comparisons, matrix, observed, split, streams
from landalloc.plans.from_files import InputFiles, matrix_from_files, split_from_files, split_matrix_file
from landalloc.runtime import remove_written
from landalloc.sources.csv_files import write_csv

#: Optional arguments that a job may have besides the session and the data folder.
OPTIONAL = {"path", "run_folder"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plans modules, by name: the functions of (spark, data_dir)."""
    found = {}
    for module in (matrix, observed, split, audits, comparisons, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                given = list(inspect.signature(fn).parameters)
                if given[:2] == ["spark", "data_dir"] and OPTIONAL.issuperset(given[2:]):
                    found[name] = fn
    return dict(sorted(found.items()))


def run_on_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """``matrix`` or ``split`` on the files that the options name."""
    files = InputFiles(args.exports, args.regions, args.basins, args.observed, args.matrix, args.input_format, not args.no_line_breaks)
    fields = LookupFields(args.region_name, args.region_id, args.basin_name, args.basin_id)
    split_options = (args.target, args.classes, args.years, args.subregion, args.year_prefix)
    if args.job == "matrix":
        matrix_from_files(spark, files, args.data, args.years, args.year_prefix, fields=fields)
    elif args.matrix:
        split_matrix_file(spark, files, args.data, *split_options)
    else:
        split_from_files(spark, files, args.data, *split_options, fields=fields)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m landalloc", description="Run a land-allocation job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data", nargs="?", help="folder holding the input tables; with --exports, the output folder")
    parser.add_argument("output", nargs="?", help="output folder")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--single-file", action="store_true", help="write CSV as one file")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    own = parser.add_argument_group("jobs matrix and split on files of your own")
    for name in ("exports", "regions", "basins", "observed", "matrix"):
        own.add_argument(f"--{name}", help="file, folder or pattern")
    own.add_argument("--no-line-breaks", action="store_true", help="text in CSV files has no line breaks: tasks may share a file")
    for name, column in (("region-name", S.REGION_NAME), ("region-id", S.REGION_ID_FIELD), ("basin-name", S.BASIN_NAME), ("basin-id", S.BASIN_ID_FIELD)):
        own.add_argument(f"--{name}", default=column, help="column of the lookup file")
    own.add_argument("--input-format", default="csv", choices=["csv", "parquet", "orc", "json"])
    own.add_argument("--years", type=int, nargs="+", default=S.DEFAULT_YEARS)
    own.add_argument("--target", help="class to split")
    own.add_argument("--classes", nargs="+", help="finer observed classes")
    own.add_argument("--subregion", default=S.BASIN_ID_FIELD, help="column of the observed cover that metric_id holds")
    own.add_argument("--year-prefix", default="", help="what year columns start with")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    own_files = args.exports or args.matrix
    if own_files:
        needed = [args.data] + ([args.regions, args.basins] if args.exports else [])
        needed += [args.observed, args.target, args.classes] if args.job == "split" else [args.exports]
        if args.job not in ("matrix", "split") or args.exports and args.matrix or not all(needed):
            parser.error("matrix needs an output folder, --exports, --regions and --basins; split needs these or --matrix, "
                         "and --observed, --target and --classes")
    elif not (args.job and args.data and args.output):
        parser.error("job, data and output are required")
    elif args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"landalloc {args.job}").getOrCreate()
    try:
        if own_files:
            run_on_files(spark, args)
        elif args.format == "csv":
            write_csv(available[args.job](spark, args.data), args.output, single_file=args.single_file)
        else:
            available[args.job](spark, args.data).write.mode("overwrite").parquet(args.output)
    finally:
        remove_written(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
