"""Command line: list the jobs, or run one and write its result.

    spark-submit --py-files tablewise.zip -m tablewise list
    spark-submit ... -m tablewise run mortality_rate_by_country --input /data/tables --output /out/rates
    spark-submit ... -m tablewise run movies_drama_count --input /landing/listings --show 20

``--input`` is the folder of Parquet tables for batch and topic jobs, and the landing folder
of CSV files for the listing and rating stream jobs. Without ``--output`` the result is
printed. A stream job run again with the same ``--run-folder`` goes on where it stopped; with
``--every "1 minute"`` it keeps reading new input until it is stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablewise.jobs import JOBS, describe
from tablewise.session import build_session
from tablewise.streaming.runner import RunDirs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewise")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="tables folder, or landing folder for file streams")
    run.add_argument("--output", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    run.add_argument("--run-folder", help="checkpoint and output of a stream job, to go on from there next time")
    run.add_argument("--every", help="interval at which a stream job looks for new input until it is stopped")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name}: {describe(name)}")
        return 0

    options = {}
    if args.run_folder or args.every:
        if "dirs" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(f"{args.job} is not a stream job with a run folder")
        if not args.run_folder:
            parser.error("--every needs --run-folder, where the result is kept")
        options["dirs"] = RunDirs.under(args.run_folder, args.every)
    spark = build_session(f"tablewise {args.job}")
    result = JOBS[args.job](spark, args.input, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
