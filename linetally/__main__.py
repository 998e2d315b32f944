"""Command line: ``python -m linetally JOB --input PATH [--input PATH] --output PATH``.

Examples::

    python -m linetally word_count --input landing/prose_lines.parquet --output out/words
    python -m linetally token_count_excluding --input tokens.parquet --input blacklist.parquet --output out/t
    python -m linetally whitelist_students --input locations/ --input students/ --output out/w --format text
    python -m linetally score_sharded_sort --input scores.parquet --output out/s --option shards=2
    python -m linetally stream_word_count --input landing/prose/ --output tables/words \\
        --checkpoint chk/words --once
    python -m linetally word_count_incremental_merge --input prose_lines.parquet --output state/words
"""

from __future__ import annotations

import argparse
import sys

from linetally.jobs import DAILY_JOBS, JOBS, STREAM_JOBS, run_daily_merge, run_stream
from linetally.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="linetally", description="Run a linetally job.")
    parser.add_argument("job", choices=sorted({*JOBS, *STREAM_JOBS, *DAILY_JOBS}))
    parser.add_argument("--input", action="append", required=True, help="input location (repeat for two inputs)")
    parser.add_argument("--output", required=True,
                        help="output folder (batch jobs: must not exist; day merges: the state folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"], help="batch input format")
    parser.add_argument("--checkpoint", help="streaming jobs: checkpoint folder")
    parser.add_argument("--once", action="store_true", help="streaming jobs: process what has landed, then stop")
    parser.add_argument("--option", action="append", default=[], help="job option as key=value")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    arity = JOBS[args.job][0] if args.job in JOBS else STREAM_JOBS.get(args.job) or DAILY_JOBS[args.job]
    if len(args.input) != arity:
        parser.error(f"{args.job} takes {arity} input location(s)")
    options = dict(o.split("=", 1) for o in args.option)
    spark = build_session(args.master, f"linetally-{args.job}")
    if args.job in STREAM_JOBS:
        if not args.checkpoint:
            parser.error("streaming jobs need --checkpoint")
        run_stream(spark, args.job, args.input, args.output, args.checkpoint, once=args.once, **options)
    elif args.job in DAILY_JOBS:
        run_daily_merge(spark, args.job, args.input, args.output)
    else:
        JOBS[args.job][1](spark, args.input, args.output, input_format=args.format, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
