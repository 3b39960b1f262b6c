"""Run a job from the command line: ``python -m rampline JOB --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from rampline.jobs import BATCH_JOBS, LOOKUPS, STREAM_JOBS
from rampline.session import build_session, tune_shuffle_partitions
from rampline.sources.slices import Slice

# Lets CI distinguish a failed gate from a crash (1) or a usage error (2).
EXIT_GATE_FAILED = 3

# Per-job SQL predicates matching the result rows that should fail a build.
FAILURE_CONDITIONS = {
    "load_test_gate": "verdict != 'passed'",
    "resource_gate": "status != 'passed'",
    "run_verdicts": "verdict != 'passed'",
    "telemetry_verdicts": "verdict != 'passed'",
    "detect_regressions": "conclusion = 'regression'",
}


def _parse_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


# CLI flag and argparse settings for each supported job parameter.
_OPTIONS = {
    "out_dir": ("--output", {"required": True, "help": "folder for the job's tables"}),
    "run_ids": (
        "--run",
        {"action": "append", "help": "only this run; may be repeated"},
    ),
    "trace_ids": (
        "--trace",
        {"required": True, "nargs": "+", "help": "the ids of the traces"},
    ),
    "period": (
        "--period",
        {"nargs": 2, "type": _parse_timestamp, "help": "only from START to before END"},
    ),
    "now": (
        "--now",
        {
            "required": True,
            "type": _parse_timestamp,
            "help": "the time to judge ages by",
        },
    ),
    "moments": (
        "--as-of",
        {"required": True, "nargs": "+", "type": _parse_timestamp, "help": "likewise"},
    ),
    "limit": ("--limit", {"type": int, "help": "how many to show of each group"}),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "the size of a micro-batch"},
    ),
}

# CLI flag and argparse settings for each ``Slice`` filter field.
_FILTER_OPTIONS = {
    "systems": (
        "--system",
        {"action": "append", "help": "only this system; may be repeated"},
    ),
    "environments": (
        "--environment",
        {"action": "append", "help": "likewise for environments"},
    ),
    "services": ("--service", {"action": "append", "help": "likewise for services"}),
    "runs": ("--run", {"action": "append", "help": "likewise for runs"}),
    "requests": (
        "--request",
        {"action": "append", "help": "likewise for request names"},
    ),
    "levels": (
        "--level",
        {"action": "append", "type": str.upper, "help": "likewise for levels"},
    ),
    "pods": (
        "--pod",
        {"action": "append", "help": "likewise for the beginnings of pod names"},
    ),
    "since": (
        "--since",
        {"type": _parse_timestamp, "help": "only telemetry from this time on"},
    ),
    "until": (
        "--until",
        {"type": _parse_timestamp, "help": "only telemetry before this time"},
    ),
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rampline", description="Load-test analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        return subparser

    for name, job in (BATCH_JOBS | LOOKUPS).items():
        job_parser = add_command(name, _get_doc_summary(job))
        parameters = inspect.signature(job).parameters
        flags = {
            name: option for name, option in _OPTIONS.items() if name in parameters
        }
        if Slice in get_args(parameters["data_dir"].annotation):
            flags |= _FILTER_OPTIONS
        for parameter, (flag, settings) in flags.items():
            job_parser.add_argument(flag, dest=parameter, **settings)
        job_parser.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
        if name in FAILURE_CONDITIONS:
            job_parser.add_argument(
                "--strict",
                action="store_true",
                help=f"exit with code {EXIT_GATE_FAILED} if a run fails or none was judged",
            )

    follow_parser = add_command(
        "follow", "Keep a streaming job running on a folder that is being filled."
    )
    follow_parser.add_argument("stream", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and state"
    )
    follow_parser.add_argument(
        "--every", help='such as "10 seconds"; by default, catch up and stop'
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="limit the size of a micro-batch"
    )
    return parser


def _passes_gate(job_name: str, result_df: DataFrame) -> bool:
    return (
        not result_df.isEmpty()
        and result_df.where(FAILURE_CONDITIONS[job_name]).isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    tune_shuffle_partitions(spark, args.input)
    if args.command == "follow":
        job = STREAM_JOBS[args.stream](
            spark, args.input, args.output, args.files_per_batch
        )
        job.start(args.every).awaitTermination()
        return 0

    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    job_kwargs = {
        name: value for name, value in provided_args.items() if name in _OPTIONS
    }
    filters = {
        name: value for name, value in provided_args.items() if name in _FILTER_OPTIONS
    }
    source = Slice(args.input, **filters) if filters else args.input
    result_df = (BATCH_JOBS | LOOKUPS)[args.command](spark, source, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
    is_strict = getattr(args, "strict", False)
    return (
        EXIT_GATE_FAILED
        if is_strict and not _passes_gate(args.command, result_df)
        else 0
    )
