"""CLI entry point: ``python -m pagetrail list`` and ``python -m pagetrail run JOB DATA_DIR``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime
from types import ModuleType

from pagetrail.catalog import JOB_MODULES, collect_jobs, summary
from pagetrail.session import get_or_create_session
from pagetrail.sources.folders import IncompleteFolder
from pagetrail.sources.runs import OutputConflict
from pagetrail.sources.scratch import scratch_scope
from pagetrail.sources.tables import SchemaMismatch
from pagetrail.streaming.feed import Feed, FeedError

_USER_ERRORS = (
    FileNotFoundError,
    SchemaMismatch,
    IncompleteFolder,
    OutputConflict,
    FeedError,
)


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = JOB_MODULES
) -> int:
    parser = _build_parser()
    jobs = collect_jobs(areas)
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(_format_job_list(areas))
        return 0
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; see the command list")

    job = jobs[args.job]
    job_kwargs = _job_parameters(args)
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        parser.error(f"{args.job} takes no {' or '.join(unsupported)} option")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pagetrail").setLevel(logging.INFO)
    spark = get_or_create_session(f"pagetrail {args.job}", args.master)
    try:
        with scratch_scope():
            result_df = job(spark, args.data_dir, **job_kwargs)
            if args.result is None:
                result_df.show(truncate=60)
            else:
                result_df.write.parquet(args.result)
    except _USER_ERRORS as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagetrail")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--result", help="a new folder to save the result in, instead of showing it"
    )
    run_parser.add_argument(
        "--out-dir", help="where a job that writes tables keeps them and resumes from"
    )
    run_parser.add_argument(
        "--store-dir", help="a bucketed theme store to restore visitors from"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--cut", type=_instant, help="when a snapshot is taken, in ISO 8601"
    )
    run_parser.add_argument(
        "--split", type=_instant, help="when a model's training data ends"
    )
    run_parser.add_argument(
        "--share", type=float, help="the share of visitors to sample"
    )
    streaming_group = run_parser.add_argument_group("live jobs")
    streaming_group.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    streaming_group.add_argument(
        "--more-to-come", action="store_true", help="keep recent events waiting"
    )
    streaming_group.add_argument(
        "--poll-seconds", type=int, help="keep running; look for files this often"
    )
    return parser


def _job_parameters(args: argparse.Namespace) -> dict[str, object]:
    option_names = ("out_dir", "store_dir", "cut", "split", "share")
    job_kwargs = {name: getattr(args, name) for name in option_names}
    feed = Feed(args.files_per_batch, not args.more_to_come, args.poll_seconds)
    if feed != Feed():
        job_kwargs["feed"] = feed
    return {name: value for name, value in job_kwargs.items() if value is not None}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _format_job_list(areas: Sequence[ModuleType]) -> str:
    jobs = collect_jobs(areas)
    width, lines = max(map(len, jobs)), []
    for module in areas:
        lines.append(f"{module.__name__}\n")
        lines += [
            f"  {name:{width}}  {summary(jobs[name])}\n" for name in module.__all__
        ]
    return "".join(lines)


if __name__ == "__main__":
    sys.exit(main())
