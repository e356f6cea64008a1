"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from riskloom.plans import (
    backfill,
    clean,
    explore,
    ingest,
    predict,
    report,
    selection,
    train,
)
from riskloom.session import build_session
from riskloom.sources.scratch import cleanup_scratch
from riskloom.streaming import exams, monitoring, serving
from riskloom.streaming.runner import Pace

JOBS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "clean": clean.clean_files,
    "explore": explore.explore_table,
    "tune": train.tune_forest,
    "train": selection.train_and_select,
    "train-from-files": selection.train_from_files,
    "report": report.report_runs,
    "predict": predict.score_exams,
    "validate": predict.validate_stored_requests,
    "backfill": backfill.backfill_dashboard,
    "refresh-exams": exams.refresh_exam_files,
    "profile-exams": exams.profile_exams,
    "serve": serving.serve_requests,
    "train-then-serve": serving.train_then_serve,
    "count-rejections": serving.count_rejections,
    "ingest-logs": monitoring.ingest_logs,
    "count-requests": monitoring.count_requests,
    "track-latencies": monitoring.track_latencies,
    "track-rates": monitoring.track_request_rates,
    "dashboard": monitoring.run_dashboard,
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "riskloom",
) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    if "every" in options:
        options["pace"] = Pace(
            *map(options.pop, ("every", "max_files", "forget_after"))
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        job(spark, **options).show()
    finally:
        cleanup_scratch(spark)


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_type = parameter.annotation
            if arg_type in (str, str | None):
                subparser.add_argument(flag, required=arg_type is str)
            elif arg_type in (int, float):
                default = parameter.default
                subparser.add_argument(
                    flag, type=arg_type, default=default, help=f"default: {default}"
                )
            elif arg_type is Pace:
                subparser.add_argument(
                    "--every", help="keep running, e.g. every '15 seconds'"
                )
                subparser.add_argument(
                    "--max-files", type=int, help="files to take per batch"
                )
                subparser.add_argument(
                    "--forget-after", help="how long to keep ids, e.g. '2 days'"
                )
    return parser
