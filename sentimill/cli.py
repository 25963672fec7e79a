"""Run a review sentiment job on Spark and show its result."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence

from sentimill.catalog import Job, discover_jobs
from sentimill.errors import JobError
from sentimill.plans.model_analysis import evaluate_golden_set
from sentimill.session import build_session

EXIT_SUCCESS = 0
EXIT_CASES_FAILED = 1
EXIT_JOB_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    name, n_rows, save_path, conf = (
        options.pop(key) for key in ("job", "rows", "save", "conf")
    )
    job = discover_jobs()[name]

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("sentimill").setLevel(logging.INFO)
    spark = build_session(f"sentimill {name}", dict(conf))
    try:
        result_df = job(spark, **options)
    except JobError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return EXIT_JOB_ERROR

    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(n_rows, truncate=60, vertical=len(result_df.columns) > 12)
    if job is evaluate_golden_set and result_df.first().status != "success":
        return EXIT_CASES_FAILED
    return EXIT_SUCCESS


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="sentimill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--rows", type=int, default=50, help="result rows to show"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    dir_kwargs = {"required": True, "metavar": "DIR"}
    parser.add_argument(
        "--data", dest="data_dir", help="folder of the tables", **dir_kwargs
    )
    if "output_dir" in parameters:
        parser.add_argument(
            "--output", dest="output_dir", help="may equal --data", **dir_kwargs
        )
    for name, parameter in parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=next(
                iter(typing.get_args(parameter.annotation)), parameter.annotation
            ),
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default!r}",
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not '{text}'")
    return key, value
