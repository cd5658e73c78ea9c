"""Find natural clusters in CSV files of x,y points and list the outliers of each cluster."""

import argparse
import inspect
import math
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple, NoReturn

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from outskirts.jobs import outlier_search
from outskirts.operators.zscore import ShapeCutoffs
from outskirts.plans.scratch import new_scratch_path
from outskirts.session import build_session
from outskirts.sources.csv_points import read_csv_points


class JobSpec(NamedTuple):
    """A job function and whether its input files have a header by default."""

    job: Callable[..., outlier_search.JobResult]
    header: bool


COMMANDS = {
    "zscore": JobSpec(outlier_search.zscore_job, header=False),
    "zscore-per-file": JobSpec(outlier_search.per_file_zscore_job, header=False),
    "inspect": JobSpec(outlier_search.inspection_job, header=True),
    "dbscan": JobSpec(outlier_search.dbscan_job, header=True),
    "self-tuned-dbscan": JobSpec(outlier_search.self_tuned_dbscan_job, header=True),
    "autoencoder": JobSpec(outlier_search.autoencoder_job, header=True),
    "trained-autoencoder": JobSpec(outlier_search.trained_autoencoder_job, header=True),
    "two-detectors": JobSpec(outlier_search.two_detector_job, header=True),
}


class NumericOption(NamedTuple):
    """A command-line option that accepts a positive number."""

    kind: type[int] | type[float]
    meaning: str
    most: float = math.inf

    def parse(self, text: str) -> float:
        """Parse the argument and validate that it is finite and in range."""
        value = self.kind(text)
        if not (0 < value <= self.most and math.isfinite(value)):
            raise argparse.ArgumentTypeError(f"{text} is out of range")
        return value


# A job exposes the OPTIONS in its signature. SHAPE_OPTIONS map to the fields of its `cutoffs`.
OPTIONS = {
    "k": NumericOption(int, "the number of k-means centres"),
    "n_clusters": NumericOption(int, "the number of final clusters"),
    "cutoff": NumericOption(float, "the z-score beyond which a point is an outlier"),
    "eps": NumericOption(float, "the radius of a neighbourhood, in scaled units"),
    "min_samples": NumericOption(
        int, "how many points a core point has within the radius"
    ),
    "percentile": NumericOption(
        float, "the percentile of a cluster's errors that still passes", 100
    ),
}
SHAPE_OPTIONS = {
    "wide": NumericOption(float, "the z-score cut-off of wide clusters"),
    "other": NumericOption(float, "the z-score cut-off of all other clusters"),
    "aspect_ratio": NumericOption(
        float, "the width over height beyond which a cluster is wide"
    ),
}


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job on an input path. On invalid arguments, print usage and exit with status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        points = read_csv_points(spark, args.path, header=args.header)
    except AnalysisException as exc:
        parser.error(exc.getMessage())
    job_kwargs, shape_kwargs = (
        {name: getattr(args, name) for name in options if name in args}
        for options in (OPTIONS, SHAPE_OPTIONS)
    )
    if shape_kwargs:
        job_kwargs["cutoffs"] = ShapeCutoffs(**shape_kwargs)
    result = args.job(points, args.output or new_scratch_path(spark), **job_kwargs)
    for name, report in result.reports.items():
        if args.output:
            print(f"{name}: {result.path}/{name}")
        else:
            print(f"{name}:")
            _print_report(report)
    print(f"Run time: {result.seconds:.1f} seconds")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="outskirts", usage="%(prog)s JOB path [options]", description=__doc__
    )
    subparsers = parser.add_subparsers(prog=parser.prog, required=True, metavar="JOB")
    for name, (job, header) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "path", help="a CSV file, a folder of them, or a pattern"
        )
        subparser.add_argument(
            "--header",
            action=argparse.BooleanOptionalAction,
            default=header,
            help="whether each file begins with a header (default: %(default)s)",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="keep all points and reports here; print no outliers",
        )
        parameters = inspect.signature(job).parameters
        job_options = {
            key: option for key, option in OPTIONS.items() if key in parameters
        }
        if "cutoffs" in parameters:
            job_options |= SHAPE_OPTIONS
        for key, option in job_options.items():
            flag = f"--{key.replace('_', '-')}"
            subparser.add_argument(
                flag, type=option.parse, default=argparse.SUPPRESS, help=option.meaning
            )
    return parser


def _print_report(report: DataFrame) -> None:
    """Print a report one partition at a time, with cluster headings if it has ``group_no``."""
    if "group_no" not in report.columns:
        for row in report.toLocalIterator():
            print(*row, sep=",")
        return
    current_group = None
    for row in report.orderBy("group_no", "x", "y").toLocalIterator():
        if row.group_no != current_group:
            current_group = row.group_no
            eps_suffix = f", eps: {row.eps}" if "eps" in row else ""
            print(f"Cluster {row.group_no}{eps_suffix}, outliers: {row.n_outliers}")
        if row.n_outliers:
            print(row.x, row.y, sep=",")
