"""Cluster vectors with Gaussian mixtures on Spark."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mixwell import plans
from mixwell.functions.kernels import EIGENVALUE_CUTOFF
from mixwell.functions.text import SEPARATORS
from mixwell.operators.em import Em, FitError
from mixwell.operators.preparation import infer_dimension
from mixwell.plans.clustering import (
    cluster_files_separately,
    cluster_points,
    cluster_text_files,
)
from mixwell.plans.exchange import label_text_files
from mixwell.sources.models import load_model, to_components
from mixwell.sources.tables import overwrite_table
from mixwell.sources.text import parse_vectors, read_lines
from mixwell.streaming.labelling import LineLabeller
from mixwell.streaming.runner import read_text_stream


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to public ``mixwell.plans`` functions requiring only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and required == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def _cluster_text(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "dim": args.dim,
        "reg": args.reg,
        "cutoff": args.cutoff,
        "separator": args.separator,
    }
    result = cluster_text_files(
        spark, args.input, args.k, args.output, args.order, args.seed, **options
    )
    _show_model(result.model)


def _cluster_table(spark: SparkSession, args: argparse.Namespace) -> None:
    points = spark.read.parquet(args.input).withColumn("features", expr(args.features))
    options = {
        "dim": args.dim,
        "row_id": args.id,
        "reg": args.reg,
        "cutoff": args.cutoff,
    }
    result = cluster_points(
        points, args.k, args.output, args.order, args.seed, **options
    )
    _show_model(result.model)


def _cluster_files(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_lines(spark, args.input)
    dim = args.dim or infer_dimension(parse_vectors(lines, separator=args.separator))
    em = Em(order=args.order, max_iter=args.max_iter, reg=args.reg)
    options = {"cutoff": args.cutoff, "separator": args.separator}
    labelled = cluster_files_separately(
        lines, args.k, dim, em, args.output, args.seed, **options
    )
    labelled.select("file_name", "n_points", "iterations").distinct().show(
        truncate=False
    )


def _show_model(model: DataFrame) -> None:
    to_components(model).drop("model_name").show(n=1000, truncate=200, vertical=True)


def _label_text(spark: SparkSession, args: argparse.Namespace) -> None:
    model = load_model(spark, args.model, args.name)
    label_text_files(spark, args.input, model, args.output, args.separator)


def _watch_text(spark: SparkSession, args: argparse.Namespace) -> None:
    job = LineLabeller(spark, args.output, load_model(spark, args.model, args.name))
    lines = read_text_stream(spark, args.input)
    if args.once:
        job.catch_up(lines).show(truncate=False)
    else:
        job.start(lines).awaitTermination()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(
        spark, args.data_dir, **({"output": args.output} if accepts_output else {})
    )
    if args.output:
        result = overwrite_table(result, args.output, "result")
    result.show(truncate=False)


def _add_fit_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input")
    parser.add_argument("k", type=int, help="the number of clusters")
    parser.add_argument("output", help="the folder that receives the results")
    parser.add_argument(
        "--order",
        type=float,
        default=6,
        help="stop at 10^-ORDER of the first gain (default 6)",
    )
    parser.add_argument(
        "--seed", type=int, default=1, help="picks the start (default 1)"
    )
    parser.add_argument(
        "--dim", type=int, help="the vector length (default: the most common)"
    )
    parser.add_argument(
        "--reg", type=float, default=0.0, help="added to covariance diagonals"
    )
    parser.add_argument(
        "--cutoff",
        type=float,
        default=EIGENVALUE_CUTOFF,
        help="eigenvalues up to this share of the largest count as zero (default %(default).2g)",
    )


def _add_label_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input")
    parser.add_argument("model", help="a model table")
    parser.add_argument("output", help="the folder that receives the results")
    parser.add_argument(
        "--name", default="fitted", help="the model's name in that table"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mixwell", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    text_parser = subparsers.add_parser(
        "cluster-text", help="cluster text files together"
    )
    _add_fit_arguments(text_parser)
    text_parser.set_defaults(action=_cluster_text)

    files_parser = subparsers.add_parser(
        "cluster-files", help="cluster each file of a folder on its own"
    )
    _add_fit_arguments(files_parser)
    files_parser.add_argument(
        "--max-iter", type=int, default=100, help="the most updates per file"
    )
    files_parser.set_defaults(action=_cluster_files, reg=1e-6)

    table_parser = subparsers.add_parser(
        "cluster-table", help="cluster a Parquet table"
    )
    _add_fit_arguments(table_parser)
    table_parser.add_argument(
        "--features", default="features", help="a column, or SQL like 'array(a, b)'"
    )
    table_parser.add_argument("--id", help="a column that identifies each row")
    table_parser.set_defaults(action=_cluster_table)

    label_parser = subparsers.add_parser(
        "label-text", help="label text files with a saved model"
    )
    _add_label_arguments(label_parser)
    label_parser.set_defaults(action=_label_text)

    for subparser in (text_parser, files_parser, label_parser):
        subparser.add_argument(
            "--separator",
            choices=SEPARATORS,
            help="default: commas if a line has any, else blanks",
        )

    watch_parser = subparsers.add_parser(
        "watch-text", help="label text files as they arrive in a folder"
    )
    _add_label_arguments(watch_parser)
    watch_parser.add_argument(
        "--once", action="store_true", help="stop after the files that are there"
    )
    watch_parser.set_defaults(action=_watch_text)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    run_parser.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="the folder that receives the job's tables and its result"
    )
    run_parser.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mixwell").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("mixwell")
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    try:
        args.action(spark, args)
    except FitError as error:
        print(f"mixwell: {error}", file=sys.stderr)
        return 1
    return 0
