"""Run a corpus job from the command line."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mixwell.llm import queries
from mixwell.llm.warc import build_derivatives

TABLE_JOBS = (
    queries.simhash_groups,
    queries.bpe_round_trip,
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.license_scan,
    queries.personal_data,
    queries.nearest_embeddings,
    queries.document_languages,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to a new directory."""
    parser = argparse.ArgumentParser(prog="python -m mixwell.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*TABLE_JOBS, build_derivatives):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("input", help="a folder of tables, or of WARC files")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("mixwell").getOrCreate()
    if args.job is build_derivatives:
        build_derivatives(spark, args.input, args.output).groupBy(
            "problem"
        ).count().show()
    else:
        args.job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
