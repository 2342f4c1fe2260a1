"""Run one corpus operator on a data directory: ``python -m lossbook.llm NAME --data --output``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lossbook.llm import queries
from lossbook.session import build_session

JOBS = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.document_token_counts,
    queries.document_fingerprints,
    queries.language_model_scores,
    queries.document_toxicity,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.packed_documents,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="lossbook.llm", description="Training-data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
