"""Command-line interface: ``python -m doortally.llm JOB --input FOLDER --output FOLDER``.

Each output table is named after its job. ``stored_token_ids`` also writes ``token_store`` to the output directory.
"""

import argparse
from collections.abc import Sequence

from doortally.llm import jobs
from doortally.session import build_session
from doortally.sources.sinks import Output

JOBS = (
    jobs.benchmark_contamination,
    jobs.secret_findings,
    jobs.embedding_neighbours,
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.near_duplicate_classes,
    jobs.stored_token_ids,
    jobs.packed_pieces,
    jobs.repeated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="doortally.llm", description="Run a job on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder in which the job keeps its table"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not the configured one"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    options = (
        {"store": f"{args.output}/token_store"}
        if args.job is jobs.stored_token_ids
        else {}
    )
    Output(spark, args.output).table(args.name, args.job(spark, args.input, **options))


if __name__ == "__main__":
    main()
