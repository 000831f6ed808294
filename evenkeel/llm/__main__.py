"""Run one corpus job: ``python -m evenkeel.llm <job> --input <folder> --result <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from evenkeel.llm import jobs
from evenkeel.llm.inputs import corpus_shuffle_settings
from evenkeel.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.token_counts,
        jobs.chat_formatting,
        jobs.quality_rules,
        jobs.secret_scan,
        jobs.line_dedup,
        jobs.benchmark_decontamination,
        jobs.sequence_packing,
        jobs.language_identification,
        jobs.ngram_jaccard_join,
        jobs.document_sharding,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="evenkeel.llm", description="Spark jobs that prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--input", required=True, help="folder with the corpus tables"
        )
        job_parser.add_argument(
            "--result", required=True, help="new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    with corpus_shuffle_settings(spark, args.input):
        JOBS[args.job](spark, args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
