"""Run one of the text operators over a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airshed.llm import queries
from airshed.session import build_session

JOBS = {
    "personal-data": queries.personal_data_report,
    "quality": queries.quality_report,
    "licenses": queries.license_report,
    "chat": queries.formatted_conversations,
    "mix": queries.source_mix_report,
    "duplicates": queries.near_duplicate_report,
    "secrets": queries.secret_report,
    "contamination": queries.contamination_report,
    "languages": queries.language_report,
    "urls": queries.url_report,
    "fingerprints": queries.fingerprint_report,
    "manifest": queries.dataset_manifest,
    "whitening": queries.whitening_report,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m airshed.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"airshed.llm {args.job}")
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
