"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage reads the previous stage's output from a Parquet table under `spark.checkpoint.dir`. Every stage processes
full texts of any length, returns empty output for empty input, and passes extra columns through unchanged regardless
of their names, except that the last stage overwrites an existing `epoch` column.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airshed.llm.contamination import drop_contaminated
from airshed.llm.duplicates import drop_near_duplicates
from airshed.llm.mixing import assign_round_robin_weights, mix_sources
from airshed.llm.personal_data import redact_personal_data
from airshed.llm.quality import drop_low_quality, fit_ratio_floors
from airshed.llm.queries import SOURCE_WEIGHTS, read_table, read_reviewed_findings
from airshed.llm.secrets import fit_and_scan, get_secret_spans
from airshed.plans.checkpoints import working_tables, written
from airshed.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, as well as those with null or empty text."""
    return drop_low_quality(docs, floors=fit_ratio_floors(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-id row per cluster of exact and near duplicates. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Null texts and duplicate clean rows are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their type and recompute `n_chars`. No rows are dropped; null texts stay null."""
    secret_spans = get_secret_spans(
        fit_and_scan(docs, read_reviewed_findings(spark, sf_dir))
    )
    return redact_personal_data(docs, also=secret_spans).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source (null counts as one) to its weight. `epoch` indexes a document's copies."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table under `sf_dir`. Only the final stage's table is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the mix"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
