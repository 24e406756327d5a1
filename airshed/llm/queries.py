"""Predefined reports with the signature `(spark, data_dir)`. Each runs one operator with its production settings."""

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.chat import format_conversations
from airshed.llm.contamination import flag_contaminated
from airshed.llm.duplicates import cluster_near_duplicates
from airshed.llm.fingerprints import compare_neighbours
from airshed.llm.identifiers import KINDS
from airshed.llm.languages import identify_languages, fit_language_profiles
from airshed.llm.licenses import match_licenses, summarise_licenses
from airshed.llm.merkle import build_manifest
from airshed.llm.mixing import assign_round_robin_weights, compute_mix_allocations
from airshed.llm.personal_data import find_personal_data
from airshed.llm.quality import evaluate_quality, fit_ratio_floors
from airshed.llm.secrets import fit_and_scan
from airshed.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from airshed.llm.whitening import compute_whitened_components
from airshed.plans.frames import project
from airshed.sources.files import StorageFolder

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

# URL allowlist and blocklist for the crawl.
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Hold out a quarter of the documents from language profile training to measure accuracy.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 4 <=> 2"

# Whitening uses fixed-point arithmetic with a scale factor of 1,024 and an offset that keeps values away from zero.
WHITENING = {"components": 8, "scale": 1_024, "offset": 100_000}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_reviewed_findings(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the `findings` table of labelled candidate secrets, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, "findings")
        if StorageFolder(spark, data_dir).exists("findings.parquet")
        else None
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's validated identifier counts by kind, a hash of the validated spans, and all spans."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    count_exprs = {
        f"n_{kind}": f"CAST(size(filter(checked, span -> span.kind = '{kind}')) AS bigint)"
        for kind in KINDS
    }
    return project(
        spans_df,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({serialize_spans('checked')}, 256)",
        spans=serialize_spans("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, compression ratio, and pass/fail result."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, floors=fit_ratio_floors(docs))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document references by name or quotes."""
    return summarise_licenses(match_licenses(read_table(spark, data_dir, "documents")))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat-templated text and training spans for each conversation, or each chunk of a long one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return compute_mix_allocations(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether deduplication retains it."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash", "n_rows"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate secret with a random forest trained on reviewed findings, or synthetic ones if absent."""
    docs = read_table(spark, data_dir, "documents")
    return fit_and_scan(docs, read_reviewed_findings(spark, data_dir)).drop("text_hash")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item is the closest match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.where(f"NOT ({HOLDOUT_PREDICATE})"))
    )
    return project(
        predictions_df,
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "lang_pred",
        "score",
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and the matching rule, if any."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and its overlap with the document that has the next smaller id."""
    return compare_neighbours(read_table(spark, data_dir, "documents")).drop(
        "text", "next_text"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document, source and corpus digests for each document, with the Merkle proof that links them."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the whitened value and whitening diagnostics for each embedding and leading component."""
    return compute_whitened_components(
        read_table(spark, data_dir, "embeddings"), **WHITENING
    )
