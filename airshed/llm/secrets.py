"""Secret scanning: high-recall patterns find candidates, and a random forest filters out false positives."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct, xxhash64

from airshed.llm.secret_candidates import find_candidates
from airshed.llm.secret_examples import generate_synthetic_findings
from airshed.llm.secret_features import (
    NUMERIC_FEATURES,
    Dictionary,
    build_corpus_dictionary,
    with_features,
)
from airshed.plans.checkpoints import working_tables, written
from airshed.plans.frames import with_columns, project, aggregate_by


@dataclass(frozen=True)
class ForestConfig:
    """Random forest settings. Training uses at most `max_findings` findings and their `terms` most frequent terms."""

    max_findings: int = 20_000
    terms: int = 128
    trees: int = 40
    depth: int = 12
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A dictionary and a fitted classifier. If `forest` is None, every candidate is classified as a secret."""

    dictionary: Dictionary
    forest: PipelineModel | None


def fit_secret_model(
    labelled_df: DataFrame,
    dictionary: Dictionary,
    config: ForestConfig = ForestConfig(),
) -> SecretModel:
    """Fit a random forest on labelled findings: `value`, `before`, `after`, `path` and the label `is_secret`.

    If there are more than `config.max_findings` rows, those with the smallest hashes are used, so training is
    reproducible. Unlabelled rows are ignored and null strings are treated as empty. No forest is fitted unless both
    classes are present.
    """
    valid_df = labelled_df.select(
        "value", "before", "after", "path", "is_secret"
    ).where("is_secret IS NOT NULL")
    stages = [
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=config.trees,
            maxDepth=config.depth,
            featureSubsetStrategy="onethird",
            seed=config.seed,
        ),
    ]
    with working_tables(labelled_df.sparkSession) as checkpoint:
        features_df = with_features(
            checkpoint(_sample_by_hash(valid_df, config.max_findings)), dictionary
        )
        train_df = checkpoint(
            project(
                features_df,
                *NUMERIC_FEATURES,
                "terms",
                label="CAST(is_secret AS double)",
            )
        )
        if train_df.select("label").distinct().count() < 2:
            return SecretModel(dictionary, None)
        pipeline_model = Pipeline(
            stages=[_build_context_vectorizer(train_df, config.terms), *stages]
        ).fit(train_df)
    # Drop the training summary: it references the session, which is not serializable once it has run an `Observation`.
    pipeline_model.stages[-1]._java_obj.setSummary(
        labelled_df.sparkSession._jvm.scala.Option.empty()
    )
    return SecretModel(dictionary, pipeline_model)


def classify_candidates(
    candidates_df: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add each candidate's predicted `probability` of being a secret, and set `is_secret` if it is at least `threshold`."""
    passthrough_cols = [
        column
        for column in candidates_df.columns
        if column not in ("probability", "is_secret")
    ]
    if model.forest is None:
        return with_columns(
            candidates_df.select(*passthrough_cols), probability="1D", is_secret="true"
        )
    packed_df = candidates_df.select(
        struct(*passthrough_cols).alias("row"), "value", "before", "after", "path"
    )
    predictions_df = model.forest.transform(with_features(packed_df, model.dictionary))
    scored_df = predictions_df.select(
        "row.*", vector_to_array("probability")[1].alias("probability")
    )
    return with_columns(scored_df, is_secret=f"probability >= {threshold}")


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Find and classify all candidate secrets in a corpus. Only SHA-256 digests of values are retained after the scan.

    Null texts, empty texts and empty tables yield no rows. Texts are never truncated. Duplicate rows yield duplicate
    candidates, null ids and paths are preserved, and other columns are ignored.
    """
    with working_tables(docs.sparkSession) as checkpoint:
        return _classify_and_hash(
            checkpoint(find_candidates(docs, path_col)), model, threshold
        )


def fit_and_scan(
    docs: DataFrame,
    labelled_df: DataFrame | None = None,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Fit a model with a dictionary built from `docs`, then scan them as in `scan_secrets`.

    The model is trained on `labelled_df`, falling back to `generate_synthetic_findings`.
    """
    with working_tables(docs.sparkSession) as checkpoint:
        candidates_df = checkpoint(find_candidates(docs, path_col))
        model = fit_secret_model(
            labelled_df or generate_synthetic_findings(docs.sparkSession),
            build_corpus_dictionary(docs, candidates_df),
        )
        return _classify_and_hash(candidates_df, model, threshold)


def get_secret_spans(scan_results_df: DataFrame) -> DataFrame:
    """Return the spans (`document`, `kind`, `start`, `end`) to redact for candidates classified as secrets."""
    secrets_df = scan_results_df.where("is_secret")
    return project(
        secrets_df,
        "start",
        "end",
        document="struct(doc_id, text_hash)",
        kind="'secret'",
    ).distinct()


def _classify_and_hash(
    candidates_df: DataFrame, model: SecretModel, threshold: float
) -> DataFrame:
    classified_df = classify_candidates(candidates_df, model, threshold)
    return written(
        with_columns(classified_df, value_sha256="sha2(value, 256)").drop(
            "value", "before", "after"
        )
    )


def _build_context_vectorizer(
    train_df: DataFrame, vocab_size: int
) -> CountVectorizerModel:
    """Build a binary vectorizer over the most frequent terms.

    Ties are broken alphabetically, whereas a fitted `CountVectorizer` does not guarantee their order.
    """
    term_counts_df = aggregate_by(
        project(train_df, term="explode(terms)"), ["term"], n="count(1)"
    )
    vocabulary = [
        row.term for row in term_counts_df.orderBy(desc("n"), "term").take(vocab_size)
    ]
    return CountVectorizerModel.from_vocabulary(
        vocabulary or [""], inputCol="terms", outputCol="context", binary=True
    )


def _sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of up to `limit` rows, prefiltering by hash so only about twice that many are sorted."""
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.where(normalized_hash * df.count() <= 2 * limit)
        .orderBy(normalized_hash)
        .limit(limit)
    )
