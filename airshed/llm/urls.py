"""URL filtering by allow/block rules, falling back to a classifier trained on accepted and rejected URLs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, pmod, sha2, unhex, xxhash64

from airshed.functions.text import literal
from airshed.llm.joins import skew_safe_join
from airshed.llm.markov import (
    Symbols,
    mean_log_likelihood,
    mean_log_ratios,
    prune_contexts,
    build_model,
)
from airshed.llm.texts import clean_text, count_keys, map_text_blocks
from airshed.plans.checkpoints import working_tables, written
from airshed.plans.frames import with_columns, project, aggregate_by

ALLOW, BLOCK = "allow", "block"

NGRAM_ORDER = 5
# Pruned models with up to this many n-grams in total (about 20 MB) are broadcast. Larger ones are joined as a table.
MAX_NGRAMS = 500_000
# Labelled URLs are hashed into this many folds. One is held out from training to calibrate the scores.
CALIBRATION_FOLDS = 5

_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Markov models of rejected and accepted URLs, with a linear calibration from log-likelihood ratio to log-odds."""

    chains: Broadcast | DataFrame
    order: int
    slope: float = 1.0
    offset: float = 0.0

    def with_ratio(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add `ratio`, the per-character natural log-likelihood ratio of `url` (rejected versus accepted).

        If the models are stored as a table, `salt_column` distributes the rows of a frequent URL to avoid join skew.
        """
        if isinstance(self.chains, DataFrame):
            return self._with_joined_ratio(df, salt_column)

        def score_urls(urls: pa.Array) -> pa.Array:
            symbols = Symbols.of(urls, self.order)
            rejected_loglik, accepted_loglik = (
                mean_log_likelihood(chain, symbols) for chain in self.chains.value
            )
            return pa.array(rejected_loglik - accepted_loglik)

        return df.withColumn("ratio", map_text_blocks(score_urls, "double", "url"))

    def _with_joined_ratio(self, df: DataFrame, salt_column: str) -> DataFrame:
        with working_tables(df.sparkSession) as materialize:
            keyed_df = materialize(
                df.withColumn("string_id", unhex(sha2(clean_text("url"), 256)))
            )
            urls = keyed_df.select(
                "string_id", clean_text("url").alias("string")
            ).distinct()
            ratios = materialize(
                mean_log_ratios(self.chains, urls, self.order, materialize)
            )
            return written(
                skew_safe_join(
                    keyed_df, ratios, "string_id", salt_column, values_per_row=5
                ).drop("string_id")
            )


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each (`page_id`, `url`) row with its `host`, `path`, longest matching `rule` and `rule_verdict`.

    ASCII letters in the host are lowercased. A null URL, or one without `://`, has an empty host and path and matches
    no rule. Ties between rules of equal length go to the one listed first.
    """
    parsed_df = project(
        pages,
        "page_id",
        "url",
        host=f"translate(coalesce(regexp_extract(url, {_HOST_PATH_PATTERN}, 1), ''), '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')",
        path=f"coalesce(regexp_extract(url, {_HOST_PATH_PATTERN}, 2), '')",
    )
    when_clauses = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN array({literal(rule.host + rule.path)}, {literal(rule.verdict)})"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matched_df = with_columns(
        parsed_df,
        fit=(
            f"CASE {' '.join(when_clauses)} END"
            if when_clauses
            else "CAST(NULL AS array<string>)"
        ),
    )
    return with_columns(matched_df, rule="fit[0]", rule_verdict="fit[1]").drop("fit")


def fit_url_model(
    labelled_df: DataFrame, order: int = NGRAM_ORDER, max_grams: int = MAX_NGRAMS
) -> UrlModel:
    """Fit a model on all (`url`, `rejected`) rows with a non-null label. It predicts 0.5 if either class is missing.

    `max_grams` is only the broadcast threshold. It does not limit the n-grams used or affect the scores.
    """
    is_calibration = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0

    def extract_ngrams(urls: pa.Array) -> np.ndarray:
        return np.concatenate(Symbols.of(urls, order).grams)

    with working_tables(labelled_df.sparkSession) as materialize:
        counts = count_keys(
            labelled_df.where(~is_calibration), extract_ngrams, col("rejected"), "url"
        )
        pruned_df = materialize(prune_contexts(counts, materialize))
        sizes = [size for _, size in pruned_df.groupBy("label").count().collect()]
        model = UrlModel(
            (
                _broadcast_markov_chains(pruned_df)
                if sum(sizes) <= max_grams
                else written(pruned_df)
            ),
            order,
        )
    if len(sizes) < 2:
        return replace(model, slope=0.0)

    count_exprs = {
        "rejected": "count_if(rejected)",
        "accepted": "count_if(NOT rejected)",
    }
    scored_df = model.with_ratio(
        aggregate_by(labelled_df.where(is_calibration), ["url"], **count_exprs), "url"
    )
    # Rounded ratios have at most a few thousand distinct values, because smoothing bounds every symbol's likelihood.
    rounded_df = with_columns(scored_df, ratio="round(ratio, 2)")
    histogram = aggregate_by(
        rounded_df, ["ratio"], rejected="sum(rejected)", accepted="sum(accepted)"
    )
    slope, offset = _fit_platt_scaling(
        *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, offset=offset)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the columns of `match_rules` plus the model's probability `block_chance` and the final `verdict`.

    A matching rule takes precedence over the model. If `model` is omitted, one is trained on the pages that match a
    rule. A null URL is scored as an empty string. A probability equal to `threshold` is allowed. Duplicate rows and
    null ids are preserved.
    """
    matched_df = match_rules(pages, rules)
    model = model or fit_url_model(
        project(
            matched_df.where("rule IS NOT NULL"),
            "url",
            rejected=f"rule_verdict = '{BLOCK}'",
        )
    )
    probability = 1 / (1 + exp(-model.slope * col("ratio") - model.offset))
    scored_df = (
        model.with_ratio(matched_df, "page_id")
        .withColumn("block_chance", probability)
        .drop("ratio")
    )
    return with_columns(
        scored_df,
        verdict=f"coalesce(rule_verdict, IF(block_chance > {threshold}, '{BLOCK}', '{ALLOW}'))",
    )


def _broadcast_markov_chains(counts: DataFrame) -> Broadcast:
    table = counts.toArrow()
    is_rejected, ngrams, frequencies = (
        table[column].to_numpy() for column in ("label", "key", "n")
    )
    chains = [
        build_model(ngrams[mask], frequencies[mask])
        for mask in (is_rejected, ~is_rejected)
    ]
    return counts.sparkSession.sparkContext.broadcast(chains)


def _fit_platt_scaling(
    ratios: np.ndarray, rejected: np.ndarray, accepted: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram. A weak L2 penalty towards the raw ratio keeps it finite on separable data."""
    inputs = np.column_stack([ratios, np.ones_like(ratios)])
    totals = rejected + accepted
    weights = np.zeros(2)
    prior_weights = np.array([1.0, 0.0])
    for _ in range(50):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = (
            inputs.T @ (totals * probabilities - rejected) + weights - prior_weights
        )
        hessian = (
            inputs.T * (totals * probabilities * (1 - probabilities))
        ) @ inputs + np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])
