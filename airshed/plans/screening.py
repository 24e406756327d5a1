"""Input validation with a rejection reason for each invalid row."""

import logging

from pyspark.sql import DataFrame

from airshed.plans.frames import with_columns, aggregate_by

log = logging.getLogger(__name__)

ACCEPTED = "ACCEPTED"


def validate_rows(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add an `outcome` column: ACCEPTED, or the rejection reason of the first rule the row fails."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    return with_columns(rows, outcome=f"CASE {when_clauses} ELSE '{ACCEPTED}' END")


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(f"outcome = '{ACCEPTED}'").drop("outcome")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their `reason`."""
    return validated.where(f"outcome != '{ACCEPTED}'").withColumnRenamed(
        "outcome", "reason"
    )


def count_outcomes(validated: DataFrame) -> DataFrame:
    return aggregate_by(validated, ["outcome"], row_count="count(*)")


def log_outcomes(validated: DataFrame, label: str) -> dict[str, int]:
    """Log and return how many rows were accepted, and how many were skipped for each reason."""
    counts = dict(sorted(count_outcomes(validated).collect()))
    skipped = {reason: count for reason, count in counts.items() if reason != ACCEPTED}
    log.info(
        "%s: %d accepted, %d skipped %s",
        label,
        counts.get(ACCEPTED, 0),
        sum(skipped.values()),
        skipped,
    )
    return counts
