"""Apply retention and compaction to limit storage size and keep reads fast."""

from datetime import datetime
from functools import partial

from airshed.jobs.histories import RETENTION_DAYS, delete_expired_rows, retention_cutoff
from airshed.plans.actions import run_concurrently
from airshed.sources.tables import Table
from airshed.streaming.notifications import NotificationStores


def compact_stores(
    stores: NotificationStores, now: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete expired rows from both history tables and compact partitions where batches have left small files.

    Each daily history partition is rewritten as a few large files, range-partitioned by city. The other tables never
    expire and contain no superseded rows, because every upsert overwrites the affected partitions.

    Partitions that are already compact are skipped, so an interrupted run is safe to retry. Streaming jobs must not
    write to the stores during compaction, but can resume afterwards.
    """
    cutoff = retention_cutoff(now, retention_days)

    def compact_history(history: Table) -> None:
        history.restore()
        delete_expired_rows(history, cutoff, also=history.scattered_partitions())

    run_concurrently(
        stores.spark,
        *(partial(compact_history, history) for history in stores.by_name().values()),
        *(
            table.consolidate
            for table in (
                stores.feed,
                stores.latest,
                stores.series,
                stores.recent_alerts,
            )
        ),
    )
