"""Landing zone for provider responses and the progress markers that track their completeness."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.ingestion import Responses
from airshed.plans.frames import with_columns, project
from airshed.schemas import INPUT_TABLE_SCHEMAS
from airshed.sources.inputs import DEFAULT_BATCH_LIMIT, BatchLimit, read_parquet_stream
from airshed.streaming.ingestion import PROGRESS_MARKER_SCHEMA

PROGRESS_FEED = "progress"

# The schema of each feed, keyed by subfolder name.
FEED_SCHEMAS = {
    **{name: INPUT_TABLE_SCHEMAS[name] for name in Responses._fields},
    PROGRESS_FEED: PROGRESS_MARKER_SCHEMA,
}


class LandingZone:
    """One Parquet subfolder per feed in `FEED_SCHEMAS`. Any tool may add files, as long as each appears atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def land(self, feed: str, df: DataFrame) -> None:
        """Append rows to a feed. A progress marker must be written after the responses it covers."""
        project(df, *FEED_SCHEMAS[feed]).write.parquet(
            f"{self._path}/{feed}", mode="append"
        )

    def follow(
        self, limit: BatchLimit = DEFAULT_BATCH_LIMIT
    ) -> tuple[Responses, DataFrame]:
        """Return the response streams and the progress marker stream.

        All are branches of one source that reads the files of all feeds oldest first. Wherever the batch limit splits
        a backlog, a marker is therefore never read ahead of a response that landed before it. Each branch opens only
        its own files.
        """
        merged_schema = {
            name: data_type
            for schema in FEED_SCHEMAS.values()
            for name, data_type in schema.items()
        }
        source = read_parquet_stream(
            self._spark,
            f"{self._path}/{{{','.join(FEED_SCHEMAS)}}}",
            merged_schema,
            limit,
        )
        tagged = with_columns(
            source,
            feed=f"regexp_extract(_metadata.file_path, '.*/({'|'.join(FEED_SCHEMAS)})/', 1)",
        )
        # Alias the columns in each branch, or Spark would create a separate source for each side of a join.
        *responses, markers = (
            project(tagged.where(f"feed = '{feed}'"), **{name: name for name in schema})
            for feed, schema in FEED_SCHEMAS.items()
        )
        return Responses(*responses), markers
