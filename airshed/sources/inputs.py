"""Read a network's raw Parquet input tables from a data directory, and read Parquet directories as streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import INPUT_TABLE_SCHEMAS, Schema, to_ddl

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class BatchLimit:
    """Maximum input size of a micro-batch.

    File sources read up to `files` whole files if set, otherwise as many as fit in `bytes` (at least one). Kafka
    sources read up to `messages` messages.
    """

    bytes: int = 1 << 30
    files: int | None = None
    messages: int = 5_000_000

    def __post_init__(self) -> None:
        if min(self.bytes, self.messages, 1 if self.files is None else self.files) < 1:
            raise ValueError("A batch limit must be positive")


DEFAULT_BATCH_LIMIT = BatchLimit()


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory) with the table's declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, limit: BatchLimit | None
) -> DataFrame:
    """Stream Parquet files under `path` recursively, oldest first. Without a limit, a batch reads all new files."""
    reader = (
        _get_streaming_session(spark)
        .readStream.schema(to_ddl(schema))
        .option("recursiveFileLookup", "true")
    )
    if limit:
        reader.option(
            *(
                ("maxFilesPerTrigger", limit.files)
                if limit.files
                else ("maxBytesPerTrigger", limit.bytes)
            )
        )
    return reader.parquet(path)


def _get_streaming_session(spark: SparkSession) -> SparkSession:
    """Return `spark`, or a copy with one shuffle partition per core if it runs locally with no count configured.

    Spark defaults to 200 state stores per operator. Every batch commits them all, and AQE cannot coalesce them.
    """
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) or not spark.sparkContext.master.startswith("local"):
        return spark
    streaming_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
    }.items():
        if streaming_session.conf.get(key, None) != value:
            streaming_session.conf.set(key, value)
    return streaming_session
