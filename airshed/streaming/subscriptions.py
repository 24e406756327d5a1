"""Subscribe a streaming job to a topic from the earliest or latest position."""

from pyspark.sql.streaming import StreamingQuery

from airshed.sources.files import StorageFolder
from airshed.sources.inputs import DEFAULT_BATCH_LIMIT, BatchLimit
from airshed.sources.topics import Topics
from airshed.streaming.batches import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    StreamingJob,
    Trigger,
    await_all,
)

EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")


def subscribe(
    job: StreamingJob,
    topics: Topics,
    topic: str,
    state_dir: str,
    start_position: str = EARLIEST,
    batch_limit: BatchLimit = DEFAULT_BATCH_LIMIT,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery | list[StreamingQuery]:
    """Start a job that consumes a topic in micro-batches bounded by `batch_limit`.

    `start_position` applies only the first time `state_dir` is used. After that the job resumes from its checkpoint,
    even if it has not read any messages yet, and processes the backlog oldest first.
    """
    if start_position not in START_POSITIONS:
        raise ValueError(f"The start position must be one of {START_POSITIONS}")
    state = StorageFolder(topics.spark, state_dir)
    if start_position == LATEST and not state.exists("subscribed"):
        state.make("bookmark")
        # Existing messages are not read, so a single batch with no limit can skip all of them.
        await_all(
            job(
                topics.follow(topic, None, state / "bookmark"),
                folder=state_dir,
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )
    state.make("subscribed")
    bookmark = state / "bookmark" if state.exists("bookmark") else None
    return job(
        topics.follow(topic, batch_limit, bookmark), folder=state_dir, trigger=trigger
    )
