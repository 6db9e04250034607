"""Read the feed of rental insert batches as a stream.

The feed is a folder (or a glob of Parquet files) to which insert batches
are added as files.  Micro-batches may hold several insert batches; every
job processes the insert batches of a micro-batch in ``batch_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.schemas import INPUT_SCHEMAS


def read_feed(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of feed rows with the declared insert-batch schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["rental_appends"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed)


def run_to_end(writer, checkpoint: str, processing_time: str | None = None):
    """Run a stream writer.

    By default it processes everything available now and stops (for jobs
    started by a scheduler).  With ``processing_time`` (for example
    ``"1 minute"``) it keeps running with that trigger interval and the
    started query is returned, for long-running deployments.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
