"""Continuous latest-version merge of a revised feed.

Each micro-batch is merged into a ``VersionedTable`` under the tag ``<checkpoint>#<batch_id>``.
The stream's checkpoint replays an unfinished batch with the same input after a restart; the
replay finds its tag in the table's log and takes the place of what it wrote before, so no
batch is lost or merged twice. Late and
out-of-order rows need no watermark: the merge keeps the greatest version whatever the arrival
order, so an older row merged later never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.merge import VersionedTable


def start_upsert(stream: DataFrame, target: VersionedTable, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start merging ``stream`` into ``target``; returns the running query."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch, tag=f"{checkpoint}#{batch_id}")

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def stream_files(spark: SparkSession, path: str, schema: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A stream of the Parquet files of the table at ``path`` (a file or a folder).

    A batch takes files up to ``max_bytes_per_trigger``, one at least. Every batch has a fixed cost and adds
    to what later ones read, so their number must follow the size of the feed and not its number of files.
    """
    from refinery.sources.files import stream_location

    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def run_upsert(spark: SparkSession, source: str, schema: str, target_path: str, key: Sequence[str],
               order: Sequence[str], checkpoint: str) -> DataFrame:
    """Process everything available under ``source`` and return the merged target."""
    target = VersionedTable(spark, target_path, key, order)
    query = start_upsert(stream_files(spark, source, schema), target, checkpoint)
    query.awaitTermination()
    return target.read(schema)


def stream_incident_upsert(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Merge the incident feed as a stream into its latest-version table.

    ``place`` holds the table and the stream's progress: a later call with it goes on where the last one
    stopped. Without it both are new.
    """
    from refinery.plans.crime import KEY, VERSION_ORDER
    from refinery.session import workspace
    from refinery.sources.schemas import INCIDENT_REPORTS
    from refinery.sources.tables import table_path

    ws = place or workspace(spark, "incident-stream")
    return run_upsert(spark, table_path(root, "incident_reports"), INCIDENT_REPORTS, f"{ws}/target", [KEY],
                      VERSION_ORDER, f"{ws}/checkpoint")


def stream_collision_upsert(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Merge the collision feed as a stream into its latest-version table.

    ``place`` holds the table and the stream's progress: a later call with it goes on where the last one
    stopped. Without it both are new.
    """
    from refinery.plans.collisions import KEY, VERSION_ORDER
    from refinery.session import workspace
    from refinery.sources.schemas import COLLISION_REPORTS
    from refinery.sources.tables import table_path

    ws = place or workspace(spark, "collision-stream")
    return run_upsert(spark, table_path(root, "collision_reports"), COLLISION_REPORTS, f"{ws}/target", [KEY],
                      VERSION_ORDER, f"{ws}/checkpoint")
