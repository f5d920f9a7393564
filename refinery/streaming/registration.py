"""Continuous registration of landed files.

Each micro-batch ``k`` writes its new categories and file rows to its own ``batch_id=k``
folders with overwrite, after reading the store as it stood before batch ``k`` (the seed tables
plus folders of earlier batches). A batch replayed after a restart therefore reproduces the
same rows in the same folders: arrivals are neither lost nor registered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.dimensions import smallest_id_per_name, upsert_dimension
from refinery.operators.keys import assign_keys, max_key
from refinery.sources import schemas
from refinery.sources.tables import read_declared, read_or_empty, table_path

CATEGORY_ROWS = schemas.FILE_CATEGORIES + ", batch_id BIGINT"
FILE_ROWS = "Arrival_Id BIGINT, File_Id BIGINT, File_Category_Id BIGINT, File_Name STRING, batch_id BIGINT"


class StreamRegistry:
    """Seed audit tables plus per-batch folders of categories and registered files."""

    def __init__(self, spark: SparkSession, path: str, seed_root: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed_root = seed_root

    def _batches(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{name}", schema)

    def categories(self, before: int | None = None) -> DataFrame:
        rows = self._batches("categories", CATEGORY_ROWS)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        return read_declared(self.spark, self.seed_root, "file_categories").unionByName(rows.drop("batch_id"))

    def files(self, before: int | None = None) -> DataFrame:
        rows = self._batches("files", FILE_ROWS)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        return rows.drop("batch_id")

    def next_file_id(self, before: int) -> int:
        seed = read_declared(self.spark, self.seed_root, "file_registry")
        return max(max_key(seed, "File_Id"), max_key(self.files(before), "File_Id")) + 1

    def register_batch(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.categories(before=batch_id)
        fresh = upsert_dimension(existing, batch, "File_Category_Name", "File_Category_Id",
                                 ["Arrived_At", "Arrival_Id"], next_id=max_key(existing, "File_Category_Id") + 1,
                                 extra={"Schema_Text": F.lit(None).cast("binary")})
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
              .parquet(f"{self.path}/categories/batch_id={batch_id}"))
        ids = smallest_id_per_name(self.categories(before=batch_id + 1), "File_Category_Name", "File_Category_Id")
        named = batch.filter(F.col("File_Category_Name").isNotNull())
        keyed = assign_keys(named, ["Arrived_At", "Arrival_Id"], "File_Id", start=self.next_file_id(batch_id))
        rows = (keyed.join(ids, "File_Category_Name", "left")
                     .select("Arrival_Id", "File_Id", "File_Category_Id", F.col("File_Path").alias("File_Name")))
        (rows.write.mode("overwrite").parquet(f"{self.path}/files/batch_id={batch_id}"))


def start_registration(stream: DataFrame, registry: StreamRegistry, checkpoint: str):
    def register(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            registry.register_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(register).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_landed_file_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register the landed files of ``root`` as a stream; returns every registered arrival."""
    from refinery.session import workspace

    ws = workspace(spark, "landed-stream")
    registry = StreamRegistry(spark, f"{ws}/registry", root)
    from refinery.streaming.upsert import stream_files

    stream = stream_files(spark, table_path(root, "landed_files"), schemas.LANDED_FILES)
    start_registration(stream, registry, f"{ws}/checkpoint").awaitTermination()
    return registry.files()
