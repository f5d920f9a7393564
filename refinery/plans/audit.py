"""The audit store and the audited extract-transform-load run.

The store is a folder of Parquet tables: file categories, registered files, run records, the
error message catalog, and the record and column errors of quarantine runs. Rows are only
appended. IDs are allocated after the current maximum by the single writer of a store, parents
are written before children, and a run record is written last, as the commit marker of its run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.functions import constants as K
from refinery.operators.dimensions import find_ids, smallest_id_per_name, upsert_dimension
from refinery.operators.keys import assign_keys
from refinery.session import workspace
from refinery.sources import schemas
from refinery.sources.files import total_bytes
from refinery.sources.tables import read_declared, read_or_empty, read_table, table_path

STORE_TABLES = {
    "file_categories": (schemas.FILE_CATEGORIES, "File_Category_Id"),
    "file_registry": (schemas.FILE_REGISTRY, "File_Id"),
    "run_log": (schemas.RUN_LOG + ", status STRING", "Processing_File_Id"),
    "error_messages": (schemas.ERROR_MESSAGES, "Error_Id"),
    "record_errors": (schemas.RECORD_ERRORS, "Record_ID"),
    "column_errors": (schemas.COLUMN_ERRORS, None),
}


SEEDED_TABLES = ("file_categories", "file_registry", "run_log", "error_messages")


class AuditStore:
    """Append-only audit tables below ``root``.

    A store may start from the audit tables of ``seed_root``: reads return the seed rows plus
    the rows appended here, and the seed files are never copied or changed.
    """

    def __init__(self, spark: SparkSession, root: str, seed_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_root = seed_root
        self._next: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        ddl, _ = STORE_TABLES[name]
        appended = read_or_empty(self.spark, self.path(name), ddl)
        if self.seed_root and name in SEEDED_TABLES:
            seed = read_declared(self.spark, self.seed_root, name)
            if name == "run_log":
                seed = seed.withColumn("status", F.lit(None).cast("string"))
            return seed.unionByName(appended)
        return appended

    def append(self, name: str, df: DataFrame, last_id: int | None = None) -> None:
        """Append rows; ``last_id`` is the highest ID among them when the caller allocated it."""
        ddl, _ = STORE_TABLES[name]
        cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
        df.select(*cols).write.mode("append").parquet(self.path(name))
        if last_id is not None and name in self._next:
            self._next[name] = max(self._next[name], last_id + 1)
        else:
            self._next.pop(name, None)

    def next_id(self, name: str) -> int:
        """The next free ID of a table. All tables' maxima are read in one job on first use;
        the store then advances them itself as the single writer appends."""
        if name not in self._next:
            parts = []
            for table, (_, key) in STORE_TABLES.items():
                if key is not None and table not in self._next:
                    parts.append(self.read(table).agg(F.max(key).cast("long").alias("m"))
                                 .select(F.lit(table).alias("t"), "m"))
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            for r in out.collect():
                self._next[r["t"]] = (r["m"] or 0) + 1
        return self._next[name]

    @classmethod
    def create(cls, spark: SparkSession, root: str, seed_root: str | None = None) -> AuditStore:
        """A store at ``root``, empty or starting from the audit tables of ``seed_root``."""
        return cls(spark, root, seed_root)

    # -- categories and files --------------------------------------------------------------

    def category_id(self, name: str) -> int:
        """The smallest ID of category ``name``, appending the category when it is new."""
        row = find_ids(self.read("file_categories"), "File_Category_Name", name, "File_Category_Id") \
            .agg(F.min("File_Category_Id").alias("id")).first()
        if row["id"] is not None:
            return int(row["id"])
        new_id = self.next_id("file_categories")
        self.append("file_categories", self.spark.createDataFrame(
            [(new_id, name, None)], schemas.FILE_CATEGORIES), last_id=new_id)
        return new_id

    def upsert_categories(self, incoming: DataFrame, name_col: str = "File_Category_Name",
                          order: tuple[str, ...] = ("Arrived_At", "Arrival_Id")) -> DataFrame:
        """Append a category for every new non-NULL name of ``incoming`` (exact comparison), IDs
        after the current maximum in order of each name's first ``order``; returns the rows
        appended."""
        existing = self.read("file_categories")
        named = incoming.select(F.col(name_col).alias("File_Category_Name"), *order)
        fresh = upsert_dimension(existing, named, "File_Category_Name", "File_Category_Id", list(order),
                                 next_id=self.next_id("file_categories"),
                                 extra={"Schema_Text": F.lit(None).cast("binary")})
        self.append("file_categories", fresh)
        return fresh

    def register_file(self, file_name: str, category_id: int) -> int:
        file_id = self.next_id("file_registry")
        self.append("file_registry", self.spark.createDataFrame(
            [(file_id, category_id, file_name)], schemas.FILE_REGISTRY), last_id=file_id)
        return file_id

    def record_run(self, run: dict, run_id: int | None = None) -> int:
        run_id = run_id if run_id is not None else self.next_id("run_log")
        row = dict(run, Processing_File_Id=run_id)
        ddl, _ = STORE_TABLES["run_log"]
        cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
        self.append("run_log", self.spark.createDataFrame([tuple(row.get(c) for c in cols)], ddl),
                    last_id=max(run_id, self._next.get("run_log", 1) - 1))
        return run_id


# -- the audited run -------------------------------------------------------------------------

RUN_RESULT = (
    "source_table STRING, File_Category_Id BIGINT, File_Id BIGINT, Processing_File_Id BIGINT, "
    "Time_Of_Arrival TIMESTAMP_NTZ, Process_StartTime TIMESTAMP_NTZ, Process_End_Time TIMESTAMP_NTZ, "
    "Input_File_Size BIGINT, Initial_Count_Of_Records BIGINT, Count_Of_Processed_Records BIGINT, "
    "Count_Of_Error_Records BIGINT, Count_of_Distinct_Errors BIGINT, status STRING"
)


@dataclass
class RunSpec:
    """One audited run: read ``source`` (a table name below ``source_root``), apply
    ``transforms`` in order, and write the result to ``clean_root/processed_<source>``."""

    source: str
    category: str
    transforms: list[Callable[[DataFrame], DataFrame]] = field(default_factory=list)
    declared_schema: str | None = None
    error_counts: Callable[[DataFrame], tuple[int, int]] | None = None


def _now() -> dt.datetime:
    return dt.datetime.now()


def clean_path(clean_root: str, source: str) -> str:
    return f"{clean_root.rstrip('/')}/processed_{source}"


def run_audited(spark: SparkSession, store: AuditStore, source_root: str, spec: RunSpec,
                clean_root: str, arrival: dt.datetime | None = None) -> dict:
    """Run one extract-transform-load and record category, file and run in ``store``.

    Rows are counted by observations on the write itself, so a successful run reads its input
    once. A failing run still appends its run record, with status ``failed`` and 0 processed
    records, and then raises its own error.
    """
    start = _now()
    source_path = table_path(source_root, spec.source)
    run = {
        "Time_Of_Arrival": arrival or start, "Process_StartTime": start, "Input_File_Size": 0,
        "Initial_Count_Of_Records": 0, "Count_Of_Processed_Records": 0,
        "Count_Of_Error_Records": 0, "Count_of_Distinct_Errors": 0, "status": "failed",
    }
    observed_in = Observation("input")
    observed_out = Observation("output")
    failure: BaseException | None = None
    try:
        run["Input_File_Size"] = total_bytes(spark, source_path)
        reader = spark.read.schema(spec.declared_schema) if spec.declared_schema else spark.read
        df = reader.parquet(source_path).observe(observed_in, F.count(F.lit(1)).alias("rows"))
        for fn in spec.transforms:
            df = fn(df)
        df = df.observe(observed_out, F.count(F.lit(1)).alias("rows"))
        df.write.mode("overwrite").parquet(clean_path(clean_root, spec.source))
        run["Initial_Count_Of_Records"] = int(observed_in.get["rows"])
        run["Count_Of_Processed_Records"] = int(observed_out.get["rows"])
        if spec.error_counts:
            run["Count_Of_Error_Records"], run["Count_of_Distinct_Errors"] = spec.error_counts(df)
        run["status"] = "succeeded"
    except BaseException as exc:  # the run record is written for every outcome
        failure = exc
        try:
            run["Initial_Count_Of_Records"] = spark.read.parquet(source_path).count()
        except Exception:
            run["Initial_Count_Of_Records"] = 0
    run["Process_End_Time"] = _now()
    category_id = store.category_id(spec.category)
    file_id = store.register_file(source_path, category_id)
    stored = dict(run, File_Id=file_id, Input_File_Size=str(run["Input_File_Size"]))
    run_id = store.record_run(stored)
    if failure is not None:
        raise failure
    return dict(run, source_table=spec.source, File_Category_Id=category_id, File_Id=file_id,
                Processing_File_Id=run_id)


def run_rows(spark: SparkSession, runs: list[dict]) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in RUN_RESULT.split(",")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in runs], RUN_RESULT)


def audited_raw_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy each raw source unchanged to the clean zone as an audited run, in the order
    parking meters, survey, incidents, collisions; one row per run with its audit record."""
    ws = workspace(spark, "raw-copy")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    runs = []
    for source, category in K.SOURCE_CATEGORIES:
        spec = RunSpec(source, category, declared_schema=schemas.DECLARED[source])
        runs.append(run_audited(spark, store, root, spec, f"{ws}/clean"))
    return run_rows(spark, runs)


def repeated_run_registration(spark: SparkSession, root: str) -> DataFrame:
    """Run the audited copy of the meter export twice: one category, two file rows, two run
    rows, and one clean copy (the second run replaces the first)."""
    ws = workspace(spark, "rerun")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    spec = RunSpec("parking_meters", "SanFrancisco", declared_schema=schemas.PARKING_METERS)
    rows = []
    for n in (1, 2):
        r = run_audited(spark, store, root, spec, f"{ws}/clean")
        rows.append((n, r["File_Category_Id"], r["File_Id"], r["Processing_File_Id"],
                     r["Initial_Count_Of_Records"], r["Count_Of_Processed_Records"]))
    return spark.createDataFrame(rows, "run_number INT, File_Category_Id BIGINT, File_Id BIGINT, "
                                       "Processing_File_Id BIGINT, Initial_Count_Of_Records BIGINT, "
                                       "Count_Of_Processed_Records BIGINT")


@contextmanager
def recorded_run(store: AuditStore, source_root: str, source: str, category: str) -> Iterator[dict]:
    """Record what is done inside as a run over ``source``, whether it succeeds or fails.

    The counts put into the yielded run are stored. A run that fails keeps its initial count only, and its
    error is raised on.
    """
    counts = ("Count_Of_Processed_Records", "Count_Of_Error_Records", "Count_of_Distinct_Errors")
    source_path = table_path(source_root, source)
    start = _now()
    run = {"Time_Of_Arrival": start, "Process_StartTime": start, "Input_File_Size": "0", "Initial_Count_Of_Records": 0, **dict.fromkeys(counts, 0)}
    try:
        run["Input_File_Size"] = str(total_bytes(store.spark, source_path))
        yield run
        run["status"] = "succeeded"
    except BaseException:
        run.update(dict.fromkeys(counts, 0), status="failed")
        raise
    finally:
        run["Process_End_Time"] = _now()
        run["File_Category_Id"] = store.category_id(category)
        run["File_Id"] = store.register_file(source_path, run["File_Category_Id"])
        run["Processing_File_Id"] = store.record_run(run)


# -- registration of landed files ------------------------------------------------------------

def register_landed(store: AuditStore, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register every landed file that names a category.

    New categories are appended first. Each arrival then gets its own File_Id after the
    registry's maximum, in (Arrived_At, Arrival_Id) order, and the category's smallest ID.
    Returns (registered arrivals, arrivals without a category).
    """
    store.upsert_categories(landed)
    categories = smallest_id_per_name(store.read("file_categories"), "File_Category_Name", "File_Category_Id")
    named = landed.filter(F.col("File_Category_Name").isNotNull())
    keyed = assign_keys(named, ["Arrived_At", "Arrival_Id"], "File_Id", start=store.next_id("file_registry"))
    registered = (keyed.join(categories, "File_Category_Name", "left")
                       .select("Arrival_Id", "File_Id", "File_Category_Id", F.col("File_Path").alias("File_Name")))
    store.append("file_registry", registered)
    unnamed = landed.filter(F.col("File_Category_Name").isNull())
    return registered, unnamed


def register_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Register the landed files of ``root`` in a copy of its audit store; one row per
    registered arrival."""
    ws = workspace(spark, "register")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    registered, unnamed = register_landed(store, read_declared(spark, root, "landed_files"))
    unnamed.write.mode("overwrite").parquet(f"{ws}/arrivals_without_category")
    return registered


def upsert_file_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category table after getting or creating the category of every landed file."""
    store = AuditStore.create(spark, f"{workspace(spark, 'categories')}/audit", seed_root=root)
    store.upsert_categories(read_declared(spark, root, "landed_files"))
    return store.read("file_categories")


def find_category_ids(spark: SparkSession, root: str, name: str = "SocialMedia") -> DataFrame:
    """IDs of the categories named exactly ``name``."""
    return find_ids(read_declared(spark, root, "file_categories"), "File_Category_Name", name, "File_Category_Id")


def audit_max_keys(spark: SparkSession, root: str) -> DataFrame:
    """Highest key of each audit table, the base of new IDs."""
    parts = []
    for table, key in (("file_categories", "File_Category_Id"), ("file_registry", "File_Id"),
                       ("run_log", "Processing_File_Id"), ("error_messages", "Error_Id")):
        parts.append(read_table(spark, root, table).agg(F.max(key).cast("long").alias("max_id"))
                     .select(F.lit(table).alias("table_name"), "max_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registry_orphan_categories(spark: SparkSession, root: str) -> DataFrame:
    """Registered files whose category ID has no category row."""
    registry = read_declared(spark, root, "file_registry")
    categories = read_declared(spark, root, "file_categories").select("File_Category_Id")
    return registry.join(categories, "File_Category_Id", "left_anti").select("File_Id", "File_Category_Id", "File_Name")


def run_log_orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Run records whose file ID has no registered file."""
    runs = read_declared(spark, root, "run_log").select("Processing_File_Id", "File_Id")
    files = read_declared(spark, root, "file_registry").select("File_Id")
    return runs.join(files, "File_Id", "left_anti").select("Processing_File_Id", "File_Id")


def pending_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose path was never registered: the next registration run's queue."""
    landed = read_declared(spark, root, "landed_files")
    names = read_declared(spark, root, "file_registry").select(F.col("File_Name").alias("File_Path"))
    return landed.join(names, "File_Path", "left_anti").select("Arrival_Id", "File_Path", "Arrived_At")


def failed_run(runs: DataFrame) -> F.Column:
    """A run failed when it processed fewer records than it read or had an empty input."""
    return (F.col("Count_Of_Processed_Records") < F.col("Initial_Count_Of_Records")) | (F.col("Input_File_Size") == "0")


def rerun_history(spark: SparkSession, root: str) -> DataFrame:
    """Files registered more than once, with their runs, failed runs and last start."""
    registry = read_declared(spark, root, "file_registry")
    runs = read_declared(spark, root, "run_log")
    repeated = (registry.groupBy("File_Name").agg(F.count(F.lit(1)).alias("registrations"))
                        .filter("registrations >= 2"))
    files = registry.join(repeated.select("File_Name"), "File_Name", "left_semi").select("File_Name", "File_Id")
    run_stats = (files.join(runs.withColumn("failed", failed_run(runs)), "File_Id")
                      .groupBy("File_Name")
                      .agg(F.count(F.lit(1)).alias("runs"),
                           F.count_if(F.col("failed")).alias("failed_runs"),
                           F.max("Process_StartTime").alias("last_start")))
    return (repeated.join(run_stats, "File_Name", "left")
                    .select("File_Name", F.col("registrations").cast("long"),
                            F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
                            F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs"),
                            "last_start"))


def run_health_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures, records in and out and mean duration per category name and month."""
    runs = read_declared(spark, root, "run_log")
    registry = read_declared(spark, root, "file_registry").select("File_Id", "File_Category_Id")
    categories = read_declared(spark, root, "file_categories").select("File_Category_Id", "File_Category_Name")
    named = (runs.join(registry, "File_Id", "left").join(categories, "File_Category_Id", "left"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("Process_StartTime"), F.col("Process_End_Time"))
    return (named.groupBy("File_Category_Name", F.date_format("Process_StartTime", "yyyy-MM").alias("month"))
                 .agg(F.count(F.lit(1)).cast("long").alias("runs"),
                      F.count_if(failed_run(named)).cast("long").alias("failed_runs"),
                      F.sum("Initial_Count_Of_Records").cast("long").alias("records_in"),
                      F.sum("Count_Of_Processed_Records").cast("long").alias("records_out"),
                      F.avg(seconds / F.lit(1_000_000.0)).alias("avg_seconds")))


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

FIND_CATEGORY_IDS_SQL = """
SELECT File_Category_Id FROM file_categories WHERE File_Category_Name = 'SocialMedia'
"""

AUDIT_MAX_KEYS_SQL = """
SELECT 'file_categories' AS table_name, max(File_Category_Id)::BIGINT AS max_id FROM file_categories
UNION ALL SELECT 'file_registry', max(File_Id)::BIGINT FROM file_registry
UNION ALL SELECT 'run_log', max(Processing_File_Id)::BIGINT FROM run_log
UNION ALL SELECT 'error_messages', max(Error_Id)::BIGINT FROM error_messages
"""

REGISTRY_ORPHAN_CATEGORIES_SQL = """
SELECT File_Id, File_Category_Id, File_Name FROM file_registry r
WHERE NOT EXISTS (SELECT 1 FROM file_categories c WHERE c.File_Category_Id = r.File_Category_Id)
"""

RUN_LOG_ORPHAN_FILES_SQL = """
SELECT Processing_File_Id, File_Id FROM run_log l
WHERE NOT EXISTS (SELECT 1 FROM file_registry r WHERE r.File_Id = l.File_Id)
"""

PENDING_LANDED_FILES_SQL = """
SELECT Arrival_Id, File_Path, Arrived_At FROM landed_files l
WHERE NOT EXISTS (SELECT 1 FROM file_registry r WHERE r.File_Name = l.File_Path)
"""

RERUN_HISTORY_SQL = """
WITH names AS (
  SELECT File_Name, count(*) AS registrations FROM file_registry GROUP BY File_Name HAVING count(*) >= 2
), runs AS (
  SELECT r.File_Name, l.Process_StartTime,
         (l.Count_Of_Processed_Records < l.Initial_Count_Of_Records OR l.Input_File_Size = '0') AS failed
  FROM file_registry r JOIN run_log l ON l.File_Id = r.File_Id
  WHERE r.File_Name IN (SELECT File_Name FROM names)
)
SELECT n.File_Name, n.registrations::BIGINT AS registrations,
       count(u.File_Name)::BIGINT AS runs,
       count(*) FILTER (WHERE u.failed)::BIGINT AS failed_runs,
       max(u.Process_StartTime) AS last_start
FROM names n LEFT JOIN runs u ON u.File_Name = n.File_Name
GROUP BY n.File_Name, n.registrations
"""

RUN_HEALTH_BY_CATEGORY_SQL = """
SELECT c.File_Category_Name, strftime(l.Process_StartTime, '%Y-%m') AS month,
       count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE l.Count_Of_Processed_Records < l.Initial_Count_Of_Records
                          OR l.Input_File_Size = '0')::BIGINT AS failed_runs,
       sum(l.Initial_Count_Of_Records)::BIGINT AS records_in,
       sum(l.Count_Of_Processed_Records)::BIGINT AS records_out,
       avg(epoch_us(l.Process_End_Time) - epoch_us(l.Process_StartTime)) / 1e6 AS avg_seconds
FROM run_log l
LEFT JOIN file_registry r ON r.File_Id = l.File_Id
LEFT JOIN file_categories c ON c.File_Category_Id = r.File_Category_Id
GROUP BY 1, 2
"""

UPSERT_FILE_CATEGORIES_SQL = """
WITH firsts AS (
  SELECT File_Category_Name, min((Arrived_At, Arrival_Id)) AS first_seen
  FROM landed_files WHERE File_Category_Name IS NOT NULL GROUP BY File_Category_Name
), fresh AS (
  SELECT File_Category_Name, first_seen FROM firsts
  WHERE File_Category_Name NOT IN (SELECT File_Category_Name FROM file_categories)
)
SELECT File_Category_Id, File_Category_Name, Schema_Text FROM file_categories
UNION ALL
SELECT (SELECT max(File_Category_Id) FROM file_categories)
         + row_number() OVER (ORDER BY first_seen, File_Category_Name),
       File_Category_Name, NULL::BLOB
FROM fresh
"""

REGISTER_LANDED_FILES_SQL = """
WITH categories AS (
""" + UPSERT_FILE_CATEGORIES_SQL + """
), ids AS (
  SELECT File_Category_Name, min(File_Category_Id) AS File_Category_Id FROM categories GROUP BY 1
)
SELECT l.Arrival_Id,
       (SELECT max(File_Id) FROM file_registry) + row_number() OVER (ORDER BY l.Arrived_At, l.Arrival_Id) AS File_Id,
       i.File_Category_Id, l.File_Path AS File_Name
FROM landed_files l JOIN ids i ON i.File_Category_Name = l.File_Category_Name
"""

REPEATED_RUN_REGISTRATION_SQL = """
SELECT n.run_number::INTEGER AS run_number,
       (SELECT min(File_Category_Id) FROM file_categories WHERE File_Category_Name = 'SanFrancisco') AS File_Category_Id,
       (SELECT max(File_Id) FROM file_registry) + n.run_number AS File_Id,
       (SELECT max(Processing_File_Id) FROM run_log) + n.run_number AS Processing_File_Id,
       (SELECT count(*) FROM parking_meters)::BIGINT AS Initial_Count_Of_Records,
       (SELECT count(*) FROM parking_meters)::BIGINT AS Count_Of_Processed_Records
FROM (VALUES (1), (2)) AS n(run_number)
"""
