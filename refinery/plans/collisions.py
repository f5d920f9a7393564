"""Traffic collision jobs: latest-version merge of the revised feed, validation against the
declared collision schema, and its load as a parent table with seven child tables that share
the parent's generated key."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import calendar_parts, iso_datetime, point_wkt
from refinery.operators.keys import assign_keys
from refinery.operators.ledger import KeyLedger, keep_keys
from refinery.operators.merge import VersionedTable
from refinery.operators.quality import Check, error_array, exploded_errors, length_checks, one_of, parses
from refinery.operators.versions import latest_versions, repeated_keys
from refinery.session import materialize, workspace
from refinery.sources.tables import read_declared, read_table, write_table

KEY = "case_id"
# Newest version first: the latest update, then the latest load, then the most injured.
VERSION_ORDER = ("data_updated_at", "data_loaded_at", "number_injured")
# Declared string lengths of the collision schema; every other string is 100 characters.
COLLISION_LENGTHS = {
    "geocode_location": 255, "primary_rd": 255, "secondary_rd": 255, "analysis_neighborhood": 255,
    "vz_pcf_description": 255, "vz_pcf_link": 255,
    "time_cat": 50, "collision_severity": 50, "beat_number": 50, "direction": 50,
    "supervisor_district": 50, "police_district": 50, "officer_id": 50, "vz_pcf_code": 50,
}
# Declared as a timestamp and a bit: checked for type, not length.
TYPED_TEXT = ("collision_datetime", "intersection")

# Child tables: name, key column, raw columns (each holds one row per collision).
CHILD_TABLES = (
    ("Location", "location_id", ("tb_latitude", "tb_longitude", "geocode_source", "geocode_location",
                                 "reporting_district", "beat_number", "primary_rd", "secondary_rd", "distance",
                                 "direction", "analysis_neighborhood", "supervisor_district", "police_district")),
    ("Weather", "weather_id", ("weather_1", "weather_2")),
    ("RoadCondition", "road_condition_id", ("road_surface", "road_cond_1", "road_cond_2", "lighting",
                                            "control_device")),
    ("InvolvedParties", "party_id", ("party_at_fault", "party1_type", "party1_dir_of_travel", "party1_move_pre_acc",
                                     "party2_type", "party2_dir_of_travel", "party2_move_pre_acc", "mviv",
                                     "ped_action")),
    ("Violations", "violation_id", ("officer_id", "vz_pcf_code", "vz_pcf_group", "vz_pcf_description",
                                    "vz_pcf_link")),
    ("InjuryDetails", "injury_id", ("number_killed", "number_injured")),
    ("Metadata", "metadata_id", ("data_as_of", "data_updated_at", "data_loaded_at")),
)
INTEGER_COLUMNS = ("party_at_fault", "number_killed", "number_injured")


def read_collisions(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "collision_reports")


def current_collisions(feed: DataFrame) -> DataFrame:
    return latest_versions(feed, [KEY], VERSION_ORDER)


def collision_checks(df: DataFrame) -> list[Check]:
    return ([parses("collision_datetime", iso_datetime("collision_datetime")),
             one_of("intersection", ["Y", "N"])]
            + length_checks(df, COLLISION_LENGTHS, default=100, skip=TYPED_TEXT))


def checked_current(feed: DataFrame) -> DataFrame:
    """Current versions with the ``__errors`` of their checks, computed on the feed rows."""
    return latest_versions(feed, [KEY], VERSION_ORDER, carry={"__errors": error_array(collision_checks(feed))})


def collision_violations(feed: DataFrame) -> DataFrame:
    return exploded_errors(checked_current(feed), [KEY])


def valid_collisions(feed: DataFrame) -> DataFrame:
    """Current versions without a failed check."""
    return checked_current(feed).filter(F.size("__errors") == 0).drop("__errors")


def loaded_collisions(feed: DataFrame) -> DataFrame:
    """Valid current versions keyed ``collision_id`` 1..n by case_id, and materialized: the
    parent and all seven children are cut from these same rows."""
    return assign_keys(valid_collisions(feed), [KEY], "collision_id")


def collision_table(loaded: DataFrame) -> DataFrame:
    # read as it stands, while a zoned time would move out of the hour that summer time skips
    text = F.col("collision_datetime")
    ts = F.when(iso_datetime(text).isNotNull(), text.try_cast("timestamp_ntz"))
    parts = calendar_parts(ts)
    return loaded.select(
        "collision_id", ts.alias("collision_datetime"), parts["date"].alias("collision_date"),
        parts["time"].alias("collision_time"), parts["year"].alias("accident_year"),
        parts["weekday"].alias("day_of_week"), "time_cat", "collision_severity", "type_of_collision",
        F.when(F.col("intersection") == "Y", True).when(F.col("intersection") == "N", False).alias("intersection"),
        point_wkt("tb_longitude", "tb_latitude").alias("point"))


def child_table(loaded: DataFrame, name: str) -> DataFrame:
    for table, id_col, cols in CHILD_TABLES:
        if table == name:
            return loaded.select(F.col("collision_id").alias(id_col), "collision_id",
                                 *[F.col(c).cast("int").alias(c) if c in INTEGER_COLUMNS else F.col(c) for c in cols])
    raise KeyError(name)


def schema_tables(loaded: DataFrame) -> dict[str, DataFrame]:
    """The eight tables, parent first."""
    tables = {"Collision": collision_table(loaded)}
    for table, _, _ in CHILD_TABLES:
        tables[table] = child_table(loaded, table)
    return tables


def write_schema(tables: dict[str, DataFrame], out: str) -> None:
    """Write the parent first, then the children, so no child row is visible without it."""
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")


def cascade_delete(spark: SparkSession, root_in: str, root_out: str, doomed: DataFrame) -> list[tuple[str, int, int]]:
    """Rewrite every table of the schema at ``root_in`` into ``root_out`` without the rows of the
    collisions listed in ``doomed`` (a ``collision_id`` column); returns row counts before and
    after per table. Children go first and the parent last, so a reader never sees a child
    whose parent is already gone. Both counts are observed during each table's rewrite, so a
    table is read once."""
    from pyspark.sql import Observation

    names = ["Collision"] + [t for t, _, _ in CHILD_TABLES]
    ids = doomed.select("collision_id").distinct()
    counts = {}
    for name in reversed(names):
        seen_before, seen_after = Observation(f"{name}_before"), Observation(f"{name}_after")
        before = spark.read.parquet(f"{root_in}/{name}").observe(seen_before, F.count(F.lit(1)).alias("n"))
        after = before.join(ids, "collision_id", "left_anti").observe(seen_after, F.count(F.lit(1)).alias("n"))
        write_table(after, f"{root_out}/{name}")
        counts[name] = (int(seen_before.get["n"]), int(seen_after.get["n"]))
    return [(n, *counts[n]) for n in names]


class CollisionStore:
    """A collision schema below ``path`` that follows its feed delivery by delivery.

    The eight tables change by the rows that a delivery adds, revises or deletes; other rows stay as they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = KeyLedger(spark, f"{path}/keys")
        self.current = VersionedTable(spark, f"{path}/current", [KEY], VERSION_ORDER)
        """The current version of every report with the errors of its checks."""
        self.stored = VersionedTable(spark, f"{path}/stored", [KEY], ["delivery"])
        """Key and digest of every collision in the tables."""
        self.tables = {name: VersionedTable(spark, f"{path}/{name}", ["collision_id"], ["delivery"])
                       for name in ["Collision", *(t for t, _, _ in CHILD_TABLES)]}

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read().drop("delivery")

    def deliver(self, rows: DataFrame, delivery: int, oldest_year: int, run: dict) -> None:
        """Take in the feed rows of a delivery and delete collisions from before ``oldest_year``.

        A stored collision keeps its key, also when it is revised. New ones get the keys after the highest
        ever given, in ascending case_id. Deliveries have rising numbers; one that is repeated, after a
        failure or not, changes nothing more.
        """
        tag = str(delivery)
        run["Initial_Count_Of_Records"] = rows.count()
        self.current.merge(rows.withColumn("__errors", error_array(collision_checks(rows))), tag=tag)
        valid = self.current.read().filter(F.size("__errors") == 0).drop("__errors")
        kept = valid.filter(F.coalesce(F.substring("collision_datetime", 1, 4).cast("int") >= oldest_year, F.lit(True)))
        kept = materialize(kept.withColumn("digest", F.xxhash64(*[F.col(c) for c in kept.columns])))
        old = materialize(self.stored.read(f"{KEY} BIGINT, collision_id BIGINT, digest BIGINT, delivery INT"))
        # keys are given to narrow rows, and only reports that changed are taken whole
        now = materialize(keep_keys(kept.select(KEY, "digest"), old, [KEY], "collision_id", [KEY], self.ledger, "Collision", tag))
        keys = now.join(old.select(KEY, "digest"), [KEY, "digest"], "left_anti").select(F.col(KEY).alias("__changed"), "collision_id")
        changed = materialize(kept.join(keys, F.col(KEY).eqNullSafe(F.col("__changed"))).drop("__changed"))
        gone = materialize(old.join(now.select(KEY), KEY, "left_anti").select(KEY, "collision_id"))
        number = F.lit(delivery).alias("delivery")
        parent, *children = self.tables
        new = {name: table.select("*", number) for name, table in schema_tables(changed).items()}
        # children go before their parent and come after it; they are small jobs, so they run side by side
        with ThreadPoolExecutor(len(children)) as pool:
            if not gone.isEmpty():
                list(pool.map(lambda name: self.tables[name].delete(gone), children))
                self.tables[parent].delete(gone)
            if not changed.isEmpty():
                self.tables[parent].merge(new[parent], one_per_key=True)
                list(pool.map(lambda name: self.tables[name].merge(new[name], one_per_key=True), children))
        # last, since a repeated delivery finds by these what it still has to do
        if not gone.isEmpty():
            self.stored.delete(gone)
        if not changed.isEmpty():
            self.stored.merge(changed.select(KEY, "collision_id", "digest", number), one_per_key=True)
        run["Count_Of_Processed_Records"] = changed.count()


# -- queries over a folder of tables ---------------------------------------------------------

def upsert_collision_revisions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the collision feed into the latest-version table at ``target``, a new one by default; returns
    the table."""
    table = VersionedTable(spark, target or f"{workspace(spark, 'collision-upsert')}/collisions", [KEY], VERSION_ORDER)
    table.merge(read_collisions(spark, root))
    return table.read()


def quarantine_collision_reports(spark: SparkSession, root: str) -> DataFrame:
    return collision_violations(read_collisions(spark, root))


def collision_case_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return repeated_keys(read_collisions(spark, root), [KEY], version_col="data_updated_at")


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    return loaded_collisions(read_collisions(spark, root))


def load_collision_schema(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the eight collision tables (parent first) as a recorded run; returns the parent as written."""
    from refinery.plans.audit import AuditStore, recorded_run

    out = out_root or workspace(spark, "collision-schema")
    with recorded_run(AuditStore.create(spark, f"{out}/audit", seed_root=root), root, "collision_reports", "TrafficCollisions") as run:
        feed = read_collisions(spark, root)
        run["Initial_Count_Of_Records"] = feed.count()
        checked = materialize(checked_current(feed))
        valid = checked.filter(F.size("__errors") == 0).drop("__errors")
        write_schema(schema_tables(assign_keys(valid, [KEY], "collision_id")), out)
        parent = spark.read.parquet(f"{out}/Collision")
        rejected = exploded_errors(checked, [KEY])
        run["Count_Of_Processed_Records"] = parent.count()
        run["Count_Of_Error_Records"] = rejected.select(KEY).distinct().count()
        run["Count_of_Distinct_Errors"] = rejected.select("error_message").distinct().count()
    return parent


def maintain_collision_store(spark: SparkSession, root: str, store_root: str | None = None, years: int = 5) -> DataFrame:
    """Deliver the feed year by year of its loading to a stored schema that holds the last ``years`` years of
    collisions; returns the collision table after the last delivery. Every delivery is a recorded run.

    ``store_root`` names the folder of the schema, by default a new one.
    """
    from refinery.plans.audit import AuditStore, recorded_run

    out = store_root or workspace(spark, "collision-store")
    store, audit = CollisionStore(spark, f"{out}/schema"), AuditStore.create(spark, f"{out}/audit", seed_root=root)
    feed = read_collisions(spark, root)
    loaded_in = F.year("data_loaded_at")
    for (year,) in feed.select(loaded_in).distinct().orderBy(loaded_in).collect():
        with recorded_run(audit, root, "collision_reports", "TrafficCollisions") as run:
            store.deliver(feed.filter(loaded_in == year), year, year - years + 1, run)
    return store.read("Collision")


def collision_child(name: str):
    def build(spark: SparkSession, root: str) -> DataFrame:
        return child_table(_loaded(spark, root), name)
    build.__name__ = f"collision_{name.lower()}_table"
    build.__doc__ = f"The {name} child table of the collision schema, one row per loaded collision."
    return build


collision_location_table = collision_child("Location")
collision_weather_table = collision_child("Weather")
collision_road_condition_table = collision_child("RoadCondition")
collision_party_table = collision_child("InvolvedParties")
collision_violation_table = collision_child("Violations")
collision_injury_details = collision_child("InjuryDetails")
collision_metadata_table = collision_child("Metadata")


def cascade_delete_collisions(spark: SparkSession, root: str, before_year: int = 2019) -> DataFrame:
    """Load the schema, then delete collisions dated before ``before_year`` with all their
    child rows; one row per table with its row counts before and after."""
    ws = workspace(spark, "collision-cascade")
    write_schema(schema_tables(_loaded(spark, root)), f"{ws}/loaded")
    parent = spark.read.parquet(f"{ws}/loaded/Collision")
    doomed = parent.filter(F.col("collision_date") < F.make_date(F.lit(before_year), F.lit(1), F.lit(1)))
    rows = cascade_delete(spark, f"{ws}/loaded", f"{ws}/after", doomed)
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT")


def collision_severity_by_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Collisions, deaths and injuries per severity, primary weather and lighting.

    Weather, lighting and injuries are child columns with exactly one row per collision, cut
    from the same loaded rows as the parent, so they are read from those rows directly rather
    than joined back on collision_id."""
    loaded = valid_collisions(read_collisions(spark, root))
    return (loaded.groupBy("collision_severity", "weather_1", "lighting")
                  .agg(F.count(F.lit(1)).cast("long").alias("collisions"),
                       F.coalesce(F.sum("number_killed"), F.lit(0)).cast("long").alias("killed"),
                       F.coalesce(F.sum("number_injured"), F.lit(0)).cast("long").alias("injured")))


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

def _feed_columns() -> list[str]:
    from refinery.sources.schemas import COLLISION_REPORTS

    return [c.strip().split(" ")[0] for c in COLLISION_REPORTS.split(",")]


def _string_columns() -> list[str]:
    from refinery.sources.schemas import COLLISION_REPORTS

    return [c.strip().split(" ")[0] for c in COLLISION_REPORTS.split(",") if c.strip().endswith("STRING")]


_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _feed_columns() if c not in (KEY, *VERSION_ORDER))

CURRENT_COLLISIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY data_updated_at DESC, data_loaded_at DESC,
                               number_injured DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM collision_reports) WHERE rn = 1
"""

_DATETIME_OK = ("(regexp_full_match(collision_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                "AND try_strptime(collision_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def collision_foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored child rows whose collision is missing, as a partial load or an interrupted delete
    leaves them."""
    from refinery.operators.quality import orphans

    child = spark.read.parquet(f"{root}/stored_collision_children.parquet")
    parent = spark.read.parquet(f"{root}/stored_collisions.parquet")
    return orphans(child, parent, [("collision_id", "collision_id")]).select("table_name", "child_id", "collision_id")


COLLISION_FOREIGN_KEY_CHECK_SQL = """
SELECT table_name, child_id, collision_id FROM stored_collision_children c
WHERE collision_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_collisions p WHERE p.collision_id = c.collision_id)
"""

STORED_CHILDREN = ("Location", "Weather", "RoadCondition", "InvolvedParties", "Violations", "InjuryDetails", "Metadata")
SEVERAL_PER_COLLISION = ("InvolvedParties", "Violations")


def repair_stored_children(parent: DataFrame, child: DataFrame, path: str) -> DataFrame:
    """Write the child rows that the declared keys allow to ``path`` and report on each child table.

    Rows of a missing collision go first, then all but the smallest ``child_id`` of a collision
    where a table holds one row for each. The stored tables themselves stay untouched, so an
    interrupted repair is simply run again. Rows of other tables are written as they are.
    """
    rows = child.filter(F.col("table_name").isin(*STORED_CHILDREN)).select("table_name", "child_id", "collision_id")
    single = ~F.col("table_name").isin(*SEVERAL_PER_COLLISION)
    known = parent.select("collision_id", F.lit(True).alias("known")).distinct()
    rows = rows.join(known, "collision_id", "left").withColumn("orphan", F.col("collision_id").isNotNull() & F.col("known").isNull())
    # grouping folds the many rows without a collision before the shuffle, and child_id has no hot value
    first = (rows.filter(~F.col("orphan") & single).groupBy("table_name", "collision_id")
             .agg(F.min("child_id").alias("child_id")).select("child_id", F.lit(True).alias("first")))
    marked = materialize(rows.join(first, "child_id", "left").select(
        "table_name", "child_id", "collision_id", "orphan", (~F.col("orphan") & single & F.col("first").isNull()).alias("repeated")))

    write_table(child.join(marked.filter("orphan or repeated").select("child_id"), "child_id", "left_anti").select(child.columns), path)

    kept = ~F.col("orphan") & ~F.col("repeated")
    counts = marked.groupBy("table_name").agg(
        F.count("*").alias("rows_before"), F.count_if("orphan").alias("orphan_rows"), F.count_if("repeated").alias("repeated_rows"),
        F.count_if(kept).alias("rows_after"), F.count_distinct(F.when(kept, F.col("collision_id"))).alias("present"))
    names = child.sparkSession.createDataFrame([(n,) for n in STORED_CHILDREN], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0).select(
        "table_name", "rows_before", "orphan_rows", "repeated_rows", "rows_after",
        (F.lit(parent.count()).cast("long") - F.col("present")).alias("missing_collisions"))


def repair_collision_store(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored collision schema back to its declared keys and report what each child
    table lost and which collisions it lacks."""
    return repair_stored_children(read_table(spark, root, "stored_collisions"), read_table(spark, root, "stored_collision_children"),
                                  f"{workspace(spark, 'collision-repair')}/stored_collision_children.parquet")


REPAIR_COLLISION_STORE_SQL = """
WITH names AS (SELECT unnest(['Location', 'Weather', 'RoadCondition', 'InvolvedParties', 'Violations', 'InjuryDetails', 'Metadata']) AS table_name),
marked AS (
  SELECT *, collision_id IS NOT NULL AND collision_id NOT IN (SELECT collision_id FROM stored_collisions) AS orphan
  FROM stored_collision_children),
ranked AS (
  SELECT *, NOT orphan AND table_name NOT IN ('InvolvedParties', 'Violations')
            AND row_number() OVER (PARTITION BY table_name, orphan, collision_id ORDER BY child_id) > 1 AS repeated
  FROM marked)
SELECT n.table_name, count(r.child_id) AS rows_before, count(*) FILTER (r.orphan) AS orphan_rows,
       count(*) FILTER (r.repeated) AS repeated_rows, count(*) FILTER (NOT r.orphan AND NOT r.repeated) AS rows_after,
       (SELECT count(*) FROM stored_collisions p WHERE NOT EXISTS (
          SELECT 1 FROM ranked k WHERE k.table_name = n.table_name AND k.collision_id = p.collision_id AND NOT k.repeated)) AS missing_collisions
FROM names n LEFT JOIN ranked r ON r.table_name = n.table_name GROUP BY n.table_name
"""

COLLISION_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT case_id, 'collision_datetime' AS column_name, 'type' AS rule, "
     f"'value does not convert to the declared type' AS error_message, collision_datetime AS value FROM cur "
     f"WHERE collision_datetime IS NOT NULL AND NOT {_DATETIME_OK}",
     "SELECT case_id, 'intersection', 'type', 'value does not convert to the declared type', intersection FROM cur "
     "WHERE intersection IS NOT NULL AND intersection NOT IN ('Y', 'N')"]
    + [f"SELECT case_id, '{c}', 'length', 'value is longer than the declared length', {c} FROM cur "
       f"WHERE length({c}) > {COLLISION_LENGTHS.get(c, 100)}"
       for c in _string_columns() if c not in TYPED_TEXT])

QUARANTINE_COLLISION_REPORTS_SQL = f"""
WITH cur AS ({CURRENT_COLLISIONS_SQL})
{COLLISION_VIOLATIONS_SQL}
"""

LOADED_COLLISIONS_SQL = f"""
WITH cur AS ({CURRENT_COLLISIONS_SQL})
SELECT row_number() OVER (ORDER BY case_id) AS collision_id, * FROM cur
WHERE case_id NOT IN (SELECT case_id FROM ({COLLISION_VIOLATIONS_SQL}))
"""

LOAD_COLLISION_SCHEMA_SQL = f"""
SELECT collision_id, ts AS collision_datetime, ts::DATE AS collision_date, strftime(ts, '%H:%M:%S') AS collision_time,
       year(ts)::INTEGER AS accident_year, dayname(ts) AS day_of_week, time_cat, collision_severity,
       type_of_collision,
       CASE intersection WHEN 'Y' THEN true WHEN 'N' THEN false END AS intersection,
       CASE WHEN tb_longitude BETWEEN -180 AND 180 AND tb_latitude BETWEEN -90 AND 90
            THEN 'POINT (' || printf('%.7f', tb_longitude) || ' ' || printf('%.7f', tb_latitude) || ')' END AS point
FROM (SELECT *, strptime(collision_datetime, '%Y-%m-%d %H:%M:%S') AS ts FROM ({LOADED_COLLISIONS_SQL}))
"""


def _child_sql(name: str) -> str:
    for table, id_col, cols in CHILD_TABLES:
        if table == name:
            picked = ", ".join(f"{c}::INTEGER AS {c}" if c in INTEGER_COLUMNS else c for c in cols)
            return f"SELECT collision_id AS {id_col}, collision_id, {picked} FROM ({LOADED_COLLISIONS_SQL})"
    raise KeyError(name)


COLLISION_LOCATION_TABLE_SQL = _child_sql("Location")
COLLISION_WEATHER_TABLE_SQL = _child_sql("Weather")
COLLISION_ROAD_CONDITION_TABLE_SQL = _child_sql("RoadCondition")
COLLISION_PARTY_TABLE_SQL = _child_sql("InvolvedParties")
COLLISION_VIOLATION_TABLE_SQL = _child_sql("Violations")
COLLISION_INJURY_DETAILS_SQL = _child_sql("InjuryDetails")
COLLISION_METADATA_TABLE_SQL = _child_sql("Metadata")

COLLISION_CASE_DUPLICATES_SQL = """
SELECT case_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       count(DISTINCT data_updated_at)::BIGINT AS versions
FROM (SELECT *, count(*) AS n FROM collision_reports GROUP BY ALL) GROUP BY case_id HAVING sum(n) >= 2
"""

COLLISION_SEVERITY_BY_CONDITIONS_SQL = f"""
SELECT collision_severity, weather_1, lighting, count(*)::BIGINT AS collisions,
       coalesce(sum(number_killed), 0)::BIGINT AS killed, coalesce(sum(number_injured), 0)::BIGINT AS injured
FROM ({LOADED_COLLISIONS_SQL}) GROUP BY 1, 2, 3
"""

CASCADE_DELETE_COLLISIONS_SQL = f"""
WITH c AS ({LOAD_COLLISION_SCHEMA_SQL}),
n AS (SELECT count(*)::BIGINT AS before, count(*) FILTER (WHERE collision_date IS NULL
                                                           OR collision_date >= DATE '2019-01-01')::BIGINT AS after
      FROM c)
SELECT t.table_name, n.before AS rows_before, n.after AS rows_after
FROM n, (VALUES ('Collision'), ('Location'), ('Weather'), ('RoadCondition'), ('InvolvedParties'), ('Violations'),
                ('InjuryDetails'), ('Metadata')) AS t(table_name)
"""

UPSERT_COLLISION_REVISIONS_SQL = CURRENT_COLLISIONS_SQL
