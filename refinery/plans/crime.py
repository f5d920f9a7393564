"""Police incident jobs: latest-version merge of the revised feed, validation against the
declared incident and location tables, the crime schema load, and incident summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import constants as K
from refinery.functions.columns import clock_time, combine_date_time, point_wkt, us_date
from refinery.operators.keys import assign_keys
from refinery.operators.ledger import KeyLedger, keep_keys
from refinery.operators.quality import Check, error_array, exploded_errors, length_checks, parses
from refinery.operators.versions import latest_versions, repeated_keys
from refinery.session import materialize, workspace
from refinery.sources.tables import Releases, read_declared, write_table

KEY = "PdId"
# Newest version first: the latest data_as_of, then the latest load, then the greatest Resolution.
VERSION_ORDER = ("data_as_of", "data_loaded_at", "Resolution")
# Declared string lengths of the incident and location tables.
INCIDENT_LENGTHS = {
    "IncidentNum": 50, "IncidentCode": 50,
    "Category": 100, "Resolution": 100, "PdDistrict": 100,
    "Description": 255, "Address": 255,
    "DayOfWeek": 15,
}
LOCATION_COLUMNS = ("Address", "PdDistrict", "Latitude", "Longitude")


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "incident_reports")


def current_incidents(feed: DataFrame) -> DataFrame:
    """The current version of every PdId."""
    return latest_versions(feed, [KEY], VERSION_ORDER)


def incident_checks(df: DataFrame) -> list[Check]:
    return length_checks(df, INCIDENT_LENGTHS, default=None) + [
        parses("Date", us_date("Date"), K.MSG_TIMESTAMP),
        parses("Time", clock_time("Time"), K.MSG_TIMESTAMP),
    ]


def checked_current(feed: DataFrame) -> DataFrame:
    """Current versions with the ``__errors`` of their checks, computed on the feed rows."""
    return latest_versions(feed, [KEY], VERSION_ORDER, carry={"__errors": error_array(incident_checks(feed))})


def incident_violations(feed: DataFrame) -> DataFrame:
    return exploded_errors(checked_current(feed), [KEY])


def marked_current(feed: DataFrame) -> DataFrame:
    """``checked_current`` with ``__first``: whether a record has the smallest PdId of its IncidentNum.

    The smallest PdIds are found on key and version columns only, and then join the current versions where
    these are grouped already, so whole rows are shuffled once.
    """
    numbers = latest_versions(feed.select(KEY, *VERSION_ORDER, "IncidentNum"), [KEY], VERSION_ORDER)
    # a struct, since NULL counts as the smallest PdId
    firsts = numbers.groupBy("IncidentNum").agg(F.min(F.struct(KEY)).alias("r")).select(F.col(f"r.{KEY}").alias("__first_key"))
    current = checked_current(feed)
    return (current.join(firsts, F.col(KEY) == F.col("__first_key"), "left")
            .select(*current.columns, (F.col(KEY).isNull() | F.col("__first_key").isNotNull()).alias("__first")))


def loaded_incidents(feed: DataFrame) -> DataFrame:
    """Per IncidentNum the current record with the smallest PdId, unless it fails a check."""
    return loaded_from_marked(marked_current(feed))


def loaded_from_marked(current: DataFrame) -> DataFrame:
    """``loaded_incidents`` over marked current versions."""
    return current.filter(F.col("__first") & (F.size("__errors") == 0)).drop("__first", "__errors")


def location_table(loaded: DataFrame) -> DataFrame:
    """One row per distinct (Address, PdDistrict, Latitude, Longitude), NULL equal to NULL,
    numbered by the smallest IncidentNum among its incidents, with its WKT point."""
    groups = loaded.groupBy(*LOCATION_COLUMNS).agg(F.min("IncidentNum").alias("__first"))
    keyed = assign_keys(groups, ["__first"], "LocationID")
    return keyed.select("LocationID", *LOCATION_COLUMNS, point_wkt("Longitude", "Latitude").alias("Location"))


def incident_rows(loaded: DataFrame, locations: DataFrame) -> DataFrame:
    """The declared incident table without its key: combined DateTime and location reference.

    The location join is null-safe on four columns. A hot address (one location for a large
    share of incidents) is split across tasks by adaptive skew-join handling, or avoided when
    the location table is small enough to broadcast."""
    rows = loaded.select("IncidentNum", "IncidentCode", "Category", "Description", combine_date_time("Date", "Time").alias("DateTime"),
                         "DayOfWeek", "Resolution", *LOCATION_COLUMNS)
    with_loc = rows.join(
        locations.select(*[F.col(c).alias(f"__l_{c}") for c in LOCATION_COLUMNS], "LocationID"),
        [F.col(c).eqNullSafe(F.col(f"__l_{c}")) for c in LOCATION_COLUMNS], "left")
    return with_loc.drop(*LOCATION_COLUMNS, *[f"__l_{c}" for c in LOCATION_COLUMNS])


def incident_table(loaded: DataFrame, locations: DataFrame) -> DataFrame:
    """The declared incident table, numbered by IncidentNum."""
    rows = incident_rows(loaded, locations)
    return assign_keys(rows, ["IncidentNum"], "IncidentID").select("IncidentID", *rows.columns)


class CrimeStore:
    """A crime schema below ``path`` that is refreshed from its growing feed and keeps its generated keys."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.releases = Releases(spark, path)
        self.ledger = KeyLedger(spark, f"{path}/keys")

    def read(self, name: str) -> DataFrame:
        """``Location``, ``Incident`` or ``Left_Out`` as of the last finished refresh."""
        return self.spark.read.parquet(f"{self.releases.current()}/{name}")

    def refresh(self, feed: DataFrame, run: dict) -> None:
        """Bring the tables in step with ``feed``, all rows of it so far, and put its counts into ``run``.

        Incidents and locations that are stored already keep their keys. New ones get the keys after the
        highest ever given: locations by the smallest IncidentNum that has them, incidents by IncidentNum.
        Incidents that no longer load leave the table. The new tables, locations first, count once all are
        written; a repeated refresh changes nothing.
        """
        run["Initial_Count_Of_Records"] = feed.count()
        checked = materialize(marked_current(feed))
        loaded = loaded_from_marked(checked)
        old, new = self.releases.current(), self.releases.new()
        owner = old or "first load"

        def stored(name: str, schema: str) -> DataFrame:
            return self.spark.read.parquet(f"{old}/{name}") if old else self.spark.createDataFrame([], schema)

        groups = loaded.groupBy(*LOCATION_COLUMNS).agg(F.min("IncidentNum").alias("__first"))
        known = stored("Location", "LocationID BIGINT, Address STRING, PdDistrict STRING, Latitude DOUBLE, Longitude DOUBLE")
        locations = keep_keys(groups, known, list(LOCATION_COLUMNS), "LocationID", ["__first"], self.ledger, "Location", owner)
        write_table(locations.select("LocationID", *LOCATION_COLUMNS, point_wkt("Longitude", "Latitude").alias("Location")), f"{new}/Location")

        rows = incident_rows(loaded, self.spark.read.parquet(f"{new}/Location"))
        known = stored("Incident", "IncidentID BIGINT, IncidentNum STRING")
        incidents = keep_keys(rows, known, ["IncidentNum"], "IncidentID", ["IncidentNum"], self.ledger, "Incident", owner)
        write_table(incidents.select("IncidentID", *rows.columns), f"{new}/Incident")
        write_table(left_out_incidents(checked), f"{new}/Left_Out")
        self.releases.commit(new)

        failed = checked.filter(F.size("__errors") > 0)
        run["Count_Of_Processed_Records"] = self.read("Incident").count()
        run["Count_Of_Error_Records"] = failed.count()
        run["Count_of_Distinct_Errors"] = failed.select(F.explode("__errors.error_message")).distinct().count()


# -- queries over a folder of tables ---------------------------------------------------------

def upsert_incident_revisions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the incident feed into the latest-version table at ``target``, a new one by default; returns
    the table."""
    from refinery.operators.merge import VersionedTable

    table = VersionedTable(spark, target or f"{workspace(spark, 'incident-upsert')}/incidents", [KEY], VERSION_ORDER)
    table.merge(read_incidents(spark, root))
    return table.read()


def quarantine_incident_reports(spark: SparkSession, root: str) -> DataFrame:
    return incident_violations(read_incidents(spark, root))


def incident_location_table(spark: SparkSession, root: str) -> DataFrame:
    return location_table(loaded_incidents(read_incidents(spark, root)))


def load_crime_schema(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the location table and then the incident table as a recorded run; returns the incident table."""
    from refinery.plans.audit import AuditStore, recorded_run

    out = out_root or workspace(spark, "crime-schema")
    with recorded_run(AuditStore.create(spark, f"{out}/audit", seed_root=root), root, "incident_reports", "PoliceIncidents") as run:
        feed = read_incidents(spark, root)
        run["Initial_Count_Of_Records"] = feed.count()
        checked = materialize(marked_current(feed))
        loaded = loaded_from_marked(checked)
        write_table(location_table(loaded), f"{out}/Location")
        write_table(incident_table(loaded, spark.read.parquet(f"{out}/Location")), f"{out}/Incident")
        write_table(left_out_incidents(checked), f"{out}/Left_Out")
        incidents = spark.read.parquet(f"{out}/Incident")
        run["Count_Of_Processed_Records"] = incidents.count()
        run["Count_Of_Error_Records"] = spark.read.parquet(f"{out}/Left_Out").filter("reason = 'failed checks'").count()
        run["Count_of_Distinct_Errors"] = checked.select(F.explode("__errors.error_message")).distinct().count()
    return incidents


def refresh_crime_schema(spark: SparkSession, root: str, out_root: str | None = None, first_until: str = "2023-01-01") -> DataFrame:
    """Load the incidents that had arrived before ``first_until``, then refresh the schema from the whole
    feed; returns the incident table, in which the incidents of the first load have their old keys.

    Both loads are recorded. An ``out_root`` that holds a schema already is refreshed from the whole feed only.
    """
    from refinery.plans.audit import AuditStore, recorded_run

    out = out_root or workspace(spark, "crime-refresh")
    schema, store = CrimeStore(spark, f"{out}/schema"), AuditStore.create(spark, f"{out}/audit", seed_root=root)
    feed = read_incidents(spark, root)
    early = feed.filter(F.col("data_loaded_at") < F.lit(first_until).cast("timestamp_ntz"))
    for rows in [feed] if schema.releases.current() else [early, feed]:
        with recorded_run(store, root, "incident_reports", "PoliceIncidents") as run:
            schema.refresh(rows, run)
    return schema.read("Incident")


def left_out_incidents(current: DataFrame) -> DataFrame:
    """Marked current records the crime schema does not load, with the reason: failed
    checks, or a smaller PdId holding the same IncidentNum."""
    failed = F.size("__errors") > 0
    return (current.filter(failed | ~F.col("__first"))
                   .select(KEY, "IncidentNum",
                           F.when(failed, F.lit("failed checks"))
                            .otherwise(F.lit("incident number held by a smaller PdId")).alias("reason")))


def incident_pdid_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return repeated_keys(read_incidents(spark, root), [KEY], version_col="data_as_of")


def incident_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Incident numbers carried by several current offense records."""
    current = current_incidents(read_incidents(spark, root))
    return (current.groupBy("IncidentNum").agg(F.count(F.lit(1)).cast("long").alias("offense_count"),
                                                F.min(KEY).alias("kept_PdId"))
                   .filter("offense_count >= 2"))


def incidents_by_district_month(spark: SparkSession, root: str) -> DataFrame:
    """Loaded incidents per police district and month.

    An incident's location row carries its own PdDistrict (the location is keyed by it), so
    the count reads the district from the loaded incident and needs no join to locations."""
    loaded = loaded_incidents(read_incidents(spark, root))
    month = F.date_format(combine_date_time("Date", "Time"), "yyyy-MM")
    return loaded.groupBy("PdDistrict", month.alias("month")).agg(F.count(F.lit(1)).cast("long").alias("incidents"))


def late_incident_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows over seven days late, and the largest delay in whole days, per district,
    over distinct feed rows with a valid date and time."""
    feed = read_incidents(spark, root)
    event = combine_date_time("Date", "Time")
    timed = feed.withColumn("__event", event).filter(F.col("__event").isNotNull())
    distinct_rows = timed.dropDuplicates(feed.columns)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("__event"), F.col("data_loaded_at"))
    day_us = 86_400 * 1_000_000
    return (distinct_rows.withColumn("__delay", delay_us)
            .groupBy("PdDistrict")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(F.col("__delay") > F.lit(7 * day_us)).cast("long").alias("late_rows"),
                 F.floor(F.max("__delay") / F.lit(day_us)).cast("long").alias("max_delay_days")))


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

def _feed_columns() -> list[str]:
    from refinery.sources.schemas import INCIDENT_REPORTS

    return [c.strip().split(" ")[0] for c in INCIDENT_REPORTS.split(",")]


_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _feed_columns() if c not in (KEY, *VERSION_ORDER))

CURRENT_INCIDENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY PdId ORDER BY data_as_of DESC, data_loaded_at DESC,
                               Resolution DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM incident_reports) WHERE rn = 1
"""

_DATE_OK = "(regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL)"
_TIME_OK = "regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')"

INCIDENT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT PdId, '{c}' AS column_name, 'length' AS rule, 'value is longer than the declared length' AS error_message, "
     f"{c} AS value FROM cur WHERE length({c}) > {n}" for c, n in INCIDENT_LENGTHS.items()]
    + [f"SELECT PdId, 'Date', 'type', 'timestamp is not a valid date and time', Date FROM cur "
       f"WHERE Date IS NOT NULL AND NOT {_DATE_OK}",
       f"SELECT PdId, 'Time', 'type', 'timestamp is not a valid date and time', Time FROM cur "
       f"WHERE Time IS NOT NULL AND NOT {_TIME_OK}"])

QUARANTINE_INCIDENT_REPORTS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
{INCIDENT_VIOLATIONS_SQL}
"""

LOADED_INCIDENTS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
bad AS (SELECT PdId FROM ({INCIDENT_VIOLATIONS_SQL})),
firsts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY IncidentNum ORDER BY PdId) AS rn FROM cur) WHERE rn = 1)
SELECT * FROM firsts WHERE PdId NOT IN (SELECT PdId FROM bad)
"""

INCIDENT_LOCATION_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY min(IncidentNum)) AS LocationID, Address, PdDistrict, Latitude, Longitude,
       CASE WHEN Longitude BETWEEN -180 AND 180 AND Latitude BETWEEN -90 AND 90
            THEN 'POINT (' || printf('%.7f', Longitude) || ' ' || printf('%.7f', Latitude) || ')' END AS Location
FROM ({LOADED_INCIDENTS_SQL}) GROUP BY Address, PdDistrict, Latitude, Longitude
"""

LOAD_CRIME_SCHEMA_SQL = f"""
WITH loaded AS ({LOADED_INCIDENTS_SQL}), loc AS ({INCIDENT_LOCATION_TABLE_SQL})
SELECT row_number() OVER (ORDER BY i.IncidentNum) AS IncidentID, i.IncidentNum, i.IncidentCode, i.Category,
       i.Description,
       CASE WHEN i.Date IS NOT NULL AND i.Time IS NOT NULL
            THEN strptime(i.Date || ' ' || i.Time, '%m/%d/%Y %H:%M') END AS DateTime,
       i.DayOfWeek, i.Resolution, l.LocationID
FROM loaded i JOIN loc l
  ON l.Address IS NOT DISTINCT FROM i.Address AND l.PdDistrict IS NOT DISTINCT FROM i.PdDistrict
 AND l.Latitude IS NOT DISTINCT FROM i.Latitude AND l.Longitude IS NOT DISTINCT FROM i.Longitude
"""

_SAME_LOCATION = " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in LOCATION_COLUMNS)

REFRESH_CRIME_SCHEMA_SQL = f"""
WITH early AS (SELECT * FROM incident_reports WHERE data_loaded_at < TIMESTAMP '2023-01-01'),
old AS ({LOAD_CRIME_SCHEMA_SQL.replace("FROM incident_reports", "FROM early")}),
old_loc AS ({INCIDENT_LOCATION_TABLE_SQL.replace("FROM incident_reports", "FROM early")}),
loaded AS ({LOADED_INCIDENTS_SQL}),
places AS (SELECT Address, PdDistrict, Latitude, Longitude, min(IncidentNum) AS first FROM loaded GROUP BY ALL),
loc AS (
  SELECT p.*, coalesce(o.LocationID, (SELECT coalesce(max(LocationID), 0) FROM old_loc)
                                     + row_number() OVER (PARTITION BY o.LocationID IS NULL ORDER BY p.first)) AS LocationID
  FROM places p LEFT JOIN old_loc o ON {_SAME_LOCATION.format("o", "p")})
SELECT coalesce(o.IncidentID, (SELECT coalesce(max(IncidentID), 0) FROM old)
                              + row_number() OVER (PARTITION BY o.IncidentID IS NULL ORDER BY i.IncidentNum)) AS IncidentID,
       i.IncidentNum, i.IncidentCode, i.Category, i.Description,
       CASE WHEN i.Date IS NOT NULL AND i.Time IS NOT NULL
            THEN strptime(i.Date || ' ' || i.Time, '%m/%d/%Y %H:%M') END AS DateTime,
       i.DayOfWeek, i.Resolution, l.LocationID
FROM loaded i JOIN loc l ON {_SAME_LOCATION.format("l", "i")} LEFT JOIN old o ON o.IncidentNum = i.IncidentNum
"""

INCIDENT_PDID_DUPLICATES_SQL = """
SELECT PdId, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       count(DISTINCT data_as_of)::BIGINT AS versions
FROM (SELECT *, count(*) AS n FROM incident_reports GROUP BY ALL) GROUP BY PdId HAVING sum(n) >= 2
"""

INCIDENT_NUMBER_CONFLICTS_SQL = f"""
SELECT IncidentNum, count(DISTINCT PdId)::BIGINT AS offense_count, min(PdId) AS kept_PdId
FROM ({CURRENT_INCIDENTS_SQL}) GROUP BY IncidentNum HAVING count(DISTINCT PdId) >= 2
"""

INCIDENTS_BY_DISTRICT_MONTH_SQL = f"""
SELECT PdDistrict, strftime(strptime(Date || ' ' || Time, '%m/%d/%Y %H:%M'), '%Y-%m') AS month,
       count(*)::BIGINT AS incidents
FROM ({LOADED_INCIDENTS_SQL}) GROUP BY 1, 2
"""

LATE_INCIDENT_ARRIVALS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM incident_reports WHERE Date IS NOT NULL AND Time IS NOT NULL AND {_DATE_OK} AND {_TIME_OK}
), timed AS (
  SELECT PdDistrict,
         epoch_us(data_loaded_at) - epoch_us(strptime(Date || ' ' || Time, '%m/%d/%Y %H:%M')) AS delay_us
  FROM rows
)
SELECT PdDistrict, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay_us > 7 * 86400000000)::BIGINT AS late_rows,
       floor(max(delay_us) / 86400000000.0)::BIGINT AS max_delay_days
FROM timed GROUP BY PdDistrict
"""

UPSERT_INCIDENT_REVISIONS_SQL = CURRENT_INCIDENTS_SQL
