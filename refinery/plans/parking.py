"""Parking meter jobs: cleaning, validation against the declared meter table, and the load of
the parking schema (a meter table with district, space, street and off-street parents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import constants as K
from refinery.functions.columns import drop_columns, recode
from refinery.operators.keys import assign_keys, max_key
from refinery.operators.quality import (Check, column_error_table, int32_text, length_checks, required, violations,
                                        with_errors)
from refinery.session import workspace
from refinery.sources import schemas
from refinery.sources.tables import read_declared, read_table, write_table

KEY = "OBJECTID"

# Declared string lengths of the meter table; every other string column is 50 characters.
METER_LENGTHS = {
    "ACTIVE_METER_FLAG": 1,
    "METER_TYPE": 10, "SENSOR_FLAG": 10,
    "STREET_NAME": 255, "METER_VENDOR": 255, "METER_MODEL": 255, "LEGISLATION_REF": 255, "POST_ID": 255,
    "COLLECTION_ROUTE_DESC": 255, "COLLECTION_SUBROUTE_DESC": 255, "SHAPE": 255,
    "ANALYSIS_NEIGHBORHOOD": 255, "JURISDICTION": 255,
}
# COMMENTS has no limit; STREET_NUM is declared as an integer and gets a type check instead.
METER_UNLIMITED = ("COMMENTS", "STREET_NUM")


def read_meters(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "parking_meters")


def clean_meters(df: DataFrame) -> DataFrame:
    """Drop the mostly blank columns and describe the street type and meter status.

    A single projection: no shuffle, and the scan reads only the columns that remain.
    """
    out = drop_columns(df, K.METER_DROPPED_COLUMNS)
    return out.withColumns({
        "ON_OFFSTREET_TYPE_DESC": recode("ON_OFFSTREET_TYPE", K.STREET_TYPE_DESCRIPTIONS),
        "ACTIVE_METER_FLAG_DESC": recode("ACTIVE_METER_FLAG", K.METER_STATUS_DESCRIPTIONS),
    })


def meter_checks(df: DataFrame) -> list[Check]:
    """Checks of the declared meter table: required street name, string lengths, and an
    integer street number."""
    return ([required("STREET_NAME")]
            + length_checks(df, METER_LENGTHS, default=50, skip=METER_UNLIMITED)
            + [int32_text("STREET_NUM")])


def meter_violations(raw: DataFrame) -> DataFrame:
    """One row per failed (OBJECTID, column, rule); identical copies of a meter count once."""
    return violations(raw, [KEY], meter_checks(raw))


def valid_meters(raw: DataFrame) -> DataFrame:
    """Meters without a failed check, one row per OBJECTID (copies are identical rows)."""
    flagged = with_errors(raw, meter_checks(raw))
    return flagged.filter(F.size("__errors") == 0).drop("__errors").dropDuplicates([KEY])


def meter_table(valid: DataFrame) -> DataFrame:
    """The declared meter table: raw columns in order, upper-case times, integer street number."""
    cols = []
    for c in valid.columns:
        if c == "STREET_NUM":
            cols.append(F.col(c).try_cast("int").cast("long").alias(c))
        elif c in ("data_as_of", "data_loaded_at"):
            cols.append(F.col(c).alias(c.upper()))
        else:
            cols.append(F.col(c))
    return valid.select(*cols)


def district_table(valid: DataFrame) -> DataFrame:
    return (valid.select("PM_DISTRICT_ID").filter(F.col("PM_DISTRICT_ID").isNotNull()).distinct()
                 .withColumn("District_Name", F.lit(None).cast("string")))


def space_table(valid: DataFrame) -> DataFrame:
    return (valid.select("PARKING_SPACE_ID").filter(F.col("PARKING_SPACE_ID").isNotNull()).distinct()
                 .withColumn("Location_Description", F.lit(None).cast("string"))
                 .withColumn("Space_Type", F.lit(None).cast("string")))


def street_table(valid: DataFrame) -> DataFrame:
    """One row per street ID, its name, segment and orientation taken together from the meter
    with the smallest OBJECTID. A grouped ``min`` over a struct led by OBJECTID, partial on the
    map side, so a street with many meters costs one row per task in the shuffle."""
    first = F.min(F.struct("OBJECTID", "STREET_NAME", "STREET_SEG_CTRLN_ID", "ORIENTATION")).alias("m")
    return (valid.filter(F.col("STREET_ID").isNotNull()).groupBy("STREET_ID").agg(first)
                 .select("STREET_ID", "m.STREET_NAME", "m.STREET_SEG_CTRLN_ID", "m.ORIENTATION"))


def off_street_table(valid: DataFrame) -> DataFrame:
    return (valid.select("OSP_ID").filter(F.col("OSP_ID").isNotNull()).distinct()
                 .withColumn("Name", F.lit(None).cast("string"))
                 .withColumn("Location", F.lit(None).cast("string")))


def record_errors(raw: DataFrame, run_id: int) -> DataFrame:
    """One row per rejected meter: Record_ID 1..n by OBJECTID, its number of failed checks, the
    run's ID and the UTF-8 JSON text of its raw record.

    The record text is built only for failing rows, in the same pass as the checks, so the
    rejected records are never joined back to the table.
    """
    flagged = with_errors(raw, meter_checks(raw)).filter(F.size("__errors") > 0)
    text = F.encode(F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"}), "UTF-8")
    per_meter = (flagged.select(KEY, F.size("__errors").alias("n"), text.alias("Record_Text"))
                        .groupBy(KEY).agg(F.max("n").cast("long").alias("error_count"),
                                          F.min("Record_Text").alias("Record_Text")))
    keyed = assign_keys(per_meter, [KEY], "Record_ID")
    return keyed.select("Record_ID", KEY, "error_count", F.lit(run_id).cast("long").alias("Processing_File_Id"),
                        "Record_Text")


def column_errors(violation_rows: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per violation with its record's ID, the rule's code and the message's ID (the
    smallest ID of that text in the catalog)."""
    return column_error_table(violation_rows, records, catalog, KEY)


# -- queries over a folder of tables ---------------------------------------------------------

def clean_parking_meters(spark: SparkSession, root: str) -> DataFrame:
    """Audited cleaning run of the meter export; returns the cleaned rows written to the clean
    zone."""
    from refinery.plans.audit import AuditStore, RunSpec, clean_path, run_audited

    ws = workspace(spark, "clean-meters")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    spec = RunSpec("parking_meters", "SanFrancisco", transforms=[clean_meters],
                   declared_schema=schemas.PARKING_METERS)
    run_audited(spark, store, root, spec, f"{ws}/clean")
    return spark.read.parquet(clean_path(f"{ws}/clean", "parking_meters"))


def quarantine_parking_meters(spark: SparkSession, root: str) -> DataFrame:
    """Every failed check of the meter export per meter, column and rule."""
    return meter_violations(read_meters(spark, root))


def parking_objectid_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Meter keys held by more than one row of the export."""
    return (read_meters(spark, root).groupBy(KEY).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .filter("row_count >= 2"))


def parking_district_table(spark: SparkSession, root: str) -> DataFrame:
    return district_table(valid_meters(read_meters(spark, root)))


def parking_space_table(spark: SparkSession, root: str) -> DataFrame:
    return space_table(valid_meters(read_meters(spark, root)))


def parking_street_table(spark: SparkSession, root: str) -> DataFrame:
    return street_table(valid_meters(read_meters(spark, root)))


def off_street_parking_table(spark: SparkSession, root: str) -> DataFrame:
    return off_street_table(valid_meters(read_meters(spark, root)))


def load_parking_schema(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate the export as a recorded quarantine run, write the four parent tables and then the
    meter table; returns the meter table as written.

    The valid meters are written once, and the five tables are made from them.
    """
    from refinery.plans.audit import AuditStore
    from refinery.plans.quarantine import quarantine_run

    out = out_root or workspace(spark, "parking-schema")

    def load(valid: DataFrame) -> None:
        write_table(district_table(valid), f"{out}/Parking_Management_District")
        write_table(space_table(valid), f"{out}/Parking_Space")
        write_table(street_table(valid), f"{out}/Street")
        write_table(off_street_table(valid), f"{out}/Off_Street_Parking")
        write_table(meter_table(valid), f"{out}/Parking_Meter")

    raw = read_meters(spark, root)
    checked = with_errors(raw, meter_checks(raw)).dropDuplicates([KEY])
    store = AuditStore.create(spark, f"{out}/audit", seed_root=root)
    quarantine_run(spark, store, root, "parking_meters", "SanFrancisco", KEY, checked, meter_violations(raw), out, load)
    return spark.read.parquet(f"{out}/Parking_Meter")


def record_error_rows(spark: SparkSession, root: str) -> DataFrame:
    """The record-error table of a meter quarantine run."""
    run_id = max_key(read_table(spark, root, "run_log"), "Processing_File_Id") + 1
    return record_errors(read_meters(spark, root), run_id)


def column_error_rows(spark: SparkSession, root: str) -> DataFrame:
    """The column-error table of a meter quarantine run, linked to the message catalog."""
    from refinery.plans.errors import error_message_catalog

    raw = read_meters(spark, root)
    records = record_errors(raw, 0)
    return column_errors(meter_violations(raw), records, error_message_catalog(spark, root))


def meter_status_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned meters per district and status description."""
    cleaned = clean_meters(read_meters(spark, root))
    return (cleaned.groupBy("PM_DISTRICT_ID", "ACTIVE_METER_FLAG_DESC")
                   .agg(F.count_distinct(KEY).cast("long").alias("meters")))


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

_STRING_50 = ("REASON_CODE", "SMART_METER_FLAG", "CAP_COLOR", "PCO_BEAT", "OLD_RATE_AREA", "PARITY_DIGIT_POSITION",
              "ORIENTATION", "LEGISLATION_DT", "WORK_ORDER", "COLLECTION_ROUTE", "COLLECTION_SUBROUTE", "PMR_ROUTE",
              "MS_PAY_STATION_ID", "NFC_KEY", "SPT_CODE", "SUPERVISOR_DISTRICT", "ON_OFFSTREET_TYPE")
_LENGTH_RULES = [*METER_LENGTHS.items(), *[(c, 50) for c in _STRING_50]]

METER_VIOLATIONS_SQL = "\nUNION\n".join(
    ["SELECT OBJECTID, 'STREET_NAME' AS column_name, 'required' AS rule, 'required value is missing' AS error_message, "
     "NULL::VARCHAR AS value FROM parking_meters WHERE STREET_NAME IS NULL"]
    + [f"SELECT OBJECTID, '{c}', 'length', 'value is longer than the declared length', {c} FROM parking_meters "
       f"WHERE length({c}) > {n}" for c, n in _LENGTH_RULES]
    + ["SELECT OBJECTID, 'STREET_NUM', 'type', 'value does not convert to the declared type', STREET_NUM "
       "FROM parking_meters WHERE STREET_NUM IS NOT NULL AND NOT (regexp_full_match(STREET_NUM, '[+-]?[0-9]+') "
       "AND TRY_CAST(STREET_NUM AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"])

VALID_METERS_SQL = f"""
SELECT DISTINCT * FROM parking_meters
WHERE OBJECTID NOT IN (SELECT OBJECTID FROM ({METER_VIOLATIONS_SQL}))
"""

QUARANTINE_PARKING_METERS_SQL = METER_VIOLATIONS_SQL

CLEAN_PARKING_METERS_SQL = """
SELECT * EXCLUDE (SENSOR_FLAG, OSP_ID, SMART_METER_FLAG, PCO_BEAT, OLD_RATE_AREA, PARITY_DIGIT_POSITION, ORIENTATION,
                  LEGISLATION_REF, LEGISLATION_DT, COMMENTS, NFC_KEY, SPT_CODE, data_as_of, data_loaded_at),
       CASE ON_OFFSTREET_TYPE WHEN 'ON' THEN 'ON_STREET' WHEN 'OFF' THEN 'OFF_STREET' END AS ON_OFFSTREET_TYPE_DESC,
       CASE ACTIVE_METER_FLAG WHEN 'M' THEN 'Active' WHEN 'T' THEN 'Temporarily Inactive'
            WHEN 'P' THEN 'pay-by-license plate Pay-station' WHEN 'L' THEN 'Legislated for future meter install'
            WHEN 'U' THEN 'Unmetered' END AS ACTIVE_METER_FLAG_DESC
FROM parking_meters
"""

PARKING_OBJECTID_DUPLICATES_SQL = """
SELECT OBJECTID, count(*)::BIGINT AS row_count FROM parking_meters GROUP BY OBJECTID HAVING count(*) >= 2
"""

PARKING_DISTRICT_TABLE_SQL = f"""
SELECT DISTINCT PM_DISTRICT_ID, NULL::VARCHAR AS District_Name FROM ({VALID_METERS_SQL}) WHERE PM_DISTRICT_ID IS NOT NULL
"""

PARKING_SPACE_TABLE_SQL = f"""
SELECT DISTINCT PARKING_SPACE_ID, NULL::VARCHAR AS Location_Description, NULL::VARCHAR AS Space_Type
FROM ({VALID_METERS_SQL}) WHERE PARKING_SPACE_ID IS NOT NULL
"""

OFF_STREET_PARKING_TABLE_SQL = f"""
SELECT DISTINCT OSP_ID, NULL::VARCHAR AS Name, NULL::VARCHAR AS Location FROM ({VALID_METERS_SQL}) WHERE OSP_ID IS NOT NULL
"""

STREET_TABLE_SQL = f"""
SELECT STREET_ID, STREET_NAME, STREET_SEG_CTRLN_ID, ORIENTATION FROM (
  SELECT *, row_number() OVER (PARTITION BY STREET_ID ORDER BY OBJECTID) AS rn
  FROM ({VALID_METERS_SQL}) WHERE STREET_ID IS NOT NULL) WHERE rn = 1
"""

LOAD_PARKING_SCHEMA_SQL = f"""
SELECT * EXCLUDE (data_as_of, data_loaded_at) REPLACE (TRY_CAST(STREET_NUM AS BIGINT) AS STREET_NUM),
       data_as_of AS DATA_AS_OF, data_loaded_at AS DATA_LOADED_AT
FROM ({VALID_METERS_SQL})
"""

METER_STATUS_BY_DISTRICT_SQL = f"""
SELECT PM_DISTRICT_ID, ACTIVE_METER_FLAG_DESC, count(DISTINCT OBJECTID)::BIGINT AS meters
FROM ({CLEAN_PARKING_METERS_SQL}) GROUP BY 1, 2
"""

RECORD_ERROR_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY OBJECTID) AS Record_ID, OBJECTID, count(*)::BIGINT AS error_count,
       (SELECT max(Processing_File_Id) + 1 FROM run_log) AS Processing_File_Id
FROM ({METER_VIOLATIONS_SQL}) GROUP BY OBJECTID
"""

COLUMN_ERROR_ROWS_SQL = f"""
WITH v AS ({METER_VIOLATIONS_SQL}),
r AS (SELECT row_number() OVER (ORDER BY OBJECTID) AS Record_ID, OBJECTID FROM (SELECT DISTINCT OBJECTID FROM v)),
m AS (SELECT Error_Message, min(Error_Id) AS Error_Id FROM error_messages GROUP BY Error_Message)
SELECT r.Record_ID, v.column_name AS Column_Name,
       CASE v.rule WHEN 'type' THEN 1 WHEN 'required' THEN 2 WHEN 'length' THEN 3 END AS Error_Code,
       m.Error_Id
FROM v JOIN r ON r.OBJECTID = v.OBJECTID LEFT JOIN m ON m.Error_Message = v.error_message
"""
