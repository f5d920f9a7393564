"""The error message catalog and the error counters of quarantine runs across all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.keys import assign_keys, max_key
from refinery.operators.quality import error_summary
from refinery.functions import constants as K
from refinery.sources.tables import read_declared

# Every text a check can report.
MESSAGES = (K.MSG_TYPE, K.MSG_REQUIRED, K.MSG_LENGTH, K.MSG_TIMESTAMP, K.MSG_LABEL, K.MSG_RANGE)


def quarantines(spark: SparkSession, root: str) -> list[tuple[str, str, DataFrame, set[str]]]:
    """(source table, record key, violation rows, messages its checks can produce) of the four
    quarantine jobs."""
    from refinery.plans import collisions, crime, parking, survey

    meters = parking.read_meters(spark, root)
    incidents = crime.read_incidents(spark, root)
    feed = collisions.read_collisions(spark, root)
    return [
        ("parking_meters", "OBJECTID", parking.meter_violations(meters),
         {c.message for c in parking.meter_checks(meters)}),
        ("incident_reports", "PdId", crime.incident_violations(incidents),
         {c.message for c in crime.incident_checks(incidents)}),
        ("collision_reports", "case_id", collisions.collision_violations(feed),
         {c.message for c in collisions.collision_checks(feed)}),
        ("survey_responses", "user_id", survey.survey_violations(survey.read_survey(spark, root)),
         {c.message for c in survey.survey_checks()}),
    ]


def catalog_update(existing: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows to append: each message equal to no catalog text, numbered after the maximum in
    ascending binary order of the text. Messages come from the checks' fixed texts, so there
    are at most as many as there are message constants."""
    fresh = (messages.select(F.col("error_message").alias("Error_Message")).filter(F.col("Error_Message").isNotNull())
                     .distinct().join(existing.select("Error_Message"), "Error_Message", "left_anti"))
    return assign_keys(fresh, ["Error_Message"], "Error_Id", start=max_key(existing, "Error_Id") + 1,
                       at_most=len(MESSAGES)) \
        .select("Error_Id", "Error_Message")


def error_message_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after adding every message the quarantine jobs produce.

    Each check carries a fixed message, so a quarantine whose messages are all in the catalog
    cannot add one and is not run; the others are scanned only for their new messages."""
    existing = read_declared(spark, root, "error_messages")
    known = {r["Error_Message"] for r in existing.filter(F.col("Error_Message").isin(list(MESSAGES)))
             .select("Error_Message").distinct().collect()}
    messages = None
    for _, _, rows, possible in quarantines(spark, root):
        missing = sorted(possible - known)
        if not missing:
            continue
        m = rows.filter(F.col("error_message").isin(missing)).select("error_message").distinct()
        messages = m if messages is None else messages.unionByName(m)
    if messages is None:
        return existing
    return existing.unionByName(catalog_update(existing, messages))


def run_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records and distinct errors of each source's quarantine run."""
    out = None
    for source, key, rows, _ in quarantines(spark, root):
        part = error_summary(rows, key).select(F.lit(source).alias("source_table"), "error_records", "distinct_errors")
        out = part if out is None else out.unionByName(part)
    return out


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

def _violation_sources() -> list[tuple[str, str, str]]:
    from refinery.plans import collisions, crime, parking, survey

    return [
        ("parking_meters", "OBJECTID", parking.QUARANTINE_PARKING_METERS_SQL),
        ("incident_reports", "PdId", crime.QUARANTINE_INCIDENT_REPORTS_SQL),
        ("collision_reports", "case_id", collisions.QUARANTINE_COLLISION_REPORTS_SQL),
        ("survey_responses", "user_id", survey.QUARANTINE_SURVEY_RESPONSES_SQL),
    ]


def _messages_sql() -> str:
    return "\nUNION\n".join(f"SELECT error_message FROM ({sql})" for _, _, sql in _violation_sources())


def _summary_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS source_table, count(DISTINCT {k})::BIGINT AS error_records, "
        f"count(DISTINCT error_message)::BIGINT AS distinct_errors FROM ({sql})" for t, k, sql in _violation_sources())


ERROR_MESSAGE_CATALOG_SQL = f"""
SELECT Error_Id, Error_Message FROM error_messages
UNION ALL
SELECT (SELECT max(Error_Id) FROM error_messages) + row_number() OVER (ORDER BY error_message) AS Error_Id,
       error_message AS Error_Message
FROM ({_messages_sql()}) WHERE error_message NOT IN (SELECT Error_Message FROM error_messages)
"""

RUN_ERROR_SUMMARY_SQL = _summary_sql()
