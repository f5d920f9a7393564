"""Quarantine runs: validate a source, send valid rows onward and rejected ones to the
quarantine, and store each rejected record and its column errors in the audit store under the
run, whose record carries the error counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.keys import assign_keys
from refinery.operators.quality import link_messages
from refinery.plans.audit import AuditStore
from refinery.plans.errors import catalog_update
from refinery.session import materialize, workspace
from refinery.sources.files import total_bytes
from refinery.sources.tables import table_path, write_table


def quarantine_run(spark: SparkSession, store: AuditStore, source_root: str, source: str, category: str,
                   key: str, checked: DataFrame, violations: DataFrame, out_root: str,
                   load: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Run one quarantine and return its violation rows as written.

    ``checked`` holds the validated rows (one per record) with their ``__errors`` array, and
    ``violations`` one row per failed (key, column, rule). Writes, in order: valid rows to
    ``<out_root>/valid/<source>``, violations to ``<out_root>/quarantine/<source>``, new
    messages to the catalog, the record errors, the column errors, and the run record last.
    ``load`` takes the valid rows as written to where they belong, before the run is recorded.
    """
    start = dt.datetime.now()
    run_id = store.next_id("run_log")
    # valid rows, rejected records and the input count all read the checked rows: check once
    checked = materialize(checked)
    data_cols = [c for c in checked.columns if c != "__errors"]
    write_table(checked.filter(F.size("__errors") == 0).select(*data_cols), f"{out_root}/valid/{source}")
    write_table(violations, f"{out_root}/quarantine/{source}")
    stored = spark.read.parquet(f"{out_root}/quarantine/{source}")

    store.append("error_messages", catalog_update(store.read("error_messages"), stored))

    # every different rejected row is a record of its own, also when several share a key
    text = F.encode(F.to_json(F.struct(*[F.col(f"`{c}`") for c in data_cols]), {"ignoreNullFields": "false"}), "UTF-8")
    rejected = (checked.filter(F.size("__errors") > 0).select(key, text.alias("Record_Text"), "__errors")
                .dropDuplicates([key, "Record_Text"]))
    records = assign_keys(rejected, [key, "Record_Text"], "Record_ID", start=store.next_id("record_errors"))
    store.append("record_errors", records.select("Record_ID", F.lit(run_id).cast("long").alias("Processing_File_Id"),
                                                 "Record_Text"))
    store.append("column_errors", link_messages(records.select("Record_ID", F.inline("__errors")), store.read("error_messages")))
    if load:
        load(spark.read.parquet(f"{out_root}/valid/{source}"))

    distinct_errors = stored.agg(F.count_distinct("error_message")).first()[0]
    rows_in, valid = checked.agg(F.count("*"), F.count_if(F.size("__errors") == 0)).first()
    category_id = store.category_id(category)
    file_id = store.register_file(table_path(source_root, source), category_id)
    store.record_run({
        "File_Id": file_id, "Time_Of_Arrival": start, "Process_StartTime": start,
        "Process_End_Time": dt.datetime.now(), "Input_File_Size": str(total_bytes(spark, table_path(source_root, source))),
        "Initial_Count_Of_Records": rows_in, "Count_Of_Processed_Records": valid,
        "Count_Of_Error_Records": records.count(), "Count_of_Distinct_Errors": distinct_errors, "status": "succeeded",
    }, run_id=run_id)
    return stored


def _run(spark: SparkSession, root: str, source: str, category: str, key: str, checked: DataFrame,
         violations: DataFrame) -> DataFrame:
    ws = workspace(spark, f"quarantine-{source}")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    return quarantine_run(spark, store, root, source, category, key, checked, violations, ws)


def quarantine_parking_meters(spark: SparkSession, root: str) -> DataFrame:
    """Validate the meter export as a recorded quarantine run; returns its violations."""
    from refinery.operators.quality import with_errors
    from refinery.plans import parking

    raw = parking.read_meters(spark, root)
    checked = with_errors(raw, parking.meter_checks(raw)).dropDuplicates([parking.KEY])
    return _run(spark, root, "parking_meters", "SanFrancisco", parking.KEY, checked, parking.meter_violations(raw))


def quarantine_incident_reports(spark: SparkSession, root: str) -> DataFrame:
    from refinery.plans import crime

    feed = crime.read_incidents(spark, root)
    return _run(spark, root, "incident_reports", "PoliceIncidents", crime.KEY, crime.checked_current(feed),
                crime.incident_violations(feed))


def quarantine_collision_reports(spark: SparkSession, root: str) -> DataFrame:
    from refinery.plans import collisions

    feed = collisions.read_collisions(spark, root)
    return _run(spark, root, "collision_reports", "TrafficCollisions", collisions.KEY,
                collisions.checked_current(feed), collisions.collision_violations(feed))


def quarantine_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    from refinery.operators.quality import with_errors
    from refinery.plans import survey

    rows = survey.read_survey(spark, root)
    return _run(spark, root, "survey_responses", "SocialMedia", survey.KEY,
                with_errors(rows, survey.survey_checks()), survey.survey_violations(rows))


def survey_quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """The rejected survey responses of a quarantine run as the audit store holds them: one row
    per record and failed column, with the run, the message's ID and the record's text."""
    from refinery.operators.quality import with_errors
    from refinery.plans import survey
    from refinery.plans.errors import error_message_catalog
    from refinery.sources.tables import read_declared

    ws = workspace(spark, "quarantine-survey-records")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    # the run then refers to the messages by the IDs that the whole catalog gives them
    known = read_declared(spark, root, "error_messages").select("Error_Id")
    store.append("error_messages", error_message_catalog(spark, root).join(known, "Error_Id", "left_anti"))
    rows = survey.read_survey(spark, root)
    quarantine_run(spark, store, root, "survey_responses", "SocialMedia", survey.KEY,
                   with_errors(rows, survey.survey_checks()), survey.survey_violations(rows), ws)
    user = F.get_json_object(F.decode("Record_Text", "UTF-8"), f"$.{survey.KEY}").cast("long")
    return (store.read("record_errors").join(store.read("column_errors"), "Record_ID")
            .select("Record_ID", user.alias("user_id"), "Column_Name", "Error_Code", "Error_Id", "Processing_File_Id", "Record_Text"))
