"""Each query against a DuckDB statement of the same result, on the generated tables and on
the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from refinery.plans import audit, collisions, crime, errors, parking, profiling, quarantine, streets, survey
from refinery.streaming import upsert
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (audit.find_category_ids, audit.FIND_CATEGORY_IDS_SQL, None),
    (audit.audit_max_keys, audit.AUDIT_MAX_KEYS_SQL, None),
    (audit.registry_orphan_categories, audit.REGISTRY_ORPHAN_CATEGORIES_SQL, None),
    (audit.run_log_orphan_files, audit.RUN_LOG_ORPHAN_FILES_SQL, None),
    (audit.pending_landed_files, audit.PENDING_LANDED_FILES_SQL, None),
    (audit.rerun_history, audit.RERUN_HISTORY_SQL, None),
    (audit.run_health_by_category, audit.RUN_HEALTH_BY_CATEGORY_SQL, None),
    (audit.upsert_file_categories, audit.UPSERT_FILE_CATEGORIES_SQL, None),
    (audit.register_landed_files, audit.REGISTER_LANDED_FILES_SQL, None),
    (audit.repeated_run_registration, audit.REPEATED_RUN_REGISTRATION_SQL, None),
    (parking.clean_parking_meters, parking.CLEAN_PARKING_METERS_SQL, None),
    (parking.quarantine_parking_meters, parking.QUARANTINE_PARKING_METERS_SQL, None),
    (parking.parking_objectid_duplicates, parking.PARKING_OBJECTID_DUPLICATES_SQL, None),
    (parking.parking_district_table, parking.PARKING_DISTRICT_TABLE_SQL, None),
    (parking.parking_space_table, parking.PARKING_SPACE_TABLE_SQL, None),
    (parking.off_street_parking_table, parking.OFF_STREET_PARKING_TABLE_SQL, None),
    (parking.parking_street_table, parking.STREET_TABLE_SQL, None),
    (parking.load_parking_schema, parking.LOAD_PARKING_SCHEMA_SQL, None),
    (parking.meter_status_by_district, parking.METER_STATUS_BY_DISTRICT_SQL, None),
    (parking.record_error_rows, parking.RECORD_ERROR_ROWS_SQL,
     ["Record_ID", "OBJECTID", "error_count", "Processing_File_Id"]),
    (parking.column_error_rows, parking.COLUMN_ERROR_ROWS_SQL, None),
    (survey.survey_csv_round_trip, survey.SURVEY_CSV_ROUND_TRIP_SQL, None),
    (survey.clean_survey_responses, survey.CLEAN_SURVEY_RESPONSES_SQL, None),
    (survey.gender_reference, survey.GENDER_REFERENCE_SQL, None),
    (survey.age_group_reference, survey.AGE_GROUP_REFERENCE_SQL, None),
    (survey.unmatched_survey_labels, survey.UNMATCHED_SURVEY_LABELS_SQL, None),
    (survey.quarantine_survey_responses, survey.QUARANTINE_SURVEY_RESPONSES_SQL, None),
    (survey.survey_duplicate_responses, survey.SURVEY_DUPLICATE_RESPONSES_SQL, None),
    (survey.survey_usage_by_age_group, survey.SURVEY_USAGE_BY_AGE_GROUP_SQL, None),
    (crime.upsert_incident_revisions, crime.UPSERT_INCIDENT_REVISIONS_SQL, None),
    (upsert.stream_incident_upsert, crime.UPSERT_INCIDENT_REVISIONS_SQL, None),
    (upsert.stream_collision_upsert, collisions.UPSERT_COLLISION_REVISIONS_SQL, None),
    (crime.quarantine_incident_reports, crime.QUARANTINE_INCIDENT_REPORTS_SQL, None),
    (crime.incident_location_table, crime.INCIDENT_LOCATION_TABLE_SQL, None),
    (crime.load_crime_schema, crime.LOAD_CRIME_SCHEMA_SQL, None),
    (crime.refresh_crime_schema, crime.REFRESH_CRIME_SCHEMA_SQL, None),
    (crime.incident_pdid_duplicates, crime.INCIDENT_PDID_DUPLICATES_SQL, None),
    (crime.incident_number_conflicts, crime.INCIDENT_NUMBER_CONFLICTS_SQL, None),
    (crime.incidents_by_district_month, crime.INCIDENTS_BY_DISTRICT_MONTH_SQL, None),
    (crime.late_incident_arrivals, crime.LATE_INCIDENT_ARRIVALS_SQL, None),
    (collisions.upsert_collision_revisions, collisions.UPSERT_COLLISION_REVISIONS_SQL, None),
    (collisions.quarantine_collision_reports, collisions.QUARANTINE_COLLISION_REPORTS_SQL, None),
    (collisions.load_collision_schema, collisions.LOAD_COLLISION_SCHEMA_SQL, None),
    (collisions.collision_location_table, collisions.COLLISION_LOCATION_TABLE_SQL, None),
    (collisions.collision_weather_table, collisions.COLLISION_WEATHER_TABLE_SQL, None),
    (collisions.collision_road_condition_table, collisions.COLLISION_ROAD_CONDITION_TABLE_SQL, None),
    (collisions.collision_party_table, collisions.COLLISION_PARTY_TABLE_SQL, None),
    (collisions.collision_violation_table, collisions.COLLISION_VIOLATION_TABLE_SQL, None),
    (collisions.collision_injury_details, collisions.COLLISION_INJURY_DETAILS_SQL, None),
    (collisions.collision_metadata_table, collisions.COLLISION_METADATA_TABLE_SQL, None),
    (collisions.collision_case_duplicates, collisions.COLLISION_CASE_DUPLICATES_SQL, None),
    (collisions.collision_severity_by_conditions, collisions.COLLISION_SEVERITY_BY_CONDITIONS_SQL, None),
    (collisions.cascade_delete_collisions, collisions.CASCADE_DELETE_COLLISIONS_SQL, None),
    (quarantine.quarantine_parking_meters, parking.QUARANTINE_PARKING_METERS_SQL, None),
    (quarantine.quarantine_incident_reports, crime.QUARANTINE_INCIDENT_REPORTS_SQL, None),
    (quarantine.quarantine_collision_reports, collisions.QUARANTINE_COLLISION_REPORTS_SQL, None),
    (quarantine.quarantine_survey_responses, survey.QUARANTINE_SURVEY_RESPONSES_SQL, None),
    (errors.error_message_catalog, errors.ERROR_MESSAGE_CATALOG_SQL, None),
    (errors.run_error_summary, errors.RUN_ERROR_SUMMARY_SQL, None),
    (collisions.collision_foreign_key_check, collisions.COLLISION_FOREIGN_KEY_CHECK_SQL, None),
    (collisions.repair_collision_store, collisions.REPAIR_COLLISION_STORE_SQL, None),
    (streets.street_activity_profile, streets.STREET_ACTIVITY_PROFILE_SQL, None),
    (profiling.column_blank_profile, profiling.COLUMN_BLANK_PROFILE_SQL, None),
    (profiling.distinct_row_counts, profiling.DISTINCT_ROW_COUNTS_SQL, None),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql,columns", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in CASES])
def test_query_matches_sql(spark, scale, query, sql, columns):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, root)
    if columns:
        df = df.select(*columns)
    con = duck(root)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), df.columns)
