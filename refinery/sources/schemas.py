"""Declared schemas of the raw feeds and the audit store tables, as Spark DDL."""

from __future__ import annotations

from pyspark.sql.types import StructType

PARKING_METERS = (
    "OBJECTID BIGINT, PM_DISTRICT_ID BIGINT, BLOCKFACE_ID BIGINT, ACTIVE_METER_FLAG STRING, REASON_CODE STRING, "
    "SMART_METER_FLAG STRING, METER_TYPE STRING, SENSOR_FLAG STRING, METER_VENDOR STRING, METER_MODEL STRING, "
    "CAP_COLOR STRING, PCO_BEAT STRING, PARKING_SPACE_ID BIGINT, OLD_RATE_AREA STRING, STREET_ID BIGINT, "
    "STREET_NAME STRING, STREET_NUM STRING, PARITY_DIGIT_POSITION STRING, STREET_SEG_CTRLN_ID BIGINT, "
    "ORIENTATION STRING, LONGITUDE DOUBLE, LATITUDE DOUBLE, LEGISLATION_REF STRING, POST_ID STRING, "
    "LEGISLATION_DT STRING, WORK_ORDER STRING, COLLECTION_ROUTE STRING, COLLECTION_SUBROUTE STRING, "
    "PMR_ROUTE STRING, MS_PAY_STATION_ID STRING, MS_SPACE_NUM BIGINT, OSP_ID BIGINT, NFC_KEY STRING, "
    "SPT_CODE STRING, SUPERVISOR_DISTRICT STRING, ON_OFFSTREET_TYPE STRING, COLLECTION_ROUTE_DESC STRING, "
    "COLLECTION_SUBROUTE_DESC STRING, SHAPE STRING, ANALYSIS_NEIGHBORHOOD STRING, JURISDICTION STRING, "
    "COMMENTS STRING, data_as_of TIMESTAMP_NTZ, data_loaded_at TIMESTAMP_NTZ"
)

SURVEY_RESPONSES = (
    "user_id BIGINT, age BIGINT, gender STRING, country STRING, daily_social_media_time_hrs DOUBLE, "
    "daily_entertainment_time_hrs DOUBLE, social_media_platforms_used BIGINT, primary_platform STRING, "
    "daily_messaging_time_hrs DOUBLE, daily_video_content_time_hrs DOUBLE, daily_gaming_time_hrs DOUBLE, "
    "occupation STRING, marital_status STRING, monthly_income_usd STRING, device_type STRING, "
    "internet_speed_mbps DOUBLE, subscription_platforms BIGINT, average_sleep_time_hrs DOUBLE, "
    "physical_activity_time_hrs DOUBLE, reading_time_hrs DOUBLE, work_study_time_hrs DOUBLE, "
    "screen_time_hrs DOUBLE, notifications_received_daily BIGINT, daily_music_listening_time_hrs DOUBLE, "
    "preferred_content_type STRING, primary_social_media_goal STRING, preferred_entertainment_platform STRING, "
    "time_spent_in_online_communities_hrs DOUBLE, social_media_fatigue_level_scale_1_10 BIGINT, "
    "news_consumption_time_hrs DOUBLE, ad_interaction_count BIGINT, time_on_educational_platforms_hrs DOUBLE, "
    "parental_status STRING, tech_savviness_level_scale_1_10 BIGINT, preferred_device_for_entertainment STRING, "
    "data_plan_used STRING, digital_well_being_awareness STRING, sleep_quality_scale_1_10 BIGINT, "
    "social_isolation_feeling_scale_1_10 BIGINT, monthly_expenditure_on_entertainment_usd DOUBLE"
)

INCIDENT_REPORTS = (
    "PdId BIGINT, IncidentNum STRING, IncidentCode STRING, Category STRING, Description STRING, "
    "DayOfWeek STRING, Date STRING, Time STRING, PdDistrict STRING, Resolution STRING, Address STRING, "
    "Longitude DOUBLE, Latitude DOUBLE, data_as_of TIMESTAMP_NTZ, data_loaded_at TIMESTAMP_NTZ"
)

COLLISION_REPORTS = (
    "case_id BIGINT, collision_datetime STRING, time_cat STRING, collision_severity STRING, "
    "type_of_collision STRING, intersection STRING, tb_latitude DOUBLE, tb_longitude DOUBLE, "
    "geocode_source STRING, geocode_location STRING, reporting_district STRING, beat_number STRING, "
    "primary_rd STRING, secondary_rd STRING, distance DOUBLE, direction STRING, analysis_neighborhood STRING, "
    "supervisor_district STRING, police_district STRING, weather_1 STRING, weather_2 STRING, "
    "road_surface STRING, road_cond_1 STRING, road_cond_2 STRING, lighting STRING, control_device STRING, "
    "party_at_fault BIGINT, party1_type STRING, party1_dir_of_travel STRING, party1_move_pre_acc STRING, "
    "party2_type STRING, party2_dir_of_travel STRING, party2_move_pre_acc STRING, mviv STRING, "
    "ped_action STRING, officer_id STRING, vz_pcf_code STRING, vz_pcf_group STRING, "
    "vz_pcf_description STRING, vz_pcf_link STRING, number_killed BIGINT, number_injured BIGINT, "
    "data_as_of TIMESTAMP_NTZ, data_updated_at TIMESTAMP_NTZ, data_loaded_at TIMESTAMP_NTZ"
)

LANDED_FILES = "Arrival_Id BIGINT, File_Path STRING, File_Category_Name STRING, File_Size_Bytes BIGINT, Arrived_At TIMESTAMP_NTZ"
FILE_REGISTRY = "File_Id BIGINT, File_Category_Id BIGINT, File_Name STRING"
RUN_LOG = (
    "Processing_File_Id BIGINT, File_Id BIGINT, Time_Of_Arrival TIMESTAMP_NTZ, Process_StartTime TIMESTAMP_NTZ, "
    "Process_End_Time TIMESTAMP_NTZ, Input_File_Size STRING, Initial_Count_Of_Records BIGINT, "
    "Count_Of_Processed_Records BIGINT, Count_Of_Error_Records BIGINT, Count_of_Distinct_Errors BIGINT"
)
FILE_CATEGORIES = "File_Category_Id BIGINT, File_Category_Name STRING, Schema_Text BINARY"
ERROR_MESSAGES = "Error_Id BIGINT, Error_Message STRING"
RECORD_ERRORS = "Record_ID BIGINT, Processing_File_Id BIGINT, Record_Text BINARY"
COLUMN_ERRORS = "Record_ID BIGINT, Column_Name STRING, Error_Code INT, Error_Id BIGINT"

DECLARED = {
    "parking_meters": PARKING_METERS,
    "survey_responses": SURVEY_RESPONSES,
    "incident_reports": INCIDENT_REPORTS,
    "collision_reports": COLLISION_REPORTS,
    "landed_files": LANDED_FILES,
    "file_registry": FILE_REGISTRY,
    "run_log": RUN_LOG,
    "file_categories": FILE_CATEGORIES,
    "error_messages": ERROR_MESSAGES,
}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
