"""Fixed values that cleaning, normalization and validation must reproduce exactly."""

from __future__ import annotations

# Whole field values that a CSV reader turns into NULL: the standard missing-value tokens,
# the empty field included.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Survey gender to its one-letter code.
GENDER_CODES = {"Male": "M", "Female": "F", "Other": "O"}

# Parking meter street type to its description.
STREET_TYPE_DESCRIPTIONS = {"ON": "ON_STREET", "OFF": "OFF_STREET"}

# Parking meter status flag to its description.
METER_STATUS_DESCRIPTIONS = {
    "M": "Active",
    "T": "Temporarily Inactive",
    "P": "pay-by-license plate Pay-station",
    "L": "Legislated for future meter install",
    "U": "Unmetered",
}

# Mostly blank meter columns that cleaning removes, in the order the cleaner lists them.
METER_DROPPED_COLUMNS = (
    "SENSOR_FLAG", "OSP_ID", "SMART_METER_FLAG", "PCO_BEAT", "OLD_RATE_AREA", "PARITY_DIGIT_POSITION",
    "ORIENTATION", "LEGISLATION_REF", "LEGISLATION_DT", "COMMENTS", "NFC_KEY", "SPT_CODE",
    "data_as_of", "data_loaded_at",
)

# Fixed country reference members: name and ISO code; IDs are 1..5 in this order.
COUNTRIES = (
    ("United States", "US"),
    ("Canada", "CA"),
    ("United Kingdom", "GB"),
    ("Australia", "AU"),
    ("India", "IN"),
)

# Fixed platform reference members; IDs are 1..5 and codes 1001..1005 in this order.
PLATFORMS = ("Facebook", "Instagram", "Twitter", "TikTok", "YouTube")
PLATFORM_CODE_START = 1001

# Age groups: left-closed bins of width 5 over [0, 100), labelled "0-4" .. "95-99".
AGE_BIN_START, AGE_BIN_STOP, AGE_BIN_WIDTH = 0, 100, 5

# Error messages of the validation rules, as stored in the message catalog.
MSG_TYPE = "value does not convert to the declared type"
MSG_REQUIRED = "required value is missing"
MSG_LENGTH = "value is longer than the declared length"
MSG_TIMESTAMP = "timestamp is not a valid date and time"
MSG_LABEL = "unknown category label"
MSG_RANGE = "value out of range"

# Error codes of the column-error table, one per rule kind.
ERROR_CODES = {"type": 1, "required": 2, "length": 3, "label": 4, "range": 5}

# Audit store category names of the raw sources.
SOURCE_CATEGORIES = (
    ("parking_meters", "SanFrancisco"),
    ("survey_responses", "SocialMedia"),
    ("incident_reports", "PoliceIncidents"),
    ("collision_reports", "TrafficCollisions"),
)
