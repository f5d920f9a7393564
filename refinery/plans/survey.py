"""Social media survey jobs: cleaning (age groups, gender codes), the star normalization with
two derived and two fixed reference tables, validation, and usage summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import constants as K
from refinery.functions.columns import bin_label, drop_columns, null_tokens, recode
from refinery.operators.dimensions import attach_key, first_seen_dimension, static_dimension
from refinery.operators.quality import Check, decimal_text, in_range, one_of, violations
from refinery.session import workspace
from refinery.sources.csv import read_csv, write_csv
from refinery.sources.tables import read_declared

KEY = "user_id"
COUNTRY_NAMES = [name for name, _ in K.COUNTRIES]


def read_survey(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "survey_responses")


def clean_survey(df: DataFrame) -> DataFrame:
    """Append ``Age Group`` (5-year bins over [0, 100)) and ``GenderCode``; one projection."""
    return df.withColumns({
        "Age Group": bin_label("age", K.AGE_BIN_START, K.AGE_BIN_STOP, K.AGE_BIN_WIDTH),
        "GenderCode": recode("gender", K.GENDER_CODES),
    })


def country_reference(spark: SparkSession) -> DataFrame:
    return static_dimension(spark, "CountryID", {"CountryName": COUNTRY_NAMES,
                                                 "CountryCode": [code for _, code in K.COUNTRIES]})


def platform_reference(spark: SparkSession) -> DataFrame:
    codes = [K.PLATFORM_CODE_START + i for i in range(len(K.PLATFORMS))]
    return static_dimension(spark, "PlatformID", {"PlatformCode": codes, "PlatformName": list(K.PLATFORMS)},
                            types={"PlatformCode": "long"})


def gender_dimension(survey: DataFrame) -> DataFrame:
    return first_seen_dimension(survey, "gender", KEY, "GenderID", "GenderDescription")


# Age groups are the labelled bins plus NULL: a fixed bound on the dimension's size.
AGE_GROUP_MEMBERS = (K.AGE_BIN_STOP - K.AGE_BIN_START) // K.AGE_BIN_WIDTH + 1


def age_group_dimension(cleaned: DataFrame) -> DataFrame:
    return first_seen_dimension(cleaned, "Age Group", KEY, "AgeGroupID", "AgeGroupName", at_most=AGE_GROUP_MEMBERS)


def normalize(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The star schema of a cleaned survey: gender and age-group tables derived from the data
    (NULL a member, so every row gets an ID), fixed country and platform tables (unknown
    labels get no ID), and the fact table with the four IDs in place of the four labels."""
    spark = cleaned.sparkSession
    gender = gender_dimension(cleaned)
    age = age_group_dimension(cleaned)
    country = country_reference(spark)
    platform = platform_reference(spark)
    fact = attach_key(cleaned, gender, [("gender", "GenderDescription")], "GenderID", null_safe=True)
    fact = attach_key(fact, age, [(F.col("`Age Group`"), "AgeGroupName")], "AgeGroupID", null_safe=True, small_dim=True)
    fact = attach_key(fact, country, [("country", "CountryName")], "CountryID", null_safe=False, small_dim=True)
    fact = attach_key(fact, platform, [("primary_platform", "PlatformName")], "PlatformID", null_safe=False,
                      small_dim=True)
    fact = drop_columns(fact, ["age", "gender", "country", "primary_platform"])
    return {"gender_ref": gender, "age_group_ref": age, "country_ref": country, "platform_ref": platform,
            "fact": fact}


def survey_checks() -> list[Check]:
    income = null_tokens(F.col("monthly_income_usd"), K.MISSING_VALUE_TOKENS)
    return [
        one_of("gender", K.GENDER_CODES, rule="label", message=K.MSG_LABEL),
        one_of("country", COUNTRY_NAMES, rule="label", message=K.MSG_LABEL),
        one_of("primary_platform", K.PLATFORMS, rule="label", message=K.MSG_LABEL),
        in_range("age", 0, 99),
        decimal_text("monthly_income_usd", missing=income),
    ]


def survey_violations(survey: DataFrame) -> DataFrame:
    """Every bad value per user, column, rule and raw value."""
    rows = violations(survey, [KEY], survey_checks(), distinct=False)
    return rows.select(KEY, "column_name", "rule", "value", "error_message").distinct()


# -- queries over a folder of tables ---------------------------------------------------------

def gender_reference(spark: SparkSession, root: str) -> DataFrame:
    """Raw gender values numbered in order of first appearance."""
    return gender_dimension(read_survey(spark, root))


def age_group_reference(spark: SparkSession, root: str) -> DataFrame:
    """Age group labels of the cleaned survey numbered in order of first appearance."""
    return age_group_dimension(clean_survey(read_survey(spark, root)))


def unmatched_survey_labels(spark: SparkSession, root: str) -> DataFrame:
    """Country and platform labels outside the fixed reference tables, with their row counts."""
    survey = read_survey(spark, root)
    labels = survey.select(F.explode(F.array(
        F.struct(F.lit("country").alias("column_name"), F.col("country").alias("label")),
        F.struct(F.lit("primary_platform").alias("column_name"), F.col("primary_platform").alias("label")),
    )).alias("l")).select("l.*")
    known = (country_reference(spark).select(F.lit("country").alias("column_name"), F.col("CountryName").alias("label"))
             .unionByName(platform_reference(spark)
                          .select(F.lit("primary_platform").alias("column_name"), F.col("PlatformName").alias("label"))))
    unmatched = labels.join(F.broadcast(known), ["column_name", "label"], "left_anti")
    return unmatched.groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def quarantine_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    return survey_violations(read_survey(spark, root))


def survey_duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than one response row: rows and distinct rows per user."""
    from refinery.operators.versions import repeated_keys

    return repeated_keys(read_survey(spark, root), [KEY])


def survey_usage_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Respondents and mean daily social media hours per age group and primary platform, over
    the distinct rows of the normalized fact table."""
    tables = normalize(clean_survey(read_survey(spark, root)))
    fact = tables["fact"].distinct()
    named = (attach_key(fact, tables["age_group_ref"].withColumnRenamed("AgeGroupID", "__age_id"),
                        [("AgeGroupID", "__age_id")], "AgeGroupName", null_safe=False, small_dim=True))
    named = attach_key(named, tables["platform_ref"].withColumnRenamed("PlatformID", "__pid"),
                       [("PlatformID", "__pid")], "PlatformName", null_safe=False, small_dim=True)
    return (named.groupBy("AgeGroupName", "PlatformName")
                 .agg(F.count_distinct(KEY).cast("long").alias("respondents"),
                      F.avg("daily_social_media_time_hrs").alias("avg_social_media_hours")))


def survey_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the survey as headed CSV and read it back with token-to-NULL and type inference."""
    path = f"{workspace(spark, 'survey-csv')}/survey_responses.csv"
    write_csv(read_survey(spark, root), path)
    return read_csv(spark, path)


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

_AGE_GROUP = ("CASE WHEN age >= 0 AND age < 100 THEN (floor(age / 5) * 5)::BIGINT || '-' || "
              "(floor(age / 5) * 5 + 4)::BIGINT END")

GENDER_REFERENCE_SQL = """
SELECT row_number() OVER (ORDER BY min(user_id), gender NULLS FIRST) AS GenderID, gender AS GenderDescription
FROM survey_responses GROUP BY gender
"""

AGE_GROUP_REFERENCE_SQL = f"""
SELECT row_number() OVER (ORDER BY min(user_id), label NULLS FIRST) AS AgeGroupID, label AS AgeGroupName
FROM (SELECT user_id, {_AGE_GROUP} AS label FROM survey_responses) GROUP BY label
"""

UNMATCHED_SURVEY_LABELS_SQL = """
SELECT 'country' AS column_name, country AS label, count(*)::BIGINT AS row_count FROM survey_responses
WHERE country IS NULL OR country NOT IN ('United States', 'Canada', 'United Kingdom', 'Australia', 'India')
GROUP BY country
UNION ALL
SELECT 'primary_platform', primary_platform, count(*)::BIGINT FROM survey_responses
WHERE primary_platform IS NULL OR primary_platform NOT IN ('Facebook', 'Instagram', 'Twitter', 'TikTok', 'YouTube')
GROUP BY primary_platform
"""

QUARANTINE_SURVEY_RESPONSES_SQL = """
SELECT DISTINCT * FROM (
  SELECT user_id, 'gender' AS column_name, 'label' AS rule, gender AS value, 'unknown category label' AS error_message
  FROM survey_responses WHERE gender NOT IN ('Male', 'Female', 'Other')
  UNION ALL
  SELECT user_id, 'country', 'label', country, 'unknown category label' FROM survey_responses
  WHERE country NOT IN ('United States', 'Canada', 'United Kingdom', 'Australia', 'India')
  UNION ALL
  SELECT user_id, 'primary_platform', 'label', primary_platform, 'unknown category label' FROM survey_responses
  WHERE primary_platform NOT IN ('Facebook', 'Instagram', 'Twitter', 'TikTok', 'YouTube')
  UNION ALL
  SELECT user_id, 'age', 'range', age::VARCHAR, 'value out of range' FROM survey_responses WHERE age < 0 OR age > 99
  UNION ALL
  SELECT user_id, 'monthly_income_usd', 'type', monthly_income_usd, 'value does not convert to the declared type'
  FROM survey_responses
  WHERE monthly_income_usd NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND NOT regexp_full_match(monthly_income_usd, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
)
"""

SURVEY_DUPLICATE_RESPONSES_SQL = """
SELECT user_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM survey_responses GROUP BY ALL) GROUP BY user_id HAVING sum(n) >= 2
"""

SURVEY_USAGE_BY_AGE_GROUP_SQL = f"""
WITH fact AS (
  SELECT DISTINCT * EXCLUDE (age, gender, country, primary_platform),
         {_AGE_GROUP} AS age_group,
         CASE primary_platform WHEN 'Facebook' THEN 'Facebook' WHEN 'Instagram' THEN 'Instagram'
              WHEN 'Twitter' THEN 'Twitter' WHEN 'TikTok' THEN 'TikTok' WHEN 'YouTube' THEN 'YouTube' END AS platform,
         CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' WHEN 'Other' THEN 'O' END AS gender_code,
         gender AS gender_raw, country IN ('United States', 'Canada', 'United Kingdom', 'Australia', 'India') AS c_ok,
         country AS country_raw
  FROM survey_responses
)
SELECT age_group AS AgeGroupName, platform AS PlatformName, count(DISTINCT user_id)::BIGINT AS respondents,
       avg(daily_social_media_time_hrs) AS avg_social_media_hours
FROM (SELECT DISTINCT * EXCLUDE (c_ok, country_raw),
             CASE WHEN c_ok THEN country_raw END AS country_id FROM fact)
GROUP BY 1, 2
"""


def _round_trip_sql() -> str:
    from refinery.sources.schemas import SURVEY_RESPONSES

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in K.MISSING_VALUE_TOKENS)
    cols = []
    for part in SURVEY_RESPONSES.split(","):
        name, kind = part.strip().split(" ")
        cols.append(f"CASE WHEN {name} IN ({tokens}) THEN NULL ELSE {name} END AS {name}" if kind == "STRING" else name)
    return "SELECT " + ", ".join(cols) + " FROM survey_responses"


SURVEY_CSV_ROUND_TRIP_SQL = _round_trip_sql()


def normalize_survey(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Clean and normalize the survey, write the four reference tables and then the fact
    table; returns the fact table as written."""
    from refinery.sources.tables import write_tables

    out = out_root or workspace(spark, "survey-star")
    tables = normalize(clean_survey(read_survey(spark, root)))
    write_tables(tables, out, order=["gender_ref", "age_group_ref", "country_ref", "platform_ref", "fact"])
    return spark.read.parquet(f"{out}/fact")


def clean_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    """Audited cleaning run of the survey (category SocialMedia): adds ``Age Group`` and
    ``GenderCode``, writes the clean zone and records the run; returns the cleaned rows."""
    from refinery.plans.audit import AuditStore, RunSpec, clean_path, run_audited
    from refinery.sources.schemas import SURVEY_RESPONSES

    ws = workspace(spark, "clean-survey")
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=root)
    spec = RunSpec("survey_responses", "SocialMedia", transforms=[clean_survey], declared_schema=SURVEY_RESPONSES)
    run_audited(spark, store, root, spec, f"{ws}/clean")
    return spark.read.parquet(clean_path(f"{ws}/clean", "survey_responses"))


CLEAN_SURVEY_RESPONSES_SQL = f"""
SELECT *, {_AGE_GROUP} AS "Age Group",
       CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' WHEN 'Other' THEN 'O' END AS GenderCode
FROM survey_responses
"""
