"""What happens on each street, from the loaded crime, collision and parking schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans import collisions, crime, parking

BLOCK, CORNER = " Block of ", " / "


def street_name(name: Column) -> Column:
    """A street's name as it is compared: upper case, without spaces at either end; NULL if nothing is left."""
    return F.nullif(F.trim(F.upper(name)), F.lit(""))


def address_streets(address: Column) -> Column:
    """The different streets of an incident address: the one of a block, both of a corner, else the address itself."""
    def after(part: str) -> Column:
        return F.substr(address, F.instr(address, part) + F.lit(len(part)))
    before = F.substring_index(address, CORNER, 1)
    names = F.when(F.contains(address, F.lit(BLOCK)), F.array(after(BLOCK))).when(
        F.contains(address, F.lit(CORNER)), F.array(before, after(CORNER))).otherwise(F.array(address))
    return F.array_distinct(F.transform(names, street_name))


def street_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per street with its loaded incidents, collisions, injured people and meters.

    Each source is counted by street before they are put together, so only counts are shuffled a second time.
    """
    counts = ("incidents", "collisions", "injured", "meters")

    def counted(rows: DataFrame, **found: Column) -> DataFrame:
        return rows.filter("street IS NOT NULL").groupBy("street").agg(*[found.get(c, F.lit(0)).cast("long").alias(c) for c in counts])

    one = F.count(F.lit(1))
    incidents = crime.loaded_incidents(crime.read_incidents(spark, root)).select(F.explode(address_streets(F.col("Address"))).alias("street"))
    crashes = collisions.valid_collisions(collisions.read_collisions(spark, root)).select(street_name(F.col("primary_rd")).alias("street"), "number_injured")
    meters = parking.valid_meters(parking.read_meters(spark, root)).select(street_name(F.col("STREET_NAME")).alias("street"))
    parts = (counted(incidents, incidents=one).union(counted(crashes, collisions=one, injured=F.coalesce(F.sum("number_injured"), F.lit(0))))
             .union(counted(meters, meters=one)))
    return parts.groupBy("street").agg(*[F.sum(c).alias(c) for c in counts])


# -- SQL statement of the same result, for DuckDB over the input tables ----------------------

STREET_ACTIVITY_PROFILE_SQL = f"""
WITH places AS (
  SELECT IncidentNum, unnest(CASE
    WHEN contains(Address, ' Block of ') THEN [substr(Address, strpos(Address, ' Block of ') + 10)]
    WHEN contains(Address, ' / ') THEN [substr(Address, 1, strpos(Address, ' / ') - 1), substr(Address, strpos(Address, ' / ') + 3)]
    ELSE [Address] END) AS name
  FROM ({crime.LOADED_INCIDENTS_SQL})),
parts AS (
  SELECT DISTINCT 'incident' AS kind, IncidentNum AS id, upper(trim(name)) AS street, 0 AS injured FROM places
  UNION ALL SELECT 'collision', case_id::VARCHAR, upper(trim(primary_rd)), coalesce(number_injured, 0) FROM ({collisions.LOADED_COLLISIONS_SQL})
  UNION ALL SELECT 'meter', OBJECTID::VARCHAR, upper(trim(STREET_NAME)), 0 FROM ({parking.LOAD_PARKING_SCHEMA_SQL}))
SELECT street, count(*) FILTER (WHERE kind = 'incident')::BIGINT AS incidents, count(*) FILTER (WHERE kind = 'collision')::BIGINT AS collisions,
       sum(injured)::BIGINT AS injured, count(*) FILTER (WHERE kind = 'meter')::BIGINT AS meters
FROM parts WHERE street <> '' GROUP BY street
"""
