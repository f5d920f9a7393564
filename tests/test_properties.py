"""Properties over generated rows: merges independent of batching and order, valid plus
rejected equals the input, and plans without shuffles or Python evaluation where none is
needed."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.operators.merge import VersionedTable
from refinery.operators.quality import max_length, required, split_valid
from refinery.operators.versions import latest_versions
from refinery.plans import parking, survey

SCHEMA = "k BIGINT, ts BIGINT, v STRING"
rows_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.sampled_from(["a", "b", "", " a"]))),
    min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.integers(1, 4), st.randoms(use_true_random=False))
def test_merge_is_independent_of_batching_and_order(spark, rows, batches, rnd):
    expected = sorted(tuple(r) for r in latest_versions(spark.createDataFrame(rows, SCHEMA), ["k"], ["ts"]).collect())
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    target = VersionedTable(spark, tempfile.mkdtemp(prefix="refinery-merge-"), ["k"], ["ts"])
    for i in range(batches):
        part = shuffled[i::batches]
        if part:
            target.merge(spark.createDataFrame(part, SCHEMA))
    target.merge(spark.createDataFrame(shuffled, SCHEMA))  # merging the same input again changes nothing
    assert sorted(tuple(r) for r in target.read().collect()) == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.text(max_size=4))), max_size=40))
def test_valid_plus_rejected_is_input(spark, rows):
    df = spark.createDataFrame(rows, "id BIGINT, name STRING")
    valid, rejected = split_valid(df, [required("name"), max_length("name", 2)])
    assert valid.count() + rejected.count() == len(rows)
    assert rejected.filter(F.size("__errors") == 0).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_projection(spark, sf0001):
    for df in (parking.clean_meters(parking.read_meters(spark, sf0001)),
               survey.clean_survey(survey.read_survey(spark, sf0001))):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan and "Window" not in plan


def test_no_single_partition_window_over_rows(spark, sf0001):
    from refinery.plans import crime

    plan = _plan(crime.load_crime_schema(spark, sf0001))
    assert "Python" not in plan
    keyed = crime.location_table(crime.loaded_incidents(crime.read_incidents(spark, sf0001)))
    # the only window numbers partitions (one row each), never the rows themselves
    assert "row_number" not in _plan(keyed)
