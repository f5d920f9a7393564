"""Keys, dimensions, latest-version merges and checks on small built rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.operators.dimensions import attach_key, first_seen_dimension, static_dimension, upsert_dimension
from refinery.operators.keys import assign_keys
from refinery.operators.quality import int32_text, key_violations, max_length, orphans, required, violations
from refinery.operators.versions import latest_versions, repeated_keys


def test_first_seen_ids_under_any_partitioning(spark):
    rows = [(1, "b"), (2, None), (3, "a"), (4, "b")]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, "pos BIGINT, v STRING").repartition(parts)
        dim = first_seen_dimension(df, "v", "pos", "id", "name")
        assert sorted(dim.collect(), key=lambda r: r.id) == [(1, "b"), (2, None), (3, "a")]
        fact = attach_key(df, dim, [("v", "name")], "id", null_safe=True).orderBy("pos")
        assert [r.id for r in fact.collect()] == [1, 2, 3, 1]


def test_static_lookup_keeps_rows(spark):
    dim = static_dimension(spark, "CountryID", {"CountryName": ["United States", "India"]})
    df = spark.createDataFrame([("India",), ("USA",), (None,)], "c STRING")
    out = attach_key(df, dim, [("c", "CountryName")], "CountryID", null_safe=False, small_dim=True)
    assert sorted((r.c or "", r.CountryID or 0) for r in out.collect()) == [("", 0), ("India", 2), ("USA", 0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=5))
def test_dense_keys_follow_order(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    keyed = assign_keys(df, ["v"], "k", start=10, num_partitions=parts)
    got = sorted((r.v, r.k) for r in keyed.collect())
    assert got == [(v, 10 + i) for i, v in enumerate(sorted(values))]


def test_upsert_dimension_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "a")], "id BIGINT, name STRING")
    incoming = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "name STRING, t BIGINT")
    fresh = upsert_dimension(existing, incoming, "name", "id", ["t"], next_id=2)
    assert [tuple(r) for r in fresh.collect()] == [(2, "b")]
    again = upsert_dimension(existing.unionByName(fresh), incoming, "name", "id", ["t"], next_id=3)
    assert again.count() == 0


def test_latest_version_laws(spark):
    rows = [(1, 10, "x"), (1, 20, "old"), (1, 20, "new"), (2, 5, None), (2, 5, None), (3, None, "only")]
    schema = "k BIGINT, ts BIGINT, v STRING"
    df = spark.createDataFrame(rows, schema)
    first = sorted(tuple(r) for r in latest_versions(df, ["k"], ["ts", "v"]).collect())
    assert first == [(1, 20, "old"), (2, 5, None), (3, None, "only")] or first == [(1, 20, "new"), (2, 5, None), (3, None, "only")]
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    again = latest_versions(spark.createDataFrame(shuffled, schema), ["k"], ["ts", "v"])
    assert sorted(tuple(r) for r in again.collect()) == first
    merged = latest_versions(again.unionByName(spark.createDataFrame([(1, 15, "late")], schema)), ["k"], ["ts", "v"])
    assert sorted(tuple(r) for r in merged.collect()) == first


def test_repeated_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, None), (3, None)]
    out = repeated_keys(spark.createDataFrame(rows, "k BIGINT, v STRING"), ["k"], version_col="v")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3, 2, 2), (3, 2, 1, 0)]


def test_checks_report_each_violation_once(spark):
    rows = [(1, "x" * 3, None, "12"), (1, "x" * 3, None, "12"), (2, "ok", "s", "1200A"), (3, "ok", "s", None)]
    df = spark.createDataFrame(rows, "id BIGINT, flag STRING, name STRING, num STRING")
    checks = [max_length("flag", 2), required("name"), int32_text("num")]
    got = sorted(tuple(r) for r in violations(df, ["id"], checks).collect())
    assert got == [
        (1, "flag", "length", "value is longer than the declared length", "xxx"),
        (1, "name", "required", "required value is missing", None),
        (2, "num", "type", "value does not convert to the declared type", "1200A"),
    ]


def test_key_and_foreign_key_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id BIGINT, parent BIGINT")
    parent = spark.createDataFrame([(10,), (10,), (None,)], "pid BIGINT")
    assert [r.id for r in orphans(child, parent, [("parent", "pid")]).collect()] == [3]
    dups = sorted((r.pid, r.row_count) for r in key_violations(parent, ["pid"]).collect()
                  if r.pid is not None)
    assert dups == [(10, 2)]
    assert any(r.pid is None for r in key_violations(parent, ["pid"]).collect())


def test_bounded_keys_match_scalable_keys(spark):
    df = spark.createDataFrame([(v,) for v in [5, None, 3, 9, 1]], "v BIGINT")
    a = sorted(((r.k, r.v) for r in assign_keys(df, [F.col("v").asc_nulls_first()], "k", start=7).collect()), key=lambda t: t[0])
    b = sorted(((r.k, r.v) for r in assign_keys(df, [F.col("v").asc_nulls_first()], "k", start=7, at_most=10).collect()), key=lambda t: t[0])
    assert a == b


def test_conform_casts_and_flags_values_that_do_not_convert(spark):
    from refinery.operators.quality import conform, violations

    df = spark.createDataFrame([(1, "12", "2020-01-01"), (2, "1200A", None), (3, None, "bad")],
                               "id BIGINT, street_num STRING, day STRING")
    cast, checks = conform(df, "ID BIGINT, STREET_NUM INT, DAY DATE")
    assert dict(cast.dtypes) == {"id": "bigint", "STREET_NUM": "int", "DAY": "date"}
    got = sorted((r.id, r.column_name, r.value) for r in violations(df, ["id"], checks).collect())
    assert got == [(2, "street_num", "1200A"), (3, "day", "bad")]


def test_repaired_collision_children_need_no_second_repair(spark, tmp_path):
    from refinery.plans.collisions import repair_stored_children

    parent = spark.createDataFrame([(1,), (2,)], "collision_id long")
    child = spark.createDataFrame(
        [("Weather", 10, 1), ("Weather", 11, 1), ("Weather", 12, 9), ("Weather", 13, None), ("Weather", 14, None),
         ("Violations", 15, 1), ("Violations", 16, 1), ("Violations", 17, 9), ("Elsewhere", 18, 9)],
        "table_name string, child_id long, collision_id long")
    first = {r[0]: tuple(r)[1:] for r in repair_stored_children(parent, child, f"{tmp_path}/once").collect()}
    assert len(first) == 7
    assert first["Weather"] == (5, 1, 2, 2, 1)
    assert first["Violations"] == (3, 1, 0, 2, 1)
    assert first["Location"] == (0, 0, 0, 0, 2)

    left = spark.read.parquet(f"{tmp_path}/once")
    assert sorted(r.child_id for r in left.collect()) == [10, 13, 15, 16, 18]
    again = repair_stored_children(parent, left, f"{tmp_path}/twice").collect()
    assert all(r.orphan_rows == r.repeated_rows == 0 for r in again)


def test_only_a_missing_folder_counts_as_an_empty_table(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from refinery.sources.tables import read_or_empty

    assert read_or_empty(spark, f"{tmp_path}/none", "a long").count() == 0
    spark.range(3).write.parquet(f"{tmp_path}/some")
    with pytest.raises(AnalysisException):
        read_or_empty(spark, f"{tmp_path}/some", "a long, a long")
