"""Stored schemas that are refreshed or merged into: stable keys, interrupted writes and repeated batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.operators.ledger import KeyLedger
from refinery.operators.merge import VersionedTable
from refinery.plans import collisions, crime
from refinery.plans.audit import AuditStore, recorded_run
from refinery.sources.schemas import COLLISION_REPORTS, FILE_CATEGORIES, FILE_REGISTRY, INCIDENT_REPORTS, LANDED_FILES
from refinery.streaming.registration import StreamRegistry, start_registration
from refinery.streaming.upsert import run_upsert, stream_files


def incidents(spark, rows: list[tuple]):
    """A made-up feed: (PdId, IncidentNum, Time, Address) and the version's day."""
    full = [(pd, num, "1", "THEFT", "x", "Monday", "01/02/2020", time, "MIDTOWN", "NONE", address, 1.0, 2.0,
             dt.datetime(2020, 1, day), dt.datetime(2020, 1, day)) for pd, num, time, address, day in rows]
    return spark.createDataFrame(full, INCIDENT_REPORTS)


def state(store) -> tuple[dict, dict]:
    return ({r.IncidentNum: (r.IncidentID, r.LocationID) for r in store.read("Incident").collect()},
            {r.Address: r.LocationID for r in store.read("Location").collect()})


def test_refresh_keeps_keys_and_gives_none_twice(spark, tmp_path):
    store = crime.CrimeStore(spark, f"{tmp_path}/crime")
    rows = [(1, "a", "10:00", "X", 1), (2, "c", "10:00", "Y", 1), (3, "d", "10:00", None, 1)]
    store.refresh(incidents(spark, rows), {})
    assert state(store) == ({"a": (1, 1), "c": (2, 2), "d": (3, 3)}, {"X": 1, "Y": 2, None: 3})
    # d fails a check from now on, b is new and at a new address
    rows += [(3, "d", "99:00", None, 2), (4, "b", "10:00", "Z", 2)]
    store.refresh(incidents(spark, rows), {})
    grown = state(store)
    assert grown == ({"a": (1, 1), "b": (4, 4), "c": (2, 2)}, {"X": 1, "Y": 2, "Z": 4})
    store.refresh(incidents(spark, rows), {})
    assert state(store) == grown
    # b is gone again, so its key is the highest ever given but not in the table
    store.refresh(incidents(spark, rows + [(4, "b", "99:00", "Z", 3)]), {})
    store.refresh(incidents(spark, rows + [(4, "b", "99:00", "Z", 3), (5, "e", "10:00", "W", 3)]), {})
    assert state(store)[0] == {"a": (1, 1), "c": (2, 2), "e": (5, 5)}


def test_whole_incidents_are_grouped_once(spark):
    # PdId 1 moves from a to b, where it comes before 3; 2 fails a check; NULL comes before 5
    rows = [(1, "a", "10:00", "X", 1), (1, "b", "10:00", "X", 2), (2, "c", "99:00", "X", 1), (3, "b", "10:00", "X", 1), (4, "c", "10:00", "X", 1),
            (None, "e", "10:00", "X", 1), (5, "e", "10:00", "X", 1), (6, "a", "10:00", "X", 1), (7, None, "10:00", "X", 1), (8, None, "10:00", "X", 1)]
    loaded = crime.loaded_incidents(incidents(spark, rows))
    assert {(r.PdId, r.IncidentNum) for r in loaded.collect()} == {(1, "b"), (None, "e"), (6, "a"), (7, None)}
    plan = loaded._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in plan.splitlines() if "partial_m" in line and "Description" in line]) == 1


def test_failed_refresh_is_recorded_and_leaves_the_tables(spark, tmp_path, sf0001, monkeypatch):
    store, audit = crime.CrimeStore(spark, f"{tmp_path}/crime"), AuditStore.create(spark, f"{tmp_path}/audit")
    store.refresh(incidents(spark, [(1, "a", "10:00", "X", 1)]), {})
    before = state(store)
    feed = incidents(spark, [(1, "a", "10:00", "X", 1), (2, "b", "10:00", "Y", 1)])

    def broken(*_):
        raise RuntimeError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(crime, "left_out_incidents", broken)
        with pytest.raises(RuntimeError, match="disk full"), recorded_run(audit, sf0001, "incident_reports", "PoliceIncidents") as run:
            store.refresh(feed, run)
    last = audit.read("run_log").first()
    assert state(store) == before and (last.status, last.Initial_Count_Of_Records, last.Count_Of_Processed_Records) == ("failed", 2, 0)
    # the repeated refresh gives the keys that the failed one had reserved
    store.refresh(feed, {})
    assert state(store)[0] == {"a": (1, 1), "b": (2, 2)}


def test_ledger_survives_a_broken_write(spark, tmp_path):
    ledger = KeyLedger(spark, f"{tmp_path}/keys")
    assert ledger.reserve("t", "one", 5, above=100) == 101 and ledger.reserve("t", "one", 5) == 101
    assert ledger.reserve("u", "one", 2) == 1 and ledger.reserve("t", "two", 1) == 106
    # the next write goes to the other slot; it breaks off after the old files are gone
    spark.createDataFrame([], "name string, owner string, first_key bigint, highest bigint, version bigint").write.mode("overwrite").parquet(
        f"{tmp_path}/keys/slot-0")
    assert KeyLedger(spark, f"{tmp_path}/keys").highest("t") == 106


def test_collision_times_are_read_as_they_stand(spark):
    # an hour that summer time skips in Los Angeles
    names = [c.split()[0] for c in COLLISION_REPORTS.split(", ")]
    row = dict.fromkeys(names) | {"collision_id": 1, "collision_datetime": "2021-03-14 02:30:00"}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        loaded = spark.createDataFrame([tuple(row.values())], COLLISION_REPORTS + ", collision_id BIGINT")
        found = collisions.collision_table(loaded).select(F.col("collision_datetime").cast("string"), "collision_time", "day_of_week").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(found) == ("2021-03-14 02:30:00", "02:30:00", "Sunday")


def test_changes_are_small_and_resolved_when_read(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", ["k"], ["v"])
    table.merge(spark.range(1000).selectExpr("id AS k", "1 AS v"))
    table.merge(spark.range(100).selectExpr("id AS k", "2 AS v"))
    table.delete(spark.range(50, 150).selectExpr("id AS k"))
    assert [spark.read.parquet(f"{tmp_path}/t/{name}").count() for name in ("rows-2", "deleted-3")] == [100, 100]
    # a key may come back, also with an older version than the deleted one
    table.merge(spark.createDataFrame([(60, 1), (10, 1)], "k long, v int"))
    expected = {i: 2 if i < 50 else 1 for i in range(1000) if not 50 <= i < 150} | {60: 1}
    assert {r.k: r.v for r in table.read().collect()} == expected
    table.compact()
    assert {r.k: r.v for r in table.read().collect()} == expected
    table.delete(spark.range(900).selectExpr("id AS k"))
    assert table.read().count() == 100


def test_rows_with_one_per_key_are_written_as_they_lie(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", ["k"], ["v"])
    table.merge(spark.range(0, 6, 1, 3).selectExpr("id AS k", "1 AS v"), one_per_key=True)
    table.merge(spark.range(0, 2, 1, 1).selectExpr("id AS k", "2 AS v"), one_per_key=True)
    # no shuffle: the three partitions are still three files
    assert spark.read.parquet(f"{tmp_path}/t/rows-1").select(F.input_file_name()).distinct().count() == 3
    assert {r.k: r.v for r in table.read().collect()} == {0: 2, 1: 2, 2: 1, 3: 1, 4: 1, 5: 1}


def test_collision_store_follows_its_deliveries(spark, tmp_path, sf0001):
    feed = collisions.read_collisions(spark, sf0001)
    result = collisions.maintain_collision_store(spark, sf0001, str(tmp_path))
    years = sorted({r[0] for r in feed.select(F.year("data_loaded_at")).distinct().collect()})
    keys, highest = {}, 0
    for year in years:
        valid = collisions.valid_collisions(feed.filter(F.year("data_loaded_at") <= year)).select("case_id", "collision_datetime").collect()
        now = sorted(r.case_id for r in valid if r.collision_datetime is None or int(r.collision_datetime[:4]) >= year - 4)
        new = [c for c in now if c not in keys]
        keys = {c: keys[c] for c in now if c in keys} | {c: highest + i + 1 for i, c in enumerate(new)}
        highest += len(new)
    rows = {r.collision_id: tuple(r)[1:] for r in result.collect()}
    assert set(rows) == set(keys.values()) and len(rows) == result.count()
    # all other columns are those of a load of the whole feed
    whole = collisions.valid_collisions(feed).withColumn("collision_id", F.col("case_id"))
    assert rows == {keys[r.collision_id]: tuple(r)[1:] for r in collisions.collision_table(whole).collect() if r.collision_id in keys}
    store = collisions.CollisionStore(spark, f"{tmp_path}/schema")
    for name in store.tables:
        assert {r.collision_id for r in store.read(name).select("collision_id").collect()} == set(rows)
    versions = {name: table.last_version() for name, table in store.tables.items()}
    store.deliver(feed.filter(F.year("data_loaded_at") == years[-1]), years[-1], years[-1] - 4, {})
    assert {name: table.last_version() for name, table in store.tables.items()} == versions


def small_files(df, key: str, path: str) -> str:
    """``df`` as a folder of four files."""
    for i in range(4):
        df.filter(F.col(key) % 4 == i).coalesce(1).write.mode("append").parquet(path)
    return path


def test_small_files_are_registered_together(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(7, "known", None)], FILE_CATEGORIES).write.parquet(f"{tmp_path}/file_categories.parquet")
    spark.createDataFrame([(3, 7, "/old")], FILE_REGISTRY).write.parquet(f"{tmp_path}/file_registry.parquet")
    rows = [{"Arrival_Id": i, "File_Path": f"/f{i}", "File_Category_Name": ["known", "new"][i % 2], "Arrived_At": day} for i in range(8)]
    source = small_files(spark.createDataFrame(rows, LANDED_FILES), "Arrival_Id", f"{tmp_path}/landed")
    for size, batches in [(1 << 30, 1), (1, 4)]:
        registry = StreamRegistry(spark, f"{tmp_path}/registry-{size}", str(tmp_path))
        start_registration(stream_files(spark, source, LANDED_FILES, size), registry, f"{tmp_path}/progress-{size}").awaitTermination()
        assert spark.read.parquet(f"{registry.path}/files").select("batch_id").distinct().count() == batches
        assert sorted((r.Arrival_Id, r.File_Category_Id) for r in registry.files().collect()) == [(i, 7 + i % 2) for i in range(8)]
        assert sorted(r.File_Id for r in registry.files().collect()) == list(range(4, 12))


def test_small_files_are_merged_together(spark, tmp_path):
    feed = incidents(spark, [(i % 5, str(i), "10:00", "X", 1 + i) for i in range(12)])
    source = small_files(feed, "IncidentNum", f"{tmp_path}/feed")
    found = run_upsert(spark, source, INCIDENT_REPORTS, f"{tmp_path}/target", [crime.KEY], crime.VERSION_ORDER, f"{tmp_path}/progress")
    assert sorted((r.PdId, r.IncidentNum) for r in found.collect()) == [(0, "10"), (1, "11"), (2, "7"), (3, "8"), (4, "9")]
    assert VersionedTable(spark, f"{tmp_path}/target", [crime.KEY], crime.VERSION_ORDER).last_version() == 1
