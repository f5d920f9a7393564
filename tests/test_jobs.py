"""Jobs end to end: audited runs, streaming merges across restarts, CSV and JDBC round trips,
and approximate profiles against exact counts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from refinery.operators.merge import VersionedTable
from refinery.plans import audit, crime, profiling, survey
from refinery.plans.audit import AuditStore, RunSpec, run_audited
from refinery.sources.schemas import INCIDENT_REPORTS
from refinery.sources.tables import read_declared
from refinery.streaming.upsert import run_upsert
from tests.compare import duck


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="refinery-test-")


def test_failed_run_is_recorded_and_raises(spark, sf0001):
    store = AuditStore.create(spark, f"{_scratch()}/audit", seed_root=sf0001)

    def broken(df):
        raise RuntimeError("transform failed")

    before = store.read("run_log").count()
    spec = RunSpec("parking_meters", "SanFrancisco", transforms=[broken])
    with pytest.raises(RuntimeError, match="transform failed"):
        run_audited(spark, store, sf0001, spec, f"{_scratch()}/clean")
    runs = store.read("run_log")
    assert runs.count() == before + 1
    last = runs.orderBy(F.desc("Processing_File_Id")).first()
    assert last.status == "failed" and last.Count_Of_Processed_Records == 0
    assert last.Initial_Count_Of_Records == read_declared(spark, sf0001, "parking_meters").count()


def test_missing_input_is_recorded(spark, sf0001):
    store = AuditStore.create(spark, f"{_scratch()}/audit", seed_root=sf0001)
    with pytest.raises(Exception):
        run_audited(spark, store, _scratch(), RunSpec("parking_meters", "SanFrancisco"), f"{_scratch()}/clean")
    last = store.read("run_log").orderBy(F.desc("Processing_File_Id")).first()
    assert (last.status, last.Input_File_Size, last.Initial_Count_Of_Records) == ("failed", "0", 0)


def test_raw_copy_allocates_ids_in_run_order(spark, sf0001):
    out = {r.source_table: r for r in audit.audited_raw_copy(spark, sf0001).collect()}
    max_file = read_declared(spark, sf0001, "file_registry").agg(F.max("File_Id")).first()[0]
    max_run = read_declared(spark, sf0001, "run_log").agg(F.max("Processing_File_Id")).first()[0]
    max_cat = read_declared(spark, sf0001, "file_categories").agg(F.max("File_Category_Id")).first()[0]
    order = ["parking_meters", "survey_responses", "incident_reports", "collision_reports"]
    assert [out[t].File_Id for t in order] == [max_file + i for i in (1, 2, 3, 4)]
    assert [out[t].Processing_File_Id for t in order] == [max_run + i for i in (1, 2, 3, 4)]
    assert out["collision_reports"].File_Category_Id == max_cat + 1
    assert out["parking_meters"].File_Category_Id == 1 and out["survey_responses"].File_Category_Id == 2
    for t in order:
        n = read_declared(spark, sf0001, t).count()
        assert out[t].Initial_Count_Of_Records == n == out[t].Count_Of_Processed_Records
        assert out[t].status == "succeeded" and out[t].Input_File_Size > 0


def test_repeated_run_keeps_one_clean_copy(spark, sf0001):
    rows = audit.repeated_run_registration(spark, sf0001).orderBy("run_number").collect()
    assert [r.File_Category_Id for r in rows] == [1, 1]
    assert rows[1].File_Id == rows[0].File_Id + 1 and rows[1].Processing_File_Id == rows[0].Processing_File_Id + 1


def test_stream_upsert_survives_restarts_and_late_rows(spark, sf001):
    feed = read_declared(spark, sf001, "incident_reports")
    src = f"{_scratch()}/feed"
    # newest rows first, so older versions arrive later than the rows that replace them
    ordered = feed.withColumn("__part", F.when(F.col("data_as_of") > F.lit("2022-01-01").cast("timestamp_ntz"), 0)
                              .otherwise(F.pmod(F.col("PdId"), F.lit(2)) + 1))
    for part in (0, 1, 2):
        ordered.filter(F.col("__part") == part).drop("__part").write.parquet(f"{src}/p{part}")
    ws = _scratch()
    first = run_upsert(spark, f"{src}/p0", INCIDENT_REPORTS, f"{ws}/target", ["PdId"], crime.VERSION_ORDER,
                       f"{ws}/ckpt0")
    assert first.count() > 0
    target = VersionedTable(spark, f"{ws}/target", ["PdId"], crime.VERSION_ORDER)
    for part in (1, 2):
        # a new query over the next files, as after a restart with new input
        run_upsert(spark, f"{src}/p{part}", INCIDENT_REPORTS, f"{ws}/target", ["PdId"], crime.VERSION_ORDER,
                   f"{ws}/ckpt{part}")
    result = target.read()
    expected = crime.current_incidents(feed)
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0
    # replaying the last batch (same version, same input) changes nothing
    version = target.last_version()
    target.merge(read_declared(spark, sf001, "incident_reports").filter("PdId % 2 = 1"), version=version + 1)
    assert target.read().exceptAll(expected).count() == 0


def test_stream_replay_after_crash_is_idempotent(spark, sf0001):
    feed = read_declared(spark, sf0001, "incident_reports")
    ws = _scratch()
    t = VersionedTable(spark, f"{ws}/target", ["PdId"], crime.VERSION_ORDER)
    t.merge(feed, version=1)
    t.merge(feed, version=1)
    t.merge(feed.filter("PdId % 3 = 0"), version=2)
    assert t.read().exceptAll(crime.current_incidents(feed)).count() == 0
    assert t.read().count() == crime.current_incidents(feed).count()


def test_stream_registration_matches_batch(spark, sf001):
    from refinery.streaming.registration import stream_landed_file_registration

    streamed = stream_landed_file_registration(spark, sf001)
    batch = audit.register_landed_files(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.select("Arrival_Id").distinct().count() == streamed.count()
    ids = sorted(r.File_Id for r in streamed.collect())
    start = read_declared(spark, sf001, "file_registry").agg(F.max("File_Id")).first()[0] + 1
    assert ids == list(range(start, start + len(ids)))


def test_survey_csv_round_trip_loses_nothing(spark, sf001):
    back = survey.survey_csv_round_trip(spark, sf001)
    raw = read_declared(spark, sf001, "survey_responses")
    assert back.dtypes == raw.dtypes
    from refinery.functions.columns import null_tokens
    from refinery.functions.constants import MISSING_VALUE_TOKENS

    expected = raw.select(*[null_tokens(F.col(c), MISSING_VALUE_TOKENS).alias(c) if t == "string" else F.col(c)
                            for c, t in raw.dtypes])
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_approx_distinct_within_bounds(spark, sf001):
    con = duck(sf001)
    for r in profiling.approx_distinct_per_column(spark, sf001).collect():
        exact = con.execute(f'SELECT count(DISTINCT "{r.column_name}") FROM {r.table_name}').fetchone()[0]
        if exact < 100:
            assert r.approx_distinct == exact, r
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact, r


def test_approx_duplicate_rate_within_bounds(spark, sf001):
    con = duck(sf001)
    for r in profiling.approx_duplicate_rate(spark, sf001).collect():
        n, d = con.execute(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {r.table_name})) "
                           f"FROM {r.table_name}").fetchone()
        assert r.row_count == n
        assert abs(r.approx_distinct_rows - d) <= 0.02 * d
        assert abs(r.duplicate_fraction - (1 - d / n)) <= 0.02


def test_approx_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    for r in profiling.approx_survey_quantiles(spark, sf001).collect():
        values = sorted(v for (v,) in con.execute(
            f"SELECT {r.column_name} FROM survey_responses WHERE {r.column_name} IS NOT NULL").fetchall())
        n_rows = con.execute("SELECT count(*) FROM survey_responses").fetchone()[0]
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = q * len(values)
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert got in values
            assert lo - 0.01 * n_rows <= target <= hi + 0.01 * n_rows, (r.column_name, q, got)


def test_input_file_sizes(spark, sf001):
    sizes = {r.table_name: r.file_bytes for r in profiling.input_file_sizes(spark, sf001).collect()}
    for t, b in sizes.items():
        assert b == os.path.getsize(os.path.join(sf001, f"{t}.parquet"))


@pytest.mark.parametrize("source", ["parking_meters", "incident_reports", "collision_reports", "survey_responses"])
def test_quarantine_run_stores_errors_under_its_run(spark, sf001, source):
    from refinery.plans import collisions, parking
    from refinery.plans import quarantine as q
    from refinery.operators.quality import with_errors

    ws = _scratch()
    store = AuditStore.create(spark, f"{ws}/audit", seed_root=sf001)
    if source == "parking_meters":
        raw = parking.read_meters(spark, sf001)
        checked = with_errors(raw, parking.meter_checks(raw)).dropDuplicates(["OBJECTID"])
        args = ("SanFrancisco", "OBJECTID", checked, parking.meter_violations(raw))
    elif source == "incident_reports":
        feed = crime.read_incidents(spark, sf001)
        args = ("PoliceIncidents", "PdId", crime.checked_current(feed), crime.incident_violations(feed))
    elif source == "collision_reports":
        feed = collisions.read_collisions(spark, sf001)
        args = ("TrafficCollisions", "case_id", collisions.checked_current(feed), collisions.collision_violations(feed))
    else:
        rows = survey.read_survey(spark, sf001)
        args = ("SocialMedia", "user_id", with_errors(rows, survey.survey_checks()), survey.survey_violations(rows))
    run_before = store.next_id("run_log")
    violations = q.quarantine_run(spark, store, sf001, source, args[0], args[1], args[2], args[3], ws)
    key = args[1]
    records = store.read("record_errors")
    # one record for every different rejected row, also if a survey user has several
    rejected = args[2].filter(F.size("__errors") > 0).distinct()
    assert records.count() == rejected.count()
    assert records.filter(F.col("Processing_File_Id") != run_before).count() == 0
    column_errors = store.read("column_errors")
    assert column_errors.count() == rejected.select(F.explode("__errors")).count()
    assert column_errors.filter(F.col("Error_Id").isNull() | F.col("Error_Code").isNull()).count() == 0
    run = store.read("run_log").filter(F.col("Processing_File_Id") == run_before).first()
    assert run.Count_Of_Error_Records == records.count()
    assert int(run.Input_File_Size) > 0
    assert len(json.loads(bytes(records.first().Record_Text))) == len(args[2].columns) - 1
    assert run.Count_of_Distinct_Errors == violations.select("error_message").distinct().count()
    valid = spark.read.parquet(f"{ws}/valid/{source}")
    assert valid.count() == args[2].filter(F.size("__errors") == 0).count() == run.Count_Of_Processed_Records
    if source != "survey_responses":
        # one checked row per key here; survey users may hold a valid and a rejected response
        assert valid.join(violations.select(key).distinct(), key, "left_semi").count() == 0


def test_parking_load_stores_rejected_meters_under_its_run(spark, sf001):
    from refinery.plans import parking

    out = _scratch()
    meters = parking.load_parking_schema(spark, sf001, out)
    store = AuditStore.create(spark, f"{out}/audit", seed_root=sf001)
    run = store.read("run_log").orderBy(F.desc("Processing_File_Id")).first()
    violations = parking.meter_violations(parking.read_meters(spark, sf001))
    rejected = {r.OBJECTID for r in violations.select("OBJECTID").distinct().collect()}
    records = store.read("record_errors").collect()
    assert rejected and {json.loads(bytes(r.Record_Text))["OBJECTID"] for r in records} == rejected
    assert {r.Processing_File_Id for r in records} == {run.Processing_File_Id}
    assert store.read("column_errors").join(store.read("record_errors"), "Record_ID").count() == violations.count()
    assert (run.Count_Of_Error_Records, run.Count_Of_Processed_Records) == (len(rejected), meters.count())


def test_stream_registration_resumes_after_restart(spark, sf001):
    from refinery.streaming.registration import StreamRegistry, start_registration
    from refinery.streaming.upsert import stream_files
    from refinery.sources.schemas import LANDED_FILES

    landed = read_declared(spark, sf001, "landed_files")
    src, ws = f"{_scratch()}/landed", _scratch()
    landed.filter("Arrival_Id % 2 = 0").write.mode("append").parquet(src)
    registry = StreamRegistry(spark, f"{ws}/registry", sf001)
    start_registration(stream_files(spark, src, LANDED_FILES), registry, f"{ws}/ckpt").awaitTermination()
    landed.filter("Arrival_Id % 2 = 1").write.mode("append").parquet(src)
    # a restart from the same checkpoint picks up only the new file
    start_registration(stream_files(spark, src, LANDED_FILES), registry, f"{ws}/ckpt").awaitTermination()
    files = registry.files()
    named = landed.filter(F.col("File_Category_Name").isNotNull())
    assert files.count() == named.count()
    assert files.select("Arrival_Id").distinct().count() == named.count()
    start = read_declared(spark, sf001, "file_registry").agg(F.max("File_Id")).first()[0] + 1
    assert sorted(r.File_Id for r in files.collect()) == list(range(start, start + named.count()))
    categories = registry.categories()
    assert categories.count() == categories.select("File_Category_Name").distinct().count() + (
        read_declared(spark, sf001, "file_categories").count()
        - read_declared(spark, sf001, "file_categories").select("File_Category_Name").distinct().count())
    by_name = {r.File_Category_Name: r.id for r in categories.groupBy("File_Category_Name")
               .agg(F.min("File_Category_Id").alias("id")).collect()}
    for r in files.join(named.select("Arrival_Id", "File_Category_Name"), "Arrival_Id").collect():
        assert r.File_Category_Id == by_name[r.File_Category_Name]


def test_cascade_delete_leaves_no_orphans(spark, sf001):
    from refinery.operators.quality import key_violations, orphans
    from refinery.plans import collisions as C

    ws = _scratch()
    C.write_schema(C.schema_tables(C.loaded_collisions(C.read_collisions(spark, sf001))), f"{ws}/loaded")
    parent = spark.read.parquet(f"{ws}/loaded/Collision")
    doomed = parent.filter(F.col("collision_date") < F.make_date(F.lit(2019), F.lit(1), F.lit(1)))
    assert doomed.count() > 0
    counts = {n: (b, a) for n, b, a in C.cascade_delete(spark, f"{ws}/loaded", f"{ws}/after", doomed)}
    after_parent = spark.read.parquet(f"{ws}/after/Collision")
    assert key_violations(after_parent, ["collision_id"]).count() == 0
    for table, _, _ in C.CHILD_TABLES:
        child = spark.read.parquet(f"{ws}/after/{table}")
        assert orphans(child, after_parent, [("collision_id", "collision_id")]).count() == 0
        assert counts[table] == counts["Collision"]


def test_survey_records_hold_every_rejected_response(spark, sf001):
    from refinery.operators.quality import with_errors
    from refinery.plans.quarantine import survey_quarantine_records

    rows = survey_quarantine_records(spark, sf001).collect()
    rejected = with_errors(survey.read_survey(spark, sf001), survey.survey_checks()).filter(F.size("__errors") > 0).distinct()
    assert len(rows) == rejected.select(F.explode("__errors")).count()
    records = sorted({(r.Record_ID, r.user_id) for r in rows})
    assert [i for i, _ in records] == list(range(1, rejected.count() + 1))
    assert [u for _, u in records] == sorted(u for _, u in records)
    assert all(r.Error_Id is not None and len(json.loads(bytes(r.Record_Text))) == 40 for r in rows)
