"""Streaming jobs: once per seq across restarts, latest change wins whatever the arrival order."""

import os
from datetime import datetime

from boxyard.plans.intake import broken_row_rules
from boxyard.sources.schema import nullable_schema
from boxyard.streaming import jobs
from tests.tables import box


def _land(spark, rows, table, folder):
    spark.createDataFrame(rows, nullable_schema(table)).coalesce(1).write.parquet(folder)


def _reg(seq, box_id, at, collector="Col", date_text="2016-01-01", depth=10):
    return (seq, box_id, "Yard", date_text, depth, 10, 10, collector, "Org", None, at)


def test_registration_stream_survives_restart_and_resends(spark, tmp_path):
    worker = spark.createDataFrame([("Col", "R"), ("Org", "O")], nullable_schema("worker"))
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    t = [datetime(2017, 1, 2, h) for h in range(6)]
    _land(spark, [_reg(1, "N1", t[0]), _reg(2, "N2", t[1], collector="Ghost"), _reg(3, "N3", t[1])],
          "box_batch", os.path.join(src, "f1"))
    first = jobs.ingest_registrations(spark, os.path.join(src, "*"), worker, out, ckpt)
    assert sorted(r.seq for r in first.collect()) == [1, 3]
    # A resend of seq 1 arrives late with other content, plus a new row and a bad date.
    _land(spark, [_reg(1, "N1", t[4], depth=99), _reg(4, "N4", t[5]), _reg(5, "N5", t[5], date_text="2016-02-30")],
          "box_batch", os.path.join(src, "f2"))
    again = jobs.ingest_registrations(spark, os.path.join(src, "*"), worker, out, ckpt)
    got = {r.seq: r.depth for r in again.collect()}
    assert got == {1: 10, 3: 10, 4: 10}
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/accepted").collect()) == [1, 3, 4]
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 5]
    counts = jobs.violation_counts(spark, os.path.join(src, "*"), worker, str(tmp_path / "vout"), str(tmp_path / "vck"))
    assert sorted((r.hour.hour, r.rule, r.rows) for r in counts.collect()) == [(1, "unknown_worker", 1), (5, "bad_date", 1)]


def test_change_upsert_takes_latest_by_change_time(spark, tmp_path):
    boxes = spark.createDataFrame([box("B1", wearer="A"), box("B2")], nullable_schema("box"))
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    late = [(2, datetime(2017, 1, 5), "B1", "depth", "40")]
    early = [(1, datetime(2017, 1, 3), "B1", "depth", "30"), (3, datetime(2017, 1, 4), "B1", "wearer", None),
             (4, datetime(2017, 1, 4), "B9", "depth", "1"), (5, datetime(2017, 1, 4), "B2", "box_id", "B7")]
    _land(spark, late, "box_change", os.path.join(src, "f1"))
    jobs.upsert_changes(spark, os.path.join(src, "*"), boxes, out, ckpt)
    _land(spark, early + late, "box_change", os.path.join(src, "f2"))
    got = {r.box_id: (r.depth, r.wearer) for r in jobs.upsert_changes(spark, os.path.join(src, "*"), boxes, out, ckpt).collect()}
    assert got == {"B1": (40, None), "B2": (10, None)}


def test_batch_folder_left_by_a_killed_write_is_replaced(spark, tmp_path):
    worker = spark.createDataFrame([("Col", "R"), ("Org", "O")], nullable_schema("worker"))
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    os.makedirs(os.path.join(out, "accepted", "batch=0", "_temporary"))
    _land(spark, [_reg(1, "N1", datetime(2017, 1, 2))], "box_batch", os.path.join(src, "f1"))
    got = jobs.ingest_registrations(spark, os.path.join(src, "*"), worker, out, ckpt)
    assert [r.seq for r in got.collect()] == [1]
    # The data is written but its commit record is lost.
    for name in os.listdir(os.path.join(ckpt, "commits")):
        os.remove(os.path.join(ckpt, "commits", name))
    got = jobs.ingest_registrations(spark, os.path.join(src, "*"), worker, out, ckpt)
    assert [r.seq for r in got.collect()] == [1]


def test_copy_received_earlier_takes_the_place_of_one_read_before(spark, tmp_path):
    worker = spark.createDataFrame([("Col", "R"), ("Org", "O")], nullable_schema("worker"))
    src = str(tmp_path / "src")
    files = [[_reg(1, "N1", datetime(2017, 1, 3, 5), depth=-1), _reg(2, "N2", datetime(2017, 1, 3))],
             [_reg(1, "N1", datetime(2017, 1, 2, 1, 0, 0, 7), depth=20, date_text="2016-01-02"), _reg(2, "N2", datetime(2017, 1, 4), depth=99)]]
    jobs_of = {"boxes": lambda *a: jobs.ingest_registrations(spark, src + "/*", worker, *a),
               "broken": lambda *a: jobs.violation_counts(spark, src + "/*", worker, *a),
               "daily": lambda *a: jobs.daily_collector_intake(spark, src + "/*", *a)}
    for i, rows in enumerate(files):
        _land(spark, rows, "box_batch", os.path.join(src, f"f{i}"))
        got = {n: sorted(map(tuple, run(str(tmp_path / n / "out"), str(tmp_path / n / "ck")).collect())) for n, run in jobs_of.items()}
        if i == 0:
            assert [r[0] for r in got["boxes"]] == [2] and [r[1:] for r in got["broken"]] == [("negative", 1)]
    assert [(r[0], r[4]) for r in got["boxes"]] == [(1, 20), (2, 10)]
    assert jobs.quarantined_registrations(spark, str(tmp_path / "boxes" / "out")).count() == 0
    assert got["broken"] == [] and [(str(r[0]), r[2]) for r in got["daily"]] == [("2016-01-01", 1), ("2016-01-02", 1)]


def test_folding_covers_letters_of_all_scripts(spark):
    from boxyard.functions.text import fold_case_accents, parse_plain_int
    rows = spark.createDataFrame([("Ἄ", "5\n"), ("が", "5"), ("É", "x")], "name string, number string")
    got = rows.select(fold_case_accents(rows.name), parse_plain_int(rows.number)).collect()
    assert [tuple(r) for r in got] == [("α", None), ("か", 5), ("e", None)]


def test_copies_replaced_again_and_again_are_taken_back_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    for i, day in enumerate([9, 7, 8, 5]):
        _land(spark, [_reg(1, "N1", datetime(2017, 1, day), date_text=f"2016-01-0{day}")], "box_batch", os.path.join(src, f"f{i}"))
        got = jobs.daily_collector_intake(spark, src + "/*", out, ckpt).collect()
        assert [(r.found_date.day, r.boxes) for r in got] == [(min([9, 7, 8, 5][:i + 1]), 1)]


def test_first_copies_are_kept_without_a_python_call_for_each_registration(spark, tmp_path):
    _land(spark, [_reg(1, "N1", datetime(2017, 1, 2))], "box_batch", str(tmp_path / "src" / "f"))
    plan = jobs._first_copies(spark, str(tmp_path / "src" / "*"), 1)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan


def test_worker_facts_are_not_sent_to_every_task(spark):
    worker = spark.range(3).selectExpr("concat('W', id) AS name", "'R' AS role")
    rows = spark.createDataFrame([_reg(1, "N1", datetime(2017, 1, 2), collector="W1")], nullable_schema("box_batch"))
    judged = broken_row_rules(rows, worker)
    assert judged.first().rules == ["unknown_worker"]
    judged.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" not in judged._jdf.queryExecution().executedPlan().toString()
