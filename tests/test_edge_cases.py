"""Edge cases of the reports, validators, guards and actions, on rows built here."""

from datetime import datetime

from pyspark.sql import functions as F

from boxyard.operators.admission import admit_in_order
from boxyard.operators.relational import min_after, with_global_index
from boxyard.plans import feeds, intake, propagation, reports
from tests.tables import T0, box, write_folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_k_excludes_mean_of_five_and_breaks_ties_by_name(spark, tmp_path):
    folder = write_folder(spark, tmp_path,
                          box=[box("B1", "Ann"), box("B2", "Ann"), box("B3", "Bob"), box("B4", "Cid"),
                               box("B5", "Dee"), box("B6", "Eve"), box("B6", "Eve"), box("B7", "Eve")],
                          product=[("P5", "X", 5), ("P7", "X", 7), ("P9", "Y", 9), ("P6", "Y", 6)],
                          box_product=[("B1", "P5"), ("B2", "P5"), ("B3", "P7"), ("B4", "P7"), ("B5", "P9"),
                                       ("B6", "P6"), ("B6", "P6")])
    got = sorted(reports.top_collectors_by_intensity(spark, folder).collect(), key=lambda r: (-r.avg_intensity, r.name))
    assert [(r.name, r.avg_intensity) for r in got] == [("Dee", 9.0), ("Bob", 7.0), ("Cid", 7.0)]


def test_most_frequent_keeps_ties_and_is_empty_on_empty_input(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "a", box=[box("B1", organizer="X"), box("B2", organizer="Y"),
                                                       box("B3", organizer="X"), box("B4", organizer="Y")])
    assert rows(reports.busiest_organizers(spark, folder), "name", "box_count") == [("X", 2), ("Y", 2)]
    empty = write_folder(spark, tmp_path / "b")
    assert reports.busiest_collectors(spark, empty).count() == 0


def test_worker_in_two_role_columns_of_one_box_counts_once(spark, tmp_path):
    folder = write_folder(spark, tmp_path, worker=[("Ann", "R"), ("Tin", "O"), ("Zed", "O")],
                          box=[box("B1", "Ann", "Ann", "Tin"), box("B2", "Ann", "Ann", "Zed")])
    names = reports.role_names(spark.read.parquet(f"{folder}/box.parquet"))
    assert rows(names, "name") == [("Ann",)]
    assert rows(reports.idle_dressed_workers(spark, folder), "name") == [("Tin",), ("Zed",)]


def test_not_in_is_empty_when_the_list_holds_null(spark, tmp_path):
    with_null = write_folder(spark, tmp_path / "a", worker=[("Ann", "R"), ("Bob", "O")],
                             box=[box("B1", wearer="Ann"), box("B2", wearer=None)])
    assert reports.workers_not_wearing_not_in(spark, with_null).count() == 0
    no_null = write_folder(spark, tmp_path / "b", worker=[("Ann", "R"), ("Bob", "O")], box=[box("B1", wearer="Ann")])
    assert rows(reports.workers_not_wearing_not_in(spark, no_null), "name") == [("Bob",)]


def test_collation_folds_case_and_accents_but_not_spaces(spark, tmp_path):
    folder = write_folder(spark, tmp_path, worker=[("Ramón-1", "R"), ("RAMON-1", "O"), ("Ramón-1 ", "R"),
                                                   ("Noël", "O")])
    got = rows(reports.collation_name_clashes(spark, folder), "name", "folded", "variants")
    assert got == [("RAMON-1", "ramon-1", 2), ("Ramón-1", "ramon-1", 2)]


def test_rejected_rows_use_up_no_key(spark):
    df = spark.createDataFrame([(1, "1", "A"), (2, "2", "A"), (3, "2", "B"), (4, "4", None), (5, "5", None)],
                               "seq long, box_id string, wearer string")
    got = rows(admit_in_order(df, "seq", ["box_id", "wearer"]), "seq")
    assert got == [(1,), (3,), (4,), (5,)]


def test_capacity_admits_exactly_the_headroom(spark, tmp_path):
    batch = [(i, f"N{i}", "Yard", "2016-01-01", 1, 1, 1, "C", "O", None, T0) for i in range(1, 5)]
    folder = write_folder(spark, tmp_path, worker=[("C", "R"), ("O", "O"), ("W", "R")],
                          box=[box("B1")], box_storage=[("B1", 0, 0)], box_batch=batch)
    got = rows(intake.capacity_guard(spark, folder), "seq", "refused")
    assert got == [(1, False), (2, False), (3, False), (4, True)]


def test_only_null_to_worker_frees_a_slot(spark, tmp_path):
    ch = [(1, datetime(2017, 1, 3), "B1", "wearer", "A"),   # NULL to A: released
          (2, datetime(2017, 1, 3), "B2", "wearer", "B"),   # A to B: kept
          (3, datetime(2017, 1, 3), "B3", "wearer", None),  # A to NULL: kept
          (4, datetime(2017, 1, 3), "B4", "wearer", None)]  # NULL to NULL: kept
    folder = write_folder(spark, tmp_path, box=[box("B1"), box("B2", wearer="A"), box("B3", wearer="A"), box("B4")],
                          box_storage=[("B1", 0, 1), ("B2", 0, 2), ("B3", 0, 3), ("B4", 0, 4)], box_change=ch)
    assert rows(feeds.release_slots_on_wear(spark, folder), "box_id") == [("B2",), ("B3",), ("B4",)]


def test_worker_rename_follows_every_role_column(spark, tmp_path):
    req = [(1, T0, "worker", "Ann", "Anna"), (2, T0, "slot", "0:1", "5:6")]
    folder = write_folder(spark, tmp_path, box=[box("B1", "Ann", "Bob", "Ann")], box_storage=[("B1", 0, 1)],
                          rename_request=req)
    b = propagation.update_cascade_worker_names(spark, folder).first()
    assert (b.collector, b.organizer, b.wearer) == ("Anna", "Bob", "Anna")
    assert rows(propagation.update_cascade_slots(spark, folder), "box_id", "shelf", "rack") == [("B1", 5, 6)]


def test_removals_refuse_restricted_and_clear_wearers(spark, tmp_path):
    req = [(1, T0, "worker", "Col"), (2, T0, "worker", "Wea"), (3, T0, "box", "B1"), (4, T0, "worker", "Nobody")]
    folder = write_folder(spark, tmp_path, worker=[("Col", "R"), ("Wea", "O"), ("Org", "O")],
                          box=[box("B1", "Col", "Org", "Wea"), box("B2", "Col", "Org")],
                          box_product=[("B1", "P")], box_storage=[("B1", 0, 0)], removal_request=req)
    got = rows(propagation.apply_removals(spark, folder), "request_id", "outcome", "cascaded")
    assert got == [(1, "refused", 0), (2, "deleted", 1), (3, "deleted", 2), (4, "unknown", 0)]


def test_global_index_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"))
    for n in (1, 3, 8):
        got = with_global_index(df.repartition(n), ["k"], "i", partitions=n)
        assert got.where(F.col("i") != F.col("k") + 1).count() == 0


def test_min_after_equals_brute_force(spark):
    vals = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(vals, "seq long, v long")
    got = {r.seq: r.m for r in min_after(df, "seq", "v", "m", partitions=4).collect()}
    expected = {s: min((v for t, v in vals if t > s), default=None) for s, _ in vals}
    assert got == expected


def test_arrival_lag_ignores_the_session_time_zone(spark, tmp_path):
    batch = [(1, "N1", "Yard", "2016-01-01", 1, 1, 1, "C", "O", None, datetime(2017, 3, 12, 3, 30)),
             (2, "N2", "Yard", "2016-01-01", 1, 1, 1, "C", "O", None, datetime(2017, 3, 12, 1, 30))]
    folder = write_folder(spark, tmp_path, box_batch=batch)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [(r.seq, r.lag_us) for r in feeds.late_arrival_report(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(1, 2 * 3600 * 1_000_000)]
