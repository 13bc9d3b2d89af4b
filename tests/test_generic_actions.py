"""Generic delete and update over a snapshot: restrict refuses all, cascade and set null apply."""

from pyspark.sql import functions as F

from boxyard.plans.propagation import delete_where, update_boxes
from boxyard.sources.schema import WAREHOUSE
from boxyard.sources.tables import load
from tests.tables import box, write_folder


def _tables(spark, tmp_path):
    folder = write_folder(spark, tmp_path, worker=[("Col", "R"), ("Wea", "O"), ("Org", "O")],
                          box=[box("B1", "Col", "Org", "Wea"), box("B2", "Col", "Org")],
                          box_product=[("B1", "P")], box_storage=[("B1", 0, 0), ("B2", 0, 1)],
                          slot=[(0, 0), (0, 1), (0, 2)])
    t = load(spark, folder)
    return {n: t[n] for n in WAREHOUSE}


def test_delete_of_a_collector_is_refused_whole(spark, tmp_path):
    tables = _tables(spark, tmp_path)
    new, refused = delete_where(tables, "worker", F.col("name").isin("Col", "Wea"))
    assert sorted(r.value for r in refused.collect()) == ["Col"]
    assert new["worker"].count() == 3


def test_delete_applies_set_null_and_cascade(spark, tmp_path):
    tables = _tables(spark, tmp_path)
    new, refused = delete_where(tables, "worker", F.col("name") == "Wea")
    assert refused.count() == 0
    assert [r.wearer for r in new["box"].collect()] == [None, None]
    new, _ = delete_where(tables, "box", F.col("box_id") == "B1")
    assert new["box_product"].count() == 0 and [r.box_id for r in new["box_storage"].collect()] == ["B2"]
    new, _ = delete_where(tables, "slot", F.when(F.col("shelf") == 0, F.lit(None)).otherwise(True))
    assert new["slot"].count() == 3


def test_update_frees_slot_before_renaming_the_box(spark, tmp_path):
    tables = _tables(spark, tmp_path)
    updates = spark.createDataFrame([("B2", "wearer", "Wea"), ("B2", "box_id", "B9")],
                                    "box_id string, column_name string, new_value string")
    new, changes = update_boxes(tables, updates)
    assert sorted(r.box_id for r in new["box"].collect()) == ["B1", "B9"]
    assert [r.box_id for r in new["box_storage"].collect()] == ["B1"]
    c = changes.collect()[0]
    assert (c.old.wearer, c.new.wearer, c.new.box_id) == (None, "Wea", "B9")


def test_update_reports_whole_images_and_refuses_bad_ones(spark, tmp_path):
    tables = _tables(spark, tmp_path)

    def update(*rows):
        new, images = update_boxes(tables, spark.createDataFrame(rows, "box_id string, column_name string, new_value string"))
        return sorted(r.box_id for r in new["box"].collect()), {r.box_id: (r.old, r.new) for r in images.collect()}

    ids, images = update(("B1", "box_id", "B7"), ("B1", "wearer", None), ("B2", "collector", "Nobody"))
    old, new = images["B1"]
    assert ids == ["B2", "B7"] and (old.box_id, old.wearer, new.box_id, new.wearer, new.collector) == ("B1", "Wea", "B7", None, "Col")
    assert images["B2"][1] is None
    ids, images = update(("B1", "box_id", "B2"), ("B2", "box_id", None))
    assert ids == ["B1", "B2"] and images["B1"][1] is None and images["B2"][1] is None
