"""The wear model learns a planted signal; snapshots never overwrite and read back typed."""

import random
from datetime import date, datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from boxyard.plans import model
from boxyard.plans.feeds import change_reasons
from boxyard.sources.schema import WAREHOUSE, nullable_schema
from boxyard.sources.snapshot import save_and_reload
from boxyard.sources.tables import read_table
from tests.compare import data_dir
from tests.tables import box


def test_wear_model_learns_a_planted_rule(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        depth = rng.randrange(5, 150, 5)
        worn = depth > 100 if rng.random() < 0.95 else depth <= 100
        rows.append((i, f"Yard {i % 9}", date(2011, 1, 1), depth, 20, 30, f"C{i % 13}", f"O{i % 7}", worn))
    rows += rows[:50] + [(5000, None, date(2011, 1, 1), -5, 20, 30, "C1", "O1", None)]
    data = model.training_rows(spark.createDataFrame(rows, nullable_schema("past_box")))
    assert data.count() == 4000
    train, test = data.randomSplit([0.75, 0.25], seed=11)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.fit(train).transform(test))
    assert auc > 0.9


def test_snapshot_keeps_existing_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = {n: read_table(spark, folder, n) for n in WAREHOUSE}
    first = {r.table_name: (r.rows, r.written) for r in save_and_reload(spark, tables, str(tmp_path)).collect()}
    assert first == {n: (tables[n].count(), True) for n in WAREHOUSE}
    smaller = {n: df.limit(1) for n, df in tables.items()}
    second = {r.table_name: (r.rows, r.written) for r in save_and_reload(spark, smaller, str(tmp_path)).collect()}
    assert second == {n: (tables[n].count(), False) for n in WAREHOUSE}
    assert read_table(spark, str(tmp_path), "box").schema == nullable_schema("box")


def test_half_written_tables_do_not_count_as_saved(spark, tmp_path):
    rows = {"slot": spark.createDataFrame([(1, 2)], nullable_schema("slot"))}
    table = tmp_path / "slot.parquet"
    (table / "_temporary" / "0").mkdir(parents=True)
    assert [(r.rows, r.written) for r in save_and_reload(spark, rows, str(tmp_path)).collect()] == [(1, True)]
    assert [(r.rows, r.written) for r in save_and_reload(spark, rows, str(tmp_path)).collect()] == [(1, False)]
    # A commit that was cut leaves data files beside its folder of attempts, and no mark.
    (table / "_SUCCESS").unlink()
    (table / "_temporary").mkdir()
    with pytest.raises(RuntimeError, match="written in part"):
        save_and_reload(spark, rows, str(tmp_path))


def test_numbers_that_do_not_fit_are_bad_numbers(spark):
    changes = spark.createDataFrame([(i, datetime(2017, 1, 1), "B1", "depth", v) for i, v in enumerate(["2147483647", "99999999999", "-1"])],
                                    nullable_schema("box_change"))
    boxes = spark.createDataFrame([box("B1")], nullable_schema("box"))
    got = change_reasons(changes, boxes, spark.createDataFrame([], nullable_schema("worker"))).collect()
    assert sorted(map(tuple, got)) == [(1, "bad_number"), (2, "bad_number")]
