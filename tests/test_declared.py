"""Declared rules, deletes over several levels, and tables saved in parts, on rows that the tests make up."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from boxyard.operators.declared import CASCADE, Reference, Spec, breaking_rows, delete_whole, without_deleted
from boxyard.plans.sales import erase_customers, sales_rule_report
from boxyard.session import new_run_folder
from boxyard.sources.parts import read_parts, replace_parts, save_parts
from tests.compare import data_dir

SPEC = Spec(keys={"shop": ("id",), "till": ("shop", "number"), "sale": ("id",), "refund": ("id",)}, required={"till": ("shop",)},
            references=(Reference("till", ("shop",), "shop", ("id",), CASCADE), Reference("refund", ("shop",), "shop", ("id",), CASCADE),
                        Reference("sale", ("shop", "till"), "till", ("shop", "number"), CASCADE)))


@pytest.fixture(scope="module")
def shops(spark):
    return {"shop": spark.createDataFrame([(1,), (2,), (3,), (4,)], "id int"),
            "till": spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 1), (3, 1), (9, 1), (None, 1)], "shop int, number int"),
            "sale": spark.createDataFrame([(1, 1, 1, False), (2, 1, 2, True), (3, 3, 1, None), (4, 9, 1, True), (5, 3, 7, True)],
                                          "id int, shop int, till int, locked boolean"),
            "refund": spark.createDataFrame([(1, 3, False), (2, 4, True)], "id int, shop int, locked boolean")}


def test_a_locked_row_at_any_depth_keeps_all_above_it(shops):
    judged = delete_whole(shops, SPEC, "shop", {"sale": F.col("locked"), "refund": F.col("locked")})
    got = {r.id: (r.erased, r.till or 0, r.sale or 0, r.refund or 0, r.blocking) for r in judged.collect()}
    assert got == {1: (False, 2, 2, 0, 1), 2: (True, 2, 0, 0, 0), 3: (True, 1, 1, 1, 0), 4: (False, 0, 0, 1, 1)}
    left = without_deleted(shops, SPEC, "shop", judged.where("erased").select("id"))
    assert {t: sorted(str(tuple(r)[:2]) for r in d.collect()) for t, d in left.items()} == {
        "shop": ["(1,)", "(4,)"], "till": ["(1, 1)", "(1, 2)", "(9, 1)", "(None, 1)"],
        "sale": ["(1, 1)", "(2, 1)", "(4, 9)", "(5, 3)"], "refund": ["(2, 4)"]}


def test_breaking_rows_name_every_rule(shops):
    got = sorted((str(r.shop), r.broken_rules) for r in breaking_rows(shops, SPEC, "till").collect())
    assert got == [("2", ["primary_key:shop,number"])] * 2 + [("9", ["foreign_key:shop"]), ("None", ["not_null:shop"])]
    assert [(r.id, r.broken_rules) for r in breaking_rows(shops, SPEC, "sale").collect()] == [(5, ["foreign_key:shop,till"])]


def _written(spark, job, act):
    """The folder that a job wrote to, found by what is new beside the runs before it."""
    root = os.path.dirname(new_run_folder(spark, job)).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    result = act().collect()
    return result, os.path.join(root, (set(os.listdir(root)) - before).pop())


def test_erased_customers_leave_nothing_behind(spark):
    folder = data_dir("odd")
    verdicts, run = _written(spark, "erase_customers", lambda: erase_customers(spark, folder, "1999-01-01"))
    erased = {r.c_custkey for r in verdicts if r.erased}
    assert erased and len(erased) < len(verdicts)
    tables = {t: (spark.read.parquet(f"{folder}/{t}.parquet").toPandas(), spark.read.parquet(f"{run}/{t}.parquet").toPandas()) for t in ("customer", "orders", "lineitem")}
    gone = set(tables["orders"][0].query("o_custkey in @erased").o_orderkey)
    assert sorted(tables["customer"][1].c_custkey) == sorted(set(tables["customer"][0].c_custkey) - erased)
    assert sorted(tables["orders"][1].o_orderkey) == sorted(set(tables["orders"][0].o_orderkey) - gone)
    assert sorted(tables["lineitem"][1].l_orderkey) == sorted(k for k in tables["lineitem"][0].l_orderkey if k not in gone)
    assert not (tables["lineitem"][0].query("l_orderkey in @gone").l_shipdate >= datetime(1999, 1, 1)).any()


def test_quarantine_holds_the_rows_that_are_counted(spark):
    report, run = _written(spark, "sales_rule_report", lambda: sales_rule_report(spark, data_dir("odd")))
    held = {t: spark.read.parquet(f"{run}/quarantine/{t}.parquet") for t in ("customer", "orders", "lineitem")}
    rules = [(t, rule) for t, d in held.items() for r in d.collect() for rule in r.broken_rules]
    assert {(r.table_name, r.rule): r.breaking for r in report if r.breaking} == {k: rules.count(k) for k in set(rules)}


def test_only_changed_parts_are_written_anew(spark):
    path = new_run_folder(spark, "parts_test")
    rows = [(date(2020, 1, d), i) for d in range(1, 8) for i in range(d)]
    df = spark.createDataFrame(rows, "day date, n int")
    parts = save_parts(df, "day", path)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path.removeprefix("file:")) for f in fs}
    before = files()
    days = spark.createDataFrame([(date(2020, 1, 2),), (date(2020, 1, 5),)], "day date")
    after = replace_parts(spark.createDataFrame([(date(2020, 1, 5), 77)], df.schema), "day", path, parts, days)
    assert before.items() <= files().items()
    want = [r for r in rows if r[0].day not in (2, 5)] + [(date(2020, 1, 5), 77)]
    assert sorted(map(tuple, read_parts(spark, df.schema, "day", path, after).collect())) == sorted(want)
    assert sorted(map(tuple, read_parts(spark, df.schema, "day", path, parts).collect())) == sorted(rows)
