"""Insert statements equal a row-at-a-time run of the same rules, in their report and in the tables they write."""

import glob
import os
from collections import Counter
from random import Random

import duckdb
import pytest

from boxyard.operators.statements import statement_tokens
from boxyard.plans import statements
from boxyard.session import checkpoint_root
from boxyard.sources.schema import WAREHOUSE
from tests.compare import data_dir
from tests.statement_model import run_inserts
from tests.tables import box, write_folder


def _check(spark, folder):
    tables = {t: duckdb.sql(f"SELECT * FROM '{folder}/{t}.parquet/*.parquet'" if os.path.isdir(f"{folder}/{t}.parquet")
                            else f"SELECT * FROM '{folder}/{t}.parquet'").fetchall() for t in WAREHOUSE}
    path = f"{folder}/insert_row.parquet"
    rows = duckdb.sql(f"SELECT row_id, statement_id, table_name, cells FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'").fetchall()
    expected = run_inserts(tables, rows)
    before = set(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "boxyard", "insert_statements", "*")))
    got = {r.statement_id: r.rows if r.accepted else None for r in statements.insert_statements(spark, folder).collect()}
    assert got == expected
    run, = set(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "boxyard", "insert_statements", "*"))) - before
    for t in WAREHOUSE:
        assert Counter(map(tuple, spark.read.parquet(f"{run}/{t}.parquet").collect())) == Counter(tables[t]), t
    refused = {r.statement_id for r in spark.read.parquet(f"{run}/quarantine").where("reason IS NOT NULL").collect()}
    assert refused == {s for s, n in expected.items() if n is None}
    return expected


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_inserts_match_row_by_row_run(spark, name):
    got = _check(spark, data_dir(name))
    assert None in got.values() and any(got.values())


def _random_row(random):
    """Cells made up for the test, from so few names that statements often hang on each other."""
    table = random.choice(["worker", "box", "box", "box", "product", "slot", "box_product", "box_storage", "shoe"])
    who, what, n = (lambda: f"W{random.randrange(6)}"), f"B{random.randrange(12)}", str(random.randrange(4))
    cells = {"worker": [who(), random.choice("OR")], "product": [f"P{n}", "Here", n], "slot": [n, "0"], "box_product": [what, f"P{n}"],
             "box_storage": [what, n, "0"], "shoe": ["x"],
             "box": [what, "Yard", "2016-02-01", "1", "1", n, random.choice(["C1", who()]), "O1", random.choice([None, who()])]}[table]
    if random.random() < 0.05:
        cells[random.randrange(len(cells))] = random.choice([None, "-1", "5\n", "2016-02-30", "x" * 31])
    return table, cells[:-1] if random.random() < 0.02 else cells


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_statements_that_hang_on_each_other(spark, tmp_path, seed):
    random = Random(seed)
    rows = []
    for statement in range(120):
        for _ in range(random.choice([1, 1, 2, 3])):
            rows.append((len(rows), statement, *_random_row(random)))
    folder = write_folder(spark, tmp_path, worker=[("C1", "R"), ("O1", "O"), ("O1", "O")], box=[box("B0")], insert_row=rows + rows[:9])
    got = _check(spark, folder)
    assert None in got.values() and any(got.values())


def test_existing_tokens_are_looked_up_without_sorting_them(spark):
    tokens = spark.createDataFrame([(1, 1, "box:B1", True), (2, 2, "box:B2", True), (2, 3, "slot:1:1", False)],
                                   "statement_id long, row_id long, token string, brings boolean")
    present = spark.range(1000).selectExpr("concat('box:B', id) AS token").where("token != 'box:B2'")
    got = statement_tokens(tokens, present)
    assert sorted(map(tuple, got.collect())) == [(1, "box:B1", True, True), (2, "box:B2", True, False), (2, "slot:1:1", False, False)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "LeftSemi, BuildRight" in plan
