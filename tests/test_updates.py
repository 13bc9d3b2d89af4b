"""Row updates equal a one-at-a-time run of the same rules, in their images, tables and quarantine."""

import glob
import os
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from boxyard.plans import updates
from boxyard.session import checkpoint_root
from boxyard.sources.schema import WAREHOUSE
from tests.compare import data_dir
from tests.tables import T0, box, write_folder
from tests.update_model import COLUMNS, run_updates


def _check(spark, folder):
    read = lambda path: [tuple(r) for r in spark.read.parquet(path).collect()]
    tables = {t: read(f"{folder}/{t}.parquet") for t in WAREHOUSE}
    feed = spark.read.parquet(f"{folder}/update_row.parquet").select("update_id", "requested_at", "table_name", "row_key", "sets")
    expected = run_updates(tables, [(*r[:4], [tuple(s) for s in r.sets]) for r in feed.collect()])
    runs = os.path.join(checkpoint_root(spark).removeprefix("file:"), "boxyard", "update_statements", "*")
    before = set(glob.glob(runs))
    got = {r.update_id: (r.old_row, r.new_row) if r.accepted else None for r in updates.update_statements(spark, folder).collect()}
    assert {k: (got[k], v) for k, v in expected.items() if got[k] != v} == {} and len(got) == len(expected)
    run, = set(glob.glob(runs)) - before
    for t in WAREHOUSE:
        assert Counter(read(f"{run}/{t}.parquet")) == Counter(map(tuple, tables[t])), t
    refused = read(f"{run}/quarantine")
    assert {r[0] for r in refused} == {k for k, v in expected.items() if v is None} and all(r[1] for r in refused)
    return expected


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_updates_match_one_at_a_time_run(spark, name):
    got = _check(spark, data_dir(name))
    assert None in got.values() and any(got.values())


def _small_world(rnd, n):
    """Updates and tables whose keys no other world uses, so that many of them run side by side."""
    workers, boxes, cheeses = [f"W{n}.{i}" for i in range(5)], [f"B{n}.{i}" for i in range(5)], [f"C{n}.{i}" for i in range(4)]
    slots = [(s, r) for s in (2 * n, 2 * n + 1) for r in range(3 * n, 3 * n + 3)]
    values = {"name": workers + cheeses, "role": ["O", "R", "X"], "box_id": boxes, "found_place": ["Yard", "x" * 31],
              "found_date": ["2016-02-29", "2015-02-29"], "collector": workers, "organizer": workers, "wearer": [*workers, None, None],
              "product_name": cheeses, "origin": ["Hills"], "intensity": ["3", "11"], "shelf": [str(2 * n), f"0{2 * n}", str(2 * n + 1)], "rack": [str(r) for _, r in slots]}
    feed = []
    for i in range(10):
        table = rnd.choice(["worker", "box", "box", "product", "slot", "slot", "box_product", "box_storage", "box_storage", "box_storage"])
        columns = rnd.choices(COLUMNS[table] + ["colour"] * (rnd.random() < 0.05), k=rnd.choice([1, 1, 2, 3])) if rnd.random() < 0.97 else []
        key = {"worker": rnd.choice(workers), "product": rnd.choice(cheeses), "slot": "{}:{}".format(*rnd.choice(slots))}.get(table, rnd.choice(boxes))
        sets = [(c, rnd.choice(values.get(c, ["0", "7", "07", "-1"]))) for c in columns]
        feed += [(100 * n + i, T0 + timedelta(minutes=rnd.randrange(60)), table, key, sets)] * rnd.choice([1, 1, 1, 2])
    return {"update_row": feed, "worker": [(w, rnd.choice("OR")) for w in workers[:4]] + [(workers[0], "O")] * 2,
            "box": [box(b, rnd.choice(workers), rnd.choice(workers), rnd.choice([None, *workers])) for b in boxes[:4]] + [box(f"X{n}")] * 2,
            "product": [(c, "Hills", 5) for c in cheeses[:3]], "slot": slots[:5] + slots[:1],
            "box_product": [(b, rnd.choice(cheeses)) for b in boxes[:4] + boxes[:1]], "box_storage": [(b, *rnd.choice(slots)) for b in boxes]}


def test_random_updates_that_hang_on_each_other(spark, tmp_path):
    rnd, tables = Random(6), {}
    for n in range(60):
        for name, rows in _small_world(rnd, n).items():
            tables.setdefault(name, []).extend(rows)
    got = _check(spark, write_folder(spark, tmp_path, **tables))
    assert 100 < sum(v is not None for v in got.values()) < 500


def test_rounds_do_not_follow_the_number_of_updates_of_one_row(spark, tmp_path, monkeypatch):
    sets = [("C0", [("intensity", str(i))]) for i in range(4)] + [("C0", [("origin", "Hills")])]
    sets += [("C0", [("name", f"New{i}"), ("intensity", "9")]) for i in range(4)] + [(f"C{i}", [("name", "Same")]) for i in range(1, 6)]
    feed = [(i, T0 + timedelta(minutes=i), "product", key, s) for i, (key, s) in enumerate(sets)]
    rounds, judge = [], updates._judge
    monkeypatch.setattr(updates, "_judge", lambda *args: rounds.append(1) or judge(*args))
    got = _check(spark, write_folder(spark, tmp_path, update_row=feed, product=[(f"C{i}", "Fen", 5) for i in range(6)]))
    assert [i for i, images in got.items() if images] == [0, 1, 2, 3, 4, 5, 9] and len(rounds) <= 3
