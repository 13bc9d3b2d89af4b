"""Jobs with order-dependent semantics equal a row-at-a-time model of the same rules."""

from collections import Counter
from random import Random

import duckdb
import pytest

from boxyard.operators import chains
from boxyard.plans import box_changes, capacity, intake, renames
from tests import box_change_model, rename_model, sequential_model
from tests.compare import data_dir
from tests.tables import T0, box, write_folder


def _records(sql):
    df = duckdb.sql(sql).df()
    return df.astype(object).where(df.notna(), None).to_dict("records")


def test_ordered_admission_matches_row_by_row_insert(spark):
    folder = data_dir("odd")
    batch = _records(f"SELECT * FROM '{folder}/box_batch.parquet' "
                     "QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1")
    worker = duckdb.sql(f"SELECT name, role FROM '{folder}/worker.parquet'").fetchall()
    box = _records(f"SELECT box_id, wearer FROM '{folder}/box.parquet'")
    stored = duckdb.sql(f"SELECT count(*) FROM '{folder}/box_storage.parquet'").fetchall()[0][0]
    expected = sequential_model.ordered_admission(batch, worker, box, stored)
    got = {r.seq: r.accepted for r in intake.ordered_admission(spark, folder).collect()}
    assert got == expected
    assert 0 < sum(got.values()) < len(got)


def test_admission_with_shelving_matches_row_by_row_insert(spark, tmp_path):
    folder = data_dir("odd")
    batch = _records(f"SELECT * FROM '{folder}/box_batch.parquet' "
                     "QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1")
    worker = duckdb.sql(f"SELECT name, role FROM '{folder}/worker.parquet'").fetchall()
    boxes = _records(f"SELECT box_id, wearer FROM '{folder}/box.parquet'")
    stored = duckdb.sql(f"SELECT shelf, rack FROM '{folder}/box_storage.parquet'").fetchall()
    slots = duckdb.sql(f"SELECT DISTINCT shelf, rack FROM '{folder}/slot.parquet' WHERE shelf >= 0 AND rack >= 0 ORDER BY rack, shelf").fetchall()
    expected = sequential_model.ordered_admission(batch, worker, boxes, len(stored), [s for s in slots if s not in set(stored)])
    got = {r.seq: (r.admitted, None if r.shelf is None else (r.shelf, r.rack)) for r in capacity.admission_with_shelving(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("spare,slots", [(3, 2), (30, 2), (2, 9)])
def test_shelving_stops_when_slots_or_room_run_out(spark, tmp_path, spare, slots):
    random = Random(spare)
    names = [f"W{i}" for i in range(spare)]
    worker = [("C1", "R"), ("O1", "O")] + [(n, "R") for n in names]
    start = [box("S1"), box("S2")]
    batch = [(i, f"B{random.randrange(20)}", "Yard", "2015-01-01", 1, 1, 1, "C1", "O1", random.choice([None, *names]), T0) for i in range(40)]
    folder = write_folder(spark, tmp_path, worker=worker, box=start, box_batch=batch, slot=[(s, 0) for s in range(slots)])
    columns = ("seq", "box_id", "found_place", "found_date", "depth", "height", "width", "collector", "organizer", "wearer", "received_at")
    expected = sequential_model.ordered_admission([dict(zip(columns, b)) for b in batch], worker, [{"box_id": "S1", "wearer": None}, {"box_id": "S2", "wearer": None}],
                                                  0, [(s, 0) for s in range(slots)])
    got = {r.seq: (r.admitted, None if r.shelf is None else (r.shelf, r.rack)) for r in capacity.admission_with_shelving(spark, folder).collect()}
    assert got == expected
    assert any(a for a, _ in got.values()) and not all(a for a, _ in got.values())


def _requests(folder):
    return duckdb.sql(f"SELECT DISTINCT ON (request_id) request_id, requested_at, target, old_key, new_key "
                      f"FROM '{folder}/rename_request.parquet'").fetchall()


def test_rename_chains_match_sequential_tracking(spark):
    folder = data_dir("sf0.1")
    got = {(r.target, r.original_key): (r.final_key, r.hops)
           for r in renames.rename_chain_resolution(spark, folder).collect()}
    expected = rename_model.chain_resolution(_requests(folder))
    assert got == expected
    assert any(h > 1 for _, h in got.values())


def test_rename_chains_restart_and_merge(spark, tmp_path):
    random = Random(4)
    rows = [(1, T0, "box", "A", "B"), (2, T0, "box", "A", "C"), (3, T0, "box", "B", "D")]  # A restarts and leaves B empty
    rows += [(4, T0, "slot", "A", "B"), (5, T0, "slot", "C", "B"), (6, T0, "slot", "B", "D"), (7, T0, "slot", "B", "E")]
    rows += [(i, T0, random.choice(["worker", "product"]), random.choice("ABCDEFGH"), random.choice("ABCDEFGH")) for i in range(8, 150)]
    folder = write_folder(spark, tmp_path, rename_request=[*rows, rows[0]])
    got = {(r.target, r.original_key): (r.final_key, r.hops) for r in renames.rename_chain_resolution(spark, folder).collect()}
    assert got == rename_model.chain_resolution(rows)
    assert (got["box", "A"], got["box", "B"], got["slot", "A"]) == (("C", 1), ("D", 1), ("D", 2))


def test_key_renames_match_sequential_replay(spark):
    folder = data_dir("odd")
    keys = {}
    for tg, q in [("worker", "SELECT name FROM '{f}/worker.parquet'"), ("box", "SELECT box_id FROM '{f}/box.parquet'"),
                  ("product", "SELECT name FROM '{f}/product.parquet'"),
                  ("slot", "SELECT shelf || ':' || rack FROM '{f}/slot.parquet'")]:
        keys[tg] = {r[0] for r in duckdb.sql(q.format(f=folder)).fetchall() if r[0] is not None}
    expected = rename_model.key_renames(_requests(folder), keys)
    got = {r.request_id: (r.accepted, r.final_key) for r in renames.apply_key_renames(spark, folder).collect()}
    assert got == expected


def test_box_changes_match_sequential_replay(spark):
    folder = data_dir("odd")
    boxes = _records(f"SELECT DISTINCT ON (box_id) * FROM '{folder}/box.parquet'")
    for b in boxes:
        if b["found_date"] is not None and hasattr(b["found_date"], "date"):
            b["found_date"] = b["found_date"].date()
    changes = _records(f"SELECT DISTINCT ON (change_id) * FROM '{folder}/box_change.parquet'")
    workers = {r[0] for r in duckdb.sql(f"SELECT name FROM '{folder}/worker.parquet' WHERE name IS NOT NULL").fetchall()}
    state, accepted = box_change_model.apply_changes(boxes, changes, workers)
    got = {r.box_id: r.asDict() for r in box_changes.apply_box_changes(spark, folder).collect()}
    assert got == state
    assert any(c["column_name"] == "box_id" and accepted[c["change_id"]] for c in changes)


def test_wearer_conflicts_match_sequential_replay(spark, tmp_path):
    random = Random(9)
    workers = ["C1", "O1", "Ann", "Bo", "Cy", "a name far too long"]
    boxes = [box(f"B{i}", wearer=random.choice([None, "Ann", "Bo"])) for i in range(8)]
    changes = [(i, T0, f"B{random.randrange(10)}", *random.choice([("wearer", random.choice([None, "Nobody", workers[-1], "Cy", "Ann", "Ann", "Bo", "Bo"])), ("box_id", f"B{random.randrange(10)}")]))
               for i in range(60)]
    folder = write_folder(spark, tmp_path, worker=[(w, "R") for w in workers], box=boxes + boxes[:1], box_change=changes + changes[:3])
    state, _ = box_change_model.apply_changes(
        [{"box_id": b[0], "wearer": b[-1]} for b in boxes],
        [dict(zip(("change_id", "changed_at", "box_id", "column_name", "new_value"), c)) for c in changes], set(workers[:-1]))
    worn = Counter(b["wearer"] for b in state.values() if b["wearer"])
    before = Counter(b[-1] for b in boxes)
    expected = {(b["wearer"], i, worn[b["wearer"]], before[b["wearer"]]) for i, b in state.items() if worn[b["wearer"]] > 1}
    assert {tuple(r) for r in box_changes.wearer_conflicts_after_changes(spark, folder).collect()} == expected
    assert expected


def test_many_failing_moves_on_one_key_take_few_rounds(spark, monkeypatch):
    moves = [(i, "A", "B") for i in range(1000)] + [(1000, "B", "C")] + [(i, f"K{i}", "C") for i in range(1001, 1400)]
    frame = spark.createDataFrame([(*m, True) for m in moves], "at int, old_key string, new_key string, ok boolean")
    present = spark.createDataFrame([("A",), *[(m[1],) for m in moves[1001:]]], "key string")
    rounds = []
    events = chains.key_events
    monkeypatch.setattr(chains, "key_events", lambda *a, **k: rounds.append(1) or events(*a, **k))
    decided = chains.decide_moves(frame, present, [], ["at"], "at", "ok")
    assert {r["at"] for r in decided.where("accepted").collect()} == {0, 1000}
    assert decided.count() == len(moves) and len(rounds) <= 5
