"""Admission of arriving registrations equals a row-by-row run, however the stream is cut and restarted."""

import random
from datetime import datetime, timedelta

import pytest

from boxyard.sources.schema import nullable_schema
from boxyard.streaming.admission import admit_arrivals


def one_by_one(rows, worn, room):
    first = {}
    for seq, wearer, at in rows:
        first[seq] = min(first.get(seq, (at, wearer or "")), (at, wearer or ""))
    worn, out = set(worn), {}
    for (at, wearer), seq in sorted(((copy, seq) for seq, copy in first.items()), key=lambda r: (r[0][0], r[1])):
        reason = "capacity" if room <= 0 else "wearer" if wearer in worn else None
        out[seq] = (reason is None, reason)
        if reason is None:
            room -= 1
            worn |= {wearer} - {""}
    return out


@pytest.mark.parametrize("seed, room", [(1, 100), (2, 12), (3, 0)])
def test_any_cut_gives_the_same_decisions(spark, tmp_path, seed, room):
    rng = random.Random(seed)
    start = datetime(2017, 1, 2)
    rows = [(rng.randrange(40), rng.choice([None, "A", "B", "C", "D", "E", "F"]), start + timedelta(hours=rng.randrange(30))) for _ in range(60)]
    # Files in order of receipt, and the last ones in any order.
    rows = sorted(rows[:40], key=lambda r: r[2]) + rows[40:]
    wearers = spark.createDataFrame([("F",), (None,)], "wearer string")
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    for begin, end in ((0, 25), (25, 60)):
        for i in range(begin, end, 12):
            part = [(s, f"N{s}", "Yard", "2016-01-01", 1, 1, 1, "Col", "Org", w, at) for s, w, at in rows[i : min(i + 12, end)]]
            spark.createDataFrame(part, nullable_schema("box_batch")).coalesce(1).write.parquet(f"{source}/{i:03d}")
        got = admit_arrivals(spark, source + "/*", wearers, room, out, checkpoint).collect()
        assert len(got) == len({r.seq for r in got})
        assert {r.seq: (r.admitted, r.reason) for r in got} == one_by_one(rows[:end], {"F"}, room)
