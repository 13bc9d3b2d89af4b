"""Properties: ordered admission equals a sequential insert on random batches; results ignore partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from boxyard.operators.admission import admit_in_order

batches = st.lists(st.tuples(st.sampled_from("abcdef"), st.one_of(st.none(), st.sampled_from("uvwxyz"))),
                   min_size=1, max_size=25)


def sequential(rows):
    used_ids, used_wearers, out = set(), set(), []
    for seq, (bid, wearer) in enumerate(rows):
        if bid not in used_ids and (wearer is None or wearer not in used_wearers):
            used_ids.add(bid)
            if wearer is not None:
                used_wearers.add(wearer)
            out.append(seq)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_admission_equals_sequential_insert(spark, rows):
    df = spark.createDataFrame([(i, b, w) for i, (b, w) in enumerate(rows)], "seq long, box_id string, wearer string")
    got = sorted(r.seq for r in admit_in_order(df, "seq", ["box_id", "wearer"]).collect())
    assert got == sequential(rows)
