"""Approximate jobs stay within their stated error against exact brute-force answers."""

import duckdb

from boxyard.plans import sketches
from tests.compare import data_dir


def test_distinct_collectors_within_bounds(spark):
    folder = data_dir("odd")
    got = {r.place: r.collectors for r in sketches.approx_distinct_collectors_per_place(spark, folder).collect()}
    exact = dict(duckdb.sql(f"SELECT lower(trim(found_place)), count(DISTINCT collector) FROM '{folder}/box.parquet' "
                            "WHERE found_place IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for place, n in exact.items():
        assert got[place] == n if n < 100 else abs(got[place] - n) <= 0.05 * n


def test_volume_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    vols = {}
    for c, v in duckdb.sql(f"SELECT collector, depth::BIGINT * height * width FROM '{folder}/box.parquet' "
                           "WHERE depth >= 0 AND height >= 0 AND width >= 0").fetchall():
        vols.setdefault(c, []).append(v)
    got = sketches.approx_volume_quantiles(spark, folder).collect()
    assert len(got) == len(vols)
    for r in got:
        vs = sorted(vols[r.collector])
        n = len(vs)
        assert r.boxes == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in vs if v < val)
            hi = sum(1 for v in vs if v <= val)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_cover_every_cheese_above_one_percent(spark):
    folder = data_dir("odd")
    counts = dict(duckdb.sql(f"SELECT product_name, count(*) FROM '{folder}/box_product.parquet' GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.name: r.occurrences for r in sketches.heavy_hitter_products(spark, folder).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)
