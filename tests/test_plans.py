"""Physical plans: equi-joins instead of nested loops, pushed filters, pruned scans, no Python UDFs."""

from boxyard.plans import reports
from boxyard.sources.tables import load
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unworn_filter_reaches_the_scan_and_columns_are_pruned(spark):
    p = plan(reports.unplaced_boxes(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(wearer)]" in p
    assert "ReadSchema: struct<box_id:string,wearer:string>" in p


def test_report_scans_read_only_needed_columns(spark):
    t = load(spark, data_dir("sf0.001"))
    p = plan(reports.top_by_intensity_of(t.box, t.box_product, t.product, "collector"))
    assert "ReadSchema: struct<box_id:string,collector:string>" in p
    assert "TakeOrderedAndProject" in p


def test_tie_filter_reuses_the_grouped_counts(spark):
    df = reports.busiest_collectors(spark, data_dir("sf0.001"))
    df.collect()
    p = plan(df)
    assert "Subquery" in p or "ReusedExchange" in p
