"""Physical-plan checks: one parse per body, no Python in the transforms, pushdown and pruning."""

import os

from meterstream import jobs
from meterstream.plans.ingest import classify
from meterstream.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_body_is_parsed_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("upload_receipts", "normalize_uploads", "flatten_stream_records", "conform_to_warehouse", "filter_high_readings", "fill_missing_fields"):
        plan = _optimized(getattr(jobs, name)(spark, tables))
        assert plan.count("from_json(") == 1, name


def test_transforms_stay_in_the_jvm(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("upload_receipts", "normalize_uploads", "edge_to_alerts_job", "conform_to_warehouse", "shard_load", "receipt_summary"):
        plan = _executed(getattr(jobs, name)(spark, tables))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_are_pruned_and_filters_pushed(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    history = _executed(jobs.warehouse_alert_history(spark, tables))
    assert "PushedFilters: [IsNotNull(reading), GreaterThan(reading,1000)]" in history
    flat = _executed(jobs.flatten_stream_records(spark, tables))
    assert "ReadSchema: struct<sequence:bigint,data:binary>" in flat
    receipts = _executed(jobs.upload_receipts(spark, tables))
    assert "EqualTo(route,/upload)" in receipts
    assert "ReadSchema: struct<upload_id:bigint,route:string,body:string>" in receipts


def test_dedup_is_a_hash_aggregate(spark, data_dir):
    plan = _executed(jobs.upload_receipts(spark, os.path.join(data_dir, "sf0.001")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
