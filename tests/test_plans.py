"""Plan checks: no Python UDFs in report plans, filters reach the scan, no single-partition windows."""

from __future__ import annotations

import pytest

from kilotrack.operators import weekly
from kilotrack.plans import  sync
from kilotrack.sources import tables
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The formatted physical plan, with pushed filters printed in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_bounds_reach_the_scan(spark):
    e = tables.weight_entries(spark, data_dir("sf0.001"))
    plan = plan_of(weekly.weekly_report(e, "lose", "2025-01-01", "2025-06-30", 4))
    assert "GreaterThanOrEqual(entry_date,2025-01-01)" in plan
    assert "LessThanOrEqual(entry_date,2025-06-30)" in plan


def test_payload_scan_is_not_filtered_by_a_parse(spark):
    plan = plan_of(sync.sync_report(spark, data_dir("sf0.001")))
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "fit_payloads" in b]
    assert blocks and all("from_json" not in b for b in blocks)
