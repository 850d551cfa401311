"""Reports read the marts a daily build published when the session names its store."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from compare import spark_rows
from spendlens.plans import jobs
from spendlens.plans.context import STORE_ROOT_SETTING
from spendlens.sources.store import shared_folder


def _rows(df):
    """Rows with floats rounded, since sums may add in another order."""
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in spark_rows(df)[1]]


def test_reports_from_published_marts_equal_reports_from_raw(spark, data_root):
    src = f"{data_root}/sf0.001"
    root = f"{shared_folder(spark)}/published-{uuid.uuid4().hex[:8]}"
    built = {r["table_name"]: r for r in jobs.daily_mart_build(spark, src, store_root=root).collect()}
    assert built["campaign_daily"]["failing_check_rows"] == 0
    names = ["campaign_table", "kpi_summary", "hour_of_day", "keyword_issues", "alert_feed", "budget_flags"]
    from_raw = {n: _rows(getattr(jobs, n)(spark, src)) for n in names}
    spark.conf.set(STORE_ROOT_SETTING, root)
    try:
        ctx = jobs.context(spark, src)
        files = ctx.mart("campaign_daily").inputFiles()
        assert files and all("/campaign_daily/v" in f for f in files)
        for n in ["campaign_table", "kpi_summary", "hour_of_day", "alert_feed", "timing_matrix", "zero_conv_search_terms"]:
            plan = getattr(jobs, n)(spark, src)._jdf.queryExecution().executedPlan().toString()
            scans = re.findall(r"PartitionFilters: \[([^\]]*)", plan)
            assert scans and all("month" in filters for filters in scans), n
        for n in names:
            assert _rows(getattr(jobs, n)(spark, src)) == from_raw[n], n
    finally:
        spark.conf.unset(STORE_ROOT_SETTING)
