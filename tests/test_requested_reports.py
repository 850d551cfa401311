"""Every waiting request gets what the single reports give for its window."""

from __future__ import annotations

import pytest

from spendlens.plans import jobs
from spendlens.plans.requests import requested_reports


def test_requests_get_the_figures_of_the_single_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    asked = {r["request_id"]: r for r in spark.read.parquet(f"{folder}/report_requests.parquet").collect()}
    rows = requested_reports(spark, folder).collect()
    assert {r["request_id"] for r in rows} == asked.keys() and len(rows) == len(asked)
    checked = set()
    for r in rows:
        a = asked[r["request_id"]]
        if a["preset"] in (None, "custom") and a["date_from"] and a["date_to"] and a["date_from"] > a["date_to"]:
            assert not r["accepted"]
        if not r["accepted"]:
            assert r[3:] == (None,) * 7
        elif r["report"] not in checked:
            checked.add(r["report"])
            window = {"date_from": r["date_from"], "date_to": r["date_to"]}
            if r["report"] == "ads":
                assert r["cost_eur"] == pytest.approx(jobs.kpi_summary(spark, folder, **window).first()["cost_eur"])
            elif r["report"] == "shop":
                one = jobs.shop_summary(spark, folder, **window).first()
                assert (r["orders"], r["revenue"]) == (one["orders"], pytest.approx(one["revenue"]))
            else:
                seen = spark.read.parquet(f"{folder}/auction_shares.parquet").where(f"date between '{r['date_from']}' and '{r['date_to']}'")
                assert r["domains"] == seen.where("display_url_domain <> ''").select("display_url_domain").distinct().count()
    assert checked == {"ads", "shop", "auction"}
