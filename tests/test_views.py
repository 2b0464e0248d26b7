"""A dashboard view carries every panel, each equal to the operator that answers it alone."""

import json

from tripmarts.plans import jobs


def test_dashboard_view_panels(spark, sf001):
    view = jobs.filtered_dashboard_view(spark, sf001, borough="Eastbank", zone_id=132)
    panels = {}
    for r in view.collect():
        panels.setdefault(r["panel"], []).append((r["item"], json.loads(r["record"])))
    assert len(panels["kpis"]) == 1 and len(panels["breakdown"]) == 4 and len(panels["heatmap"]) == 168
    assert len(panels["ranking"]) == 8
    kpis = jobs.slice_kpis(spark, sf001, borough="Eastbank").collect()[0]
    got = panels["kpis"][0][1]
    assert got["completed_trips"] == kpis["completed_trips"] and got["ranked_zones"] == kpis["ranked_zones"]
    assert {rec["zone_id"] for _, rec in panels["breakdown"]} == {132}
    series = jobs.operator_month_series(spark, sf001, borough="Eastbank").count()
    assert len(panels["series"]) == series
    top = [r["zone_id"] for r in jobs.top_zones(spark, sf001, borough="Eastbank").orderBy("position").collect()]
    assert [rec["zone_id"] for _, rec in sorted(panels["ranking"], key=lambda p: p[0])] == top
