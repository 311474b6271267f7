"""Expected rows written by hand for the limits of windows, texts and chains."""

import datetime as dt

from opslens.operators import latency, skew, versions
from opslens.plans import documents

START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def test_probes_exactly_one_gap_apart_are_two_spans(spark):
    alerting = spark.createDataFrame(
        [("q", START + dt.timedelta(minutes=m), 2000) for m in (0, 4, 9)], "query_name string, sampled_at timestamp, latency_ms long"
    )
    found = latency.spans_of(alerting, 5).orderBy("span_start").collect()
    assert [r["probes"] for r in found] == [2, 1]
    assert found[0]["span_end"] - found[0]["span_start"] == dt.timedelta(minutes=9)


def test_churn_hits_every_rank_of_its_windows(spark):
    orders = spark.range(1, 13).selectExpr("id as order_id", "7 as tenant_id")
    ranks = versions.ranked_tenant_orders(orders, 7, versions.churn_offsets(1, 2, 6), 10)
    assert sorted(r["rn"] for r in ranks.collect()) == list(range(1, 11))


def test_rare_values_can_be_asked_for(spark):
    lines = spark.range(4000).selectExpr("case when id < 8 then 1 else id + 10 end as sku_id")
    assert 1 in {r["sku_id"] for r in skew.heavy_hitter_skus(lines, min_share=0.001).collect()}


def test_a_plan_is_one_json_object(spark):
    texts = ['{"version":"1"}', ' {"version":"1"}\n', '{"version":"1"} {"version":"2"}', '{"version":"1"},{"version":"2"}', '{"version":"1"} x}', "[1]", "", None]
    plans = spark.createDataFrame([(k, "p", t) for k, t in enumerate(texts)], "plan_id long, path string, doc string")
    assert {r["plan_id"] for r in documents.read_plans(plans).where("parsed").collect()} == {0, 1}


def test_window_times_may_leave_out_seconds_and_offset_minutes(spark):
    texts = ["2026-03-02T10:00Z/2026-03-02T19:00:00+08", "2026-03-02T10:00:00+0000/2026-03-02T11:00:00.5Z", "2026-03-02T10:00/2026-03-02T11:00Z"]
    found = documents.with_window_bounds(spark.createDataFrame([(t,) for t in texts], "window string"))
    minutes = found.selectExpr("(unix_micros(window_end) - unix_micros(window_start)) div 60000000 as m").collect()
    assert [r["m"] for r in minutes] == [60, 60, None]


def test_metrics_may_start_with_digits_or_be_in_any_language(spark):
    rules = spark.createDataFrame([("5xx rate > 3%",), ("延迟 >= 2 s",), ("operator stops it",)], "rule string")
    found = [(r["kind"], r["metric"], r["op"], r["threshold"]) for r in documents.rules_of(rules).collect()]
    assert found == [("threshold", "5xx rate", ">", 3.0), ("threshold", "延迟", ">=", 2.0), ("event", None, None, None)]
