"""Merchant clusters, the category model, forecasts and anomaly flags.
Descriptors and amounts below are made up for the test."""

import datetime as dt
from cardspend.plans import jobs
from cardspend.plans.load import prepared


def test_forecast_and_clusters_run_over_the_tables(spark, small_dir):
    forecast = jobs.spend_forecast(spark, small_dir).collect()
    names = {r.holder_name for r in jobs.holder_comparison(spark, small_dir).collect()}
    assert {r.holder_name for r in forecast} <= names and all(r.moving_average >= 0 for r in forecast)
    clusters = jobs.merchant_name_clusters(spark, small_dir)
    assert clusters.count() == prepared(spark, small_dir).star.dim_merchant.count()


def brute_force_forecast(history):
    """Moving average of the last three months and a least-squares line
    over the last six, months without purchases counted as zero."""
    months = sorted(history)
    first, last = months[0], months[-1]
    series = [(m, history.get(m, 0.0)) for m in range(first, last + 1)]
    avg3 = sum(v for m, v in series if m > last - 3) / len([1 for m, _ in series if m > last - 3])
    recent = [(m, v) for m, v in series if m > last - 6]
    n = len(recent)
    mx = sum(m for m, _ in recent) / n
    my = sum(v for _, v in recent) / n
    sxx = sum((m - mx) ** 2 for m, _ in recent)
    if sxx == 0:
        trend = avg3
    else:
        slope = sum((m - mx) * (v - my) for m, v in recent) / sxx
        trend = max(0.0, my + slope * (last + 1 - mx))
    return last + 1, round(avg3, 2), round(trend, 2), len(series)
