"""The sketch-based queries meet their stated error bounds."""

from __future__ import annotations

import bisect

from listing_helpers import duck_rows, sf_dir
from staysight.operators.current import CURRENT_LISTINGS_SQL
from staysight.plans import jobs


def _values(sql: str, folder: str) -> dict:
    out: dict = {}
    for key, value in duck_rows(sql, folder)[1]:
        out.setdefault(key, []).append(value)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(sorted_values: list[float], value: float, q: float) -> bool:
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value) + 1, bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


def test_price_quartiles_are_prices_within_rank_bound(spark):
    folder = sf_dir("sf0.01")
    prices = _values(
        f"WITH current AS ({CURRENT_LISTINGS_SQL}) SELECT neighbourhood_cleansed, price FROM current WHERE price IS NOT NULL",
        folder,
    )
    for r in jobs.approx_price_quantiles_job(spark, folder).collect():
        vals = prices.get(r["neighbourhood_cleansed"], [])
        assert r["priced_listings"] == len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert _rank_ok(vals, v, q)
        assert r["p25"] <= r["p50"] <= r["p75"]


def test_column_median_estimates_within_rank_bound(spark):
    folder = sf_dir("sf0.01")
    for r in jobs.approx_column_medians_job(spark, folder).collect():
        c = r["column_name"]
        vals = _values(
            f"WITH current AS ({CURRENT_LISTINGS_SQL}) SELECT 'x', CAST({c} AS DOUBLE) FROM current WHERE {c} IS NOT NULL",
            folder,
        )["x"]
        assert r["non_null"] == len(vals) and _rank_ok(vals, r["median"], 0.5)


def test_distinct_host_estimates_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    _, exact = duck_rows(
        f"WITH current AS ({CURRENT_LISTINGS_SQL}) SELECT neighbourhood_cleansed, count(*), count(DISTINCT host_id) "
        "FROM current GROUP BY 1",
        folder,
    )
    truth = {k: (n, h) for k, n, h in exact}
    for r in jobs.approx_distinct_hosts_job(spark, folder).collect():
        n, h = truth[r["neighbourhood_cleansed"]]
        assert r["listings"] == n and r["hosts_estimate"] <= n
        assert abs(r["hosts_estimate"] - h) <= 0.05 * h
