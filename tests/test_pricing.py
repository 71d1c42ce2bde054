"""Price response against a plain least-squares fit, and suggested prices against every candidate."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_helpers import listings_df
from staysight.operators import comparisons
from staysight.operators.pricing import price_response, suggest_prices


def fitted_slope(rows: list[dict]) -> float:
    """All constants at once: one column per listing and scrape, one for the price."""
    ids, scrapes = sorted({r["id"] for r in rows}), sorted({r["scrape_id"] for r in rows})
    x = np.array([[r["id"] == i for i in ids] + [r["scrape_id"] == s for s in scrapes] + [math.log(r["price"])] for r in rows], float)
    return np.linalg.lstsq(x, np.array([30 - r["availability_30"] for r in rows], float), rcond=None)[0][-1]


def test_price_response_is_the_least_squares_fit(spark):
    draw = random.Random(3)
    rows = [{"id": i, "scrape_id": s, "price": draw.uniform(20, 300), "availability_30": draw.randint(0, 30),
             "neighbourhood_cleansed": "ab"[i % 2]} for i in range(30) for s in range(1, 6) if draw.random() < 0.7]
    kept = [r for r in rows if sum(o["id"] == r["id"] for o in rows) > 1]
    # Neither of these takes part: one row only, no price, or prices that all moved alike.
    odd = [{"id": 90, "scrape_id": 1, "neighbourhood_cleansed": "a"}, {"id": 91, "scrape_id": 1, "price": None},
           *[{"id": i, "scrape_id": s, "price": 10.0 * i * s, "neighbourhood_cleansed": "alike"} for i in (92, 93) for s in (1, 2)]]
    found = {r["neighbourhood_cleansed"]: r for r in price_response(listings_df(spark, rows + rows[:9] + odd)).collect()}
    assert found.keys() == {"a", "b", "alike"} and found["alike"]["nights_per_10_percent"] is None
    for name in "ab":
        own = [r for r in kept if r["neighbourhood_cleansed"] == name]
        assert found[name]["observations"] == len(own) and found[name]["listings"] == len({r["id"] for r in own})
        assert found[name]["nights_per_10_percent"] == pytest.approx(fitted_slope(own) * math.log(1.1), rel=1e-6)


class StepModel:
    """Made up: guests stop booking above 120 a night."""

    def predict(self, df):
        return df.withColumn("predicted_availability_365", F.when(F.col("price") > 120, 355.0).otherwise(165.0))


def test_suggested_prices_have_the_highest_income(spark):
    current = listings_df(spark, [{"id": 1, "price": 100.0}, {"id": 2, "price": 200.0}, {"id": 3, "price": 0.0}, {"id": 4, "price": None}])
    found = {r["id"]: tuple(r)[1:] for r in suggest_prices(current, StepModel()).collect()}
    assert found.keys() == {1, 2}
    assert found[1] == pytest.approx((100.0, 120.0, 20000.0, 24000.0)) and found[2] == pytest.approx((200.0, 120.0, 2000.0, 24000.0))


def test_search_for_comparable_prices_widens_in_small_steps(spark, monkeypatch):
    reaches, search = [], comparisons.nearest_within
    monkeypatch.setattr(comparisons, "nearest_within", lambda *args: reaches.append(args[3]) or search(*args))
    rows = [(i, "Private room", 2, 10 + i * 0.00025, 20.0, 50.0 * i) for i in (1, 2, 3)]  # 28 m apart
    current = spark.createDataFrame(rows, "id long, room_type string, accommodates int, latitude double, longitude double, price double")
    found = {r.id: r for r in comparisons.comparable_prices(current, neighbours=1).collect()}
    assert reaches == [16, 32]
    assert {i: r.comparable_price for i, r in found.items()} == {1: 100.0, 2: 50.0, 3: 100.0}
