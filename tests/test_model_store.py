"""Every pipeline model survives save and load with identical predictions (small sizes for speed)."""

from __future__ import annotations

import math
import os

import pytest

from listing_helpers import sf_dir
from staysight.plans import jobs, pipelines
from staysight.plans.pipelines import (
    AvailabilityModel,
    BookingRateModel,
    PriceModel,
    PropertyTypeModel,
    ResponseTimeModel,
    SuperhostModel,
    VerificationModel,
)

SMALL = {
    "property_type": lambda: PropertyTypeModel(trees=5, rounds=3, mlp_rounds=3),
    "price": lambda: PriceModel(trees=5),
    "superhost": SuperhostModel,
    "booking_rate": BookingRateModel,
    "verification": VerificationModel,
    "response_time": lambda: ResponseTimeModel(rounds=5),
    "availability": lambda: AvailabilityModel(rounds=5),
}


def test_quality_is_measured_when_a_model_is_fitted_and_kept_beside_it(spark, scratch, monkeypatch):
    current = jobs.prepared(spark, sf_dir("sf0.001"))
    monkeypatch.setitem(pipelines.MODELS, "price", type("SmallPriceModel", (PriceModel,), {
        "__init__": lambda self: PriceModel.__init__(self, trees=3, depth=3)}))
    model = pipelines.fit_or_load("price", current, scratch)
    assert os.path.exists(os.path.join(scratch, "price", "quality"))
    measured = model.quality(current)
    monkeypatch.setattr(PriceModel, "quality", None)  # from here on it must come from the store
    [kept] = pipelines.holdout_quality("price", model, current, scratch)
    assert kept["metric"] == "median_absolute_error" and math.isclose(kept["value"], measured["value"])
