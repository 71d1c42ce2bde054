"""The full refresh stores every output; its models are kept small for speed."""

from __future__ import annotations

import functools
import threading

import pytest

from listing_helpers import sf_dir
from staysight.plans import jobs, pipelines

SMALL = {
    "property_type": {"trees": 3, "rounds": 2, "mlp_rounds": 2},
    "price": {"trees": 3},
    "response_time": {"rounds": 2},
    "availability": {"rounds": 2},
}


def small(model: type, settings: dict) -> type:
    return type(model.__name__, (model,), {"__init__": functools.partialmethod(model.__init__, **settings)})


@pytest.mark.parametrize("run", ["train_models", "model_quality_report", "refresh_dashboard"])
def test_models_are_fitted_side_by_side(spark, scratch, monkeypatch, run):
    both = threading.Barrier(2)

    class Meeting:
        """Its fit ends only while another model is fitted too."""

        def fit(self, current):
            both.wait(60)
            return self

        def save(self, path):
            pipelines._write_meta(path, {}, spark)

        def score(self, requests):
            return requests.select("request_id")

        def quality(self, current):
            return {"model": "price", "metric": "rmse", "value": 1.0, "baseline": 2.0, "holdout_rows": 3}

    monkeypatch.setattr(pipelines, "MODELS", {"price": Meeting, "superhost": Meeting})
    monkeypatch.setattr(jobs, "model_store", lambda *_: f"{scratch}/models")
    found = getattr(jobs, f"{run}_job")(spark, sf_dir("sf0.001")).collect()
    if run == "refresh_dashboard":
        assert {"predictions/price", "predictions/superhost"} <= {r["output"] for r in found}
    else:
        assert len(found) == 2
