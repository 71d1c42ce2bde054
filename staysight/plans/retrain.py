"""Refit a model after each scrape and keep whichever of the new and the stored one does better.

Both are measured on the same held-out listings of the newest state. A promoted model is stored together with
its quality; otherwise the stored one stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions.columns import in_holdout
from staysight.functions.scoring import median_absolute_error
from staysight.operators.current import latest_per_id, prepare_listings
from staysight.plans.pipelines import MODELS, PriceModel, write_quality
from staysight.sources.publish import stored_step
from staysight.sources.schemas import LISTING_COLUMNS

# Per model: target, prediction and metric. A few absurd prices would swamp squared errors.
MEASURES = {
    "price": ("price", "predicted_price", "median_absolute_error"),
    "property_type": ("property_type", "predicted_property_type", "accuracy"),
}
RESULT = ("scrape_id bigint, model string, metric string, training_rows bigint, holdout_rows bigint, "
          "candidate_quality double, stored_quality double, promoted boolean")


def measured(model, name: str, holdout: DataFrame) -> float | None:
    target, prediction, metric = MEASURES[name]
    scored = model.predict(PriceModel.with_flags(holdout) if name == "price" else holdout)
    if metric == "accuracy":
        return scored.agg(F.avg((F.col(target) == F.col(prediction)).cast("double"))).first()[0]
    return median_absolute_error(scored, F.col(target), F.col(prediction))


def is_better(candidate: float | None, stored: float | None, metric: str) -> bool:
    if candidate is None or stored is None:
        return False
    return candidate > stored if metric == "accuracy" else candidate < stored


def retrain_after_scrapes(raw: DataFrame, store: str, name: str = "price", new_model=None) -> DataFrame:
    """One row per scrape, in order: both models' quality on its held-out listings and which was kept.

    After a scrape the state of a listing is its latest row so far, whatever the landing order; each scrape is merged
    into the stored state of the one before. Promoted models
    are stored below ``store`` in a folder named after their scrape.
    """
    spark = raw.sparkSession
    target, _, metric = MEASURES[name]
    latest, stored, rows = None, None, []
    for (scrape,) in raw.select("scrape_id").distinct().orderBy("scrape_id").collect():
        seen = raw.select(*LISTING_COLUMNS).where(F.col("scrape_id") == scrape)
        latest = stored_step(latest_per_id(latest.unionByName(seen) if latest else seen), "latest-so-far")
        state = stored_step(prepare_listings(latest), "listings-so-far")
        labelled = state.where(F.col(target).isNotNull())
        counts = labelled.agg(F.count_if(~in_holdout("id")), F.count_if(in_holdout("id"))).first()
        candidate = (new_model or MODELS[name])().fit(state)
        holdout = labelled.where(in_holdout("id"))
        quality = measured(candidate, name, holdout)
        before = measured(stored, name, holdout) if stored else None
        promoted = stored is None or is_better(quality, before, metric)
        if promoted:
            path = f"{store.rstrip('/')}/{name}-{scrape}"
            candidate.save(path)
            write_quality(path, [{"model": name, "metric": metric, "value": quality, "holdout_rows": counts[1]}], spark)
            stored = candidate
        rows.append((scrape, name, metric, counts[0], counts[1], quality, before, promoted))
    return spark.createDataFrame(rows, RESULT)
