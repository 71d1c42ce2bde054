"""Job entry points: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file per table (``listings.parquet``, the
request tables). These functions only wire readers to operators; the work is
in :mod:`staysight.operators` and :mod:`staysight.plans.pipelines`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import current as cur
from staysight.operators import comparisons, drift, history, listing_columns, pricing, profiles, reports
from staysight.sources.publish import publish_table, read_published
from staysight.sources.tables import load_listing_files, load_listings


# Part of the key of everything stored; raise it when stored tables or models of older code no longer fit.
STORE_VERSION = 7


def published(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as the newest version of the table at ``root`` and read it back."""
    publish_table(df, root)
    return read_published(df.sparkSession, root)


def listings_root(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, data_dir, "published", "listings")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published current listings of the raw table in ``data_dir``, published first if they are not yet."""
    root = listings_root(spark, data_dir)
    table = read_published(spark, root)
    return published(cur.prepare_listing_files(load_listing_files(spark, data_dir)), root) if table is None else table


def price_map_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_map_points(prepared(spark, data_dir))


def neighbourhood_listing_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.neighbourhood_listing_counts(prepared(spark, data_dir))


def listing_price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.listing_price_changes(load_listings(spark, data_dir))


def snapshot_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_coverage(load_listings(spark, data_dir))


def property_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.property_type_mix(prepared(spark, data_dir))


def amenity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amenity_summary(prepared(spark, data_dir))


def superhost_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.superhost_bookings(prepared(spark, data_dir))


def rating_band_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_band_bookings(prepared(spark, data_dir))


def new_listings_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_listings_by_year(prepared(spark, data_dir))


def verification_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.verification_effect(prepared(spark, data_dir))


def response_time_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.response_time_effect(prepared(spark, data_dir))


def price_band_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_availability(prepared(spark, data_dir))


def report_long_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_long_form(prepared(spark, data_dir))


def amenity_price_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amenity_price_premium(prepared(spark, data_dir))


def amenity_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.amenity_flags(prepared(spark, data_dir))


def listing_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.listing_occupancy(prepared(spark, data_dir))


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.holdout_split(prepared(spark, data_dir))


def above_median_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.above_median_labels(prepared(spark, data_dir))


def column_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_medians(prepared(spark, data_dir))


def distinct_category_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.distinct_category_values(prepared(spark, data_dir))


def yearly_new_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.yearly_new_listings(prepared(spark, data_dir))


def future_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.future_years(listing_columns.yearly_new_listings(prepared(spark, data_dir)))


def label_encode_response_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.label_encode_response_time(prepared(spark, data_dir))


def one_hot_room_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.one_hot_room_type(prepared(spark, data_dir))


def price_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.price_bands(prepared(spark, data_dir))


def rating_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_columns.rating_bands(prepared(spark, data_dir))


def neighbourhood_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.neighbourhood_profile(prepared(spark, data_dir))


def host_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.host_portfolio(prepared(spark, data_dir))


def neighbourhood_room_price_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.neighbourhood_room_price_rollup(prepared(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_price_quantiles(prepared(spark, data_dir))


def approx_column_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_column_medians(prepared(spark, data_dir))


def approx_distinct_hosts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_hosts(prepared(spark, data_dir))


def load_all_requests(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from staysight.sources.schemas import REQUEST_TABLES
    from staysight.sources.tables import load_requests

    return {t: load_requests(spark, data_dir, t) for t in REQUEST_TABLES}


def validate_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per distinct request; rejected ones are also stored in the request quarantine."""
    from staysight.operators.validate import validate_score_requests

    found = validate_score_requests(prepared(spark, data_dir), load_all_requests(spark, data_dir))
    verdicts = published(found, work_dir(spark, data_dir, "request_verdicts"))
    publish_table(verdicts.where(~F.col("accepted")).drop("accepted"), f"{quarantine_dir(spark, data_dir)}/requests")
    return verdicts


# ------------------------------------------------------------------ models


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Short hash of the listings table's path, size and modification time.

    Stored models and quarantine tables are kept per fingerprint, so new data
    never reuses a model fitted on old data.
    """
    import hashlib

    from staysight.sources.tables import table_path

    path = table_path(data_dir, "listings")
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    mtime = fs.getFileStatus(p).getModificationTime()
    text = f"{STORE_VERSION}|{path}|{summary.getLength()}|{mtime}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def model_store(spark: SparkSession, data_dir: str) -> str:
    from staysight.session import shared_work_dir

    return f"{shared_work_dir(spark)}/staysight/{input_fingerprint(spark, data_dir)}/models"


def quarantine_dir(spark: SparkSession, data_dir: str) -> str:
    from staysight.session import shared_work_dir

    return f"{shared_work_dir(spark)}/staysight/{input_fingerprint(spark, data_dir)}/quarantine"


def fitted_model(spark: SparkSession, data_dir: str, name: str, current: DataFrame | None = None):
    """The named model for this input: loaded from the store, or fitted once and stored."""
    from staysight.plans.pipelines import fit_or_load

    # The listings are not cached: a model reads few columns of the published files and keeps what it needs.
    return fit_or_load(name, prepared(spark, data_dir) if current is None else current, model_store(spark, data_dir))


def accepted_for(spark: SparkSession, data_dir: str, table: str, current: DataFrame) -> DataFrame:
    """Accepted requests of ``table`` with defaults applied; rejected ones go to the quarantine."""
    from staysight.operators import validate as v
    from staysight.sources.tables import load_requests

    checked = v.validate_requests(load_requests(spark, data_dir, table), table, v.category_table(current))
    publish_table(v.rejected_requests(checked, table), f"{quarantine_dir(spark, data_dir)}/{table}")
    return v.accepted_requests(checked)


def _predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from staysight.plans.pipelines import REQUEST_TABLE_OF

    current = prepared(spark, data_dir)
    model = fitted_model(spark, data_dir, name, current)
    return model.score(accepted_for(spark, data_dir, REQUEST_TABLE_OF[name], current))


def predict_property_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "property_type")


def predict_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "price")


def predict_superhost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "superhost")


def predict_booking_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "booking_rate")


def predict_verification_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "verification")


def predict_response_time_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "response_time")


def predict_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "availability")


def forecast_new_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.models.forecast import forecast_new_listings

    return forecast_new_listings(listing_columns.yearly_new_listings(prepared(spark, data_dir)))


def scaled_booking_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.plans.pipelines import BookingRateModel, NumericPrep, split

    current = prepared(spark, data_dir)
    model = BookingRateModel()
    model.prep = NumericPrep(model.features).fit(split(current)[0])
    return model.scaled(current, ["id"])


def assemble_price_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.plans.pipelines import NumericPrep, PriceModel, split
    from staysight.models.prep import sorted_labels

    current = PriceModel.with_flags(prepared(spark, data_dir))
    train, _ = split(current.where("price IS NOT NULL"))
    model = PriceModel()
    model.prep = NumericPrep(model.numeric).fit(train, scale=False)
    model.room_types = sorted_labels(train, "room_type")
    model.neighbourhoods = sorted_labels(train, "neighbourhood_cleansed")
    return current.select("id", model.feature_array().alias("features"))


def booking_rate_holdout_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.plans.pipelines import BookingRateModel

    current = prepared(spark, data_dir)
    return BookingRateModel().fit(current).holdout_predictions(current)


def approx_nearest_booking_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.models.neighbours import cell_knn_regress
    from staysight.plans.pipelines import BookingRateModel

    current = prepared(spark, data_dir)
    model = BookingRateModel().fit(current)
    reqs = model.scaled(accepted_for(spark, data_dir, "booking_rate_requests", current), ["request_id"])
    preds = cell_knn_regress(model.training, reqs, model.features, "booking_rate", k=model.k)
    return preds.select("request_id", F.col("prediction").alias("predicted_booking_rate"))


def soft_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout listings with the property-type ensemble's voted type and its mean probability."""
    from staysight.plans.pipelines import split

    current = prepared(spark, data_dir)
    model = fitted_model(spark, data_dir, "property_type", current)
    _, holdout = split(current.where("property_type IS NOT NULL"))
    return model.predict(holdout).select("id", "property_type", "predicted_property_type", "confidence")


def model_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.plans.pipelines import fit_or_load_all

    current = prepared(spark, data_dir)
    rows = [r for _, found in fit_or_load_all(current, model_store(spark, data_dir), measure=True).values() for r in found]
    order = [
        "property_type", "price", "superhost", "booking_rate", "verification_reviews",
        "verification_occupancy", "response_availability", "response_reviews", "availability",
    ]
    rows.sort(key=lambda r: order.index(r["model"]))
    return spark.createDataFrame(
        [(r["model"], r["metric"], float(r["value"]), float(r["baseline"]), int(r["holdout_rows"])) for r in rows],
        "model string, metric string, value double, baseline double, holdout_rows bigint",
    )


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) every model for this input and list where each is stored."""
    from staysight.plans.pipelines import fit_or_load_all

    current = prepared(spark, data_dir)
    store = model_store(spark, data_dir)
    models = fit_or_load_all(current, store)
    return spark.createDataFrame([(n, f"{store}/{n}") for n in models], "model string, path string")


# ------------------------------------------------------- stored outputs


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    from staysight.session import shared_work_dir

    return "/".join([shared_work_dir(spark), "staysight", input_fingerprint(spark, data_dir), *parts])


def publish_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare current listings, publish them as a new complete version, and read that back."""
    return published(cur.prepare_listing_files(load_listing_files(spark, data_dir)), listings_root(spark, data_dir))


def quarantine_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish whole raw rows breaking a format rule, with reasons, as the quarantine table; list them."""
    path = work_dir(spark, data_dir, "quarantine", "listings")
    return published(cur.failing_listings(load_listings(spark, data_dir)), path).select("id", "scrape_id", "reasons")


def upsert_listing_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.plans.snapshots import upsert_scrapes

    return upsert_scrapes(spark, load_listings(spark, data_dir), work_dir(spark, data_dir, "snapshots"))


def query_listings_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example of caller SQL with a bound value: property types in a neighbourhood with an apostrophe."""
    from staysight.plans.sql_access import PROPERTY_TYPES_IN_NEIGHBOURHOOD, query_listings

    prepared(spark, data_dir)
    return query_listings(
        spark, listings_root(spark, data_dir), PROPERTY_TYPES_IN_NEIGHBOURHOOD, {"neighbourhood": "Miller's Wharf"}
    )


def refresh_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.plans.refresh import refresh_dashboard

    out = work_dir(spark, data_dir, "dashboard")
    return refresh_dashboard(
        spark, load_listings(spark, data_dir), load_all_requests(spark, data_dir), out, model_store(spark, data_dir)
    )


def price_band_occupancy_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_band_occupancy_trend(load_listings(spark, data_dir))


def neighbourhood_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.neighbourhood_price_index(load_listings(spark, data_dir))


def host_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.host_churn(load_listings(spark, data_dir))


def host_listing_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.host_listing_growth(load_listings(spark, data_dir))


def extreme_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.extreme_prices(prepared(spark, data_dir))


def amenity_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.amenity_gaps(prepared(spark, data_dir))


def comparable_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.comparable_prices(prepared(spark, data_dir))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from staysight.models.forecast import forecast_backtest

    return forecast_backtest(listing_columns.yearly_new_listings(prepared(spark, data_dir)))


def neighbourhood_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports of every neighbourhood, each in its own folder, and read them back."""
    found = reports.neighbourhood_reports(prepared(spark, data_dir))
    root = work_dir(spark, data_dir, "published", "neighbourhood_reports")
    publish_table(found.repartition("neighbourhood_cleansed"), root, partition_by=["neighbourhood_cleansed"])
    return read_published(spark, root, found.schema).select(*found.columns)


def retrain_after_scrape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scrapes: refit the price model after each and keep the better one."""
    from staysight.plans.retrain import retrain_after_scrapes

    store = work_dir(spark, data_dir, "retrained", uuid.uuid4().hex)
    return retrain_after_scrapes(load_listings(spark, data_dir), store)


def price_map_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the map tiles with a folder per zoom level, and read them back."""
    found = pricing.price_map_tiles(prepared(spark, data_dir))
    root = work_dir(spark, data_dir, "published", "price_map_tiles")
    publish_table(found.hint("rebalance", F.col("zoom")), root, partition_by=["zoom"])
    return read_published(spark, root, found.schema).select(*found.columns)


def price_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_response(load_listings(spark, data_dir))


def request_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.request_drift(prepared(spark, data_dir), load_all_requests(spark, data_dir))


def suggest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = prepared(spark, data_dir)
    return pricing.suggest_prices(current, fitted_model(spark, data_dir, "availability", current))
