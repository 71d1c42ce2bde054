"""Physical plans: pruned scans, pushed filters, no Python in reports, no global window over rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from listing_helpers import listings_df, sf_dir
from staysight.operators.current import current_listings, newest_in_files, prepare_listing_files, prepare_listings
from staysight.plans import jobs, pipelines
from staysight.sources.tables import load_listings, read_listing_files, read_listings


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    "property_type_mix", "amenity_summary", "superhost_bookings", "rating_band_bookings", "new_listings_by_year",
    "verification_effect", "response_time_effect", "price_band_availability", "neighbourhood_profile",
    "host_portfolio", "neighbourhood_room_price_rollup", "listing_price_changes", "snapshot_coverage",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, sf_dir("sf0.001")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "PythonUDF" not in text


def test_report_scans_only_the_columns_it_uses(spark):
    text = plan_text(jobs.property_type_mix_job(spark, sf_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("amenities" not in s and "name:" not in s for s in schemas)


def test_reports_scan_only_the_published_table_with_the_filter_pushed_down(spark):
    text = plan_text(jobs.property_type_mix_job(spark, sf_dir("sf0.001")))
    scans = [line for line in text.splitlines() if line.startswith("Location")]
    assert len(scans) == 1 and "/published/listings/" in scans[0]
    assert "EqualTo(neighbourhood_cleansed,Harbourgate)" in text and "Join" not in text


def test_latest_rows_take_one_scan_and_one_shuffle(spark):
    text = plan_text(current_listings(load_listings(spark, sf_dir("sf0.001"))))
    assert len([line for line in text.splitlines() if line.startswith("Location")]) == 1
    assert len([line for line in text.splitlines() if "hashpartitioning" in line]) == 1
    assert "Join" not in text


def test_price_changes_shuffle_raw_rows_once(spark):
    text = plan_text(jobs.listing_price_changes_job(spark, sf_dir("sf0.001")))
    assert len([line for line in text.splitlines() if "hashpartitioning" in line]) == 1


def test_portfolio_growth_does_not_shuffle_raw_rows_by_scrape(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")  # as if the raw table were large
    try:
        text = plan_text(jobs.host_listing_growth_job(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in text and "hashpartitioning(scrape_id" not in text


def test_listing_files_are_prepared_without_sorting_whole_rows(spark, scratch):
    seen = [{"id": i % 90, "scrape_id": i // 90, "price": float(i), "neighbourhood_cleansed": "ab"[i % 2]} for i in range(270)]
    listings_df(spark, seen + seen[200:220]).repartition(3).write.parquet(f"{scratch}/listings")
    files = read_listing_files(spark, f"{scratch}/listings")
    text = plan_text(newest_in_files(files))
    assert "amenities" in text and "Exchange hashpartitioning" not in text and "Window" not in text and "Sort" not in text
    found = prepare_listing_files(files)
    expected = prepare_listings(read_listings(spark, f"{scratch}/listings"))
    assert found.count() == 90 and found.schema == expected.schema
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_fit_does_not_cache_whole_listings(spark, monkeypatch):
    monkeypatch.setattr(pipelines, "fit_or_load", lambda name, current, store: current.is_cached)
    assert jobs.fitted_model(spark, sf_dir("sf0.001"), "verification") is False
