"""Edge cases of preparation, bands, flags and encodings on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from listing_helpers import listings_df
from staysight.functions.columns import amenity_flag_columns, amenity_match, booking_rate, decode_flag, in_holdout, price_band, rating_band
from staysight.operators.current import prepare_listings, quarantine_bad_listings


def test_flags_decode_case_sensitively(spark):
    df = spark.createDataFrame([("t",), ("f",), ("T",), (None,), ("",)], "x string")
    assert [r[0] for r in df.select(decode_flag("x")).collect()] == [1, 0, None, None, None]


def test_booking_rate_is_zero_when_undefined(spark):
    df = spark.createDataFrame([(10, 0), (10, None), (None, 100), (50, 100), (400, 100)], "r int, a int")
    got = [r[0] for r in df.select(booking_rate("r", F.nullif(F.col("a"), F.lit(0)))).collect()]
    assert got == [0.0, 0.0, 0.0, 0.5, 4.0]


def test_amenity_matching_differs_by_case_rule(spark):
    df = spark.createDataFrame([('["Dishwasher", "Hair dryer", "Pool table"]',), ('["wifi"]',), (None,)], "a string")
    flags = df.select(*amenity_flag_columns("a")).collect()
    # Case-sensitive: "Dishwasher" holds "washer", not "Washer"; "Pool table" holds "Pool".
    assert (flags[0]["has_washer"], flags[0]["has_dryer"], flags[0]["has_pool"]) == (0, 0, 1)
    assert flags[1]["has_wifi"] == 0 and flags[2]["has_wifi"] == 0
    loose = df.select(amenity_match("a", "Wifi").alias("w"), amenity_match("a", "Washer").alias("x")).collect()
    assert [r["w"] for r in loose] == [0, 1, 0] and loose[0]["x"] == 1


def test_price_bands_keep_the_report_gaps(spark):
    prices = [49.99, 50.0, 100.0, 100.5, 101.0, 150.5, 200.0, 200.01, None]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [r[0] for r in df.select(price_band("p")).collect()]
    assert got == ["0-50", "50-100", "50-100", "200+", "101-150", "200+", "151-200", "200+", "200+"]
    gapless = [r[0] for r in df.select(price_band("p", contiguous=True)).collect()]
    assert gapless == ["0-50", "50-100", "50-100", "101-150", "101-150", "151-200", "151-200", "200+", None]


def test_rating_bands_leave_gaps_null(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 4.9, 20.5, 21.0, 100.0, 101.0]], "v double")
    got = [r[0] for r in df.select(rating_band("v")).collect()]
    assert got == ["0-20", "0-20", None, "21-40", "81-100", None]


def test_prepare_keeps_latest_scrape_and_counts_neighbourhoods(spark):
    raw = listings_df(spark, [
        {"id": 1, "scrape_id": 1, "price": 10.0, "neighbourhood_cleansed": "a"},
        {"id": 1, "scrape_id": 2, "price": 20.0, "neighbourhood_cleansed": "a"},
        {"id": 1, "scrape_id": 2, "price": 20.0, "neighbourhood_cleansed": "a"},  # exact copy
        {"id": 2, "scrape_id": 1, "neighbourhood_cleansed": "a"},
        {"id": 3, "scrape_id": 1, "neighbourhood_cleansed": "b", "availability_365": 0},
        {"id": 4, "scrape_id": 1, "neighbourhood_cleansed": None, "host_since": "2019/03/01"},
        {"id": 5, "scrape_id": 1, "neighbourhood_cleansed": "N/A", "host_is_superhost": "T"},
    ])
    rows = {r["id"]: r for r in prepare_listings(raw).collect()}
    assert len(rows) == 5 and rows[1]["price"] == 20.0
    assert rows[1]["listing_count"] == 2 and rows[3]["listing_count"] == 1
    assert rows[4]["listing_count"] is None and rows[5]["neighbourhood_cleansed"] is None
    assert rows[3]["availability_365"] is None and rows[3]["availability_365_raw"] == 0
    assert rows[3]["booking_rate"] == 0.0
    assert rows[4]["host_since"] is None and rows[5]["host_is_superhost"] is None


def test_quarantine_lists_every_reason_once(spark):
    raw = listings_df(spark, [
        {"id": 1, "host_is_superhost": "T", "price": -1.0, "review_scores_value": 87.0},
        {"id": 1, "host_is_superhost": "T", "price": -1.0, "review_scores_value": 87.0},
        {"id": 2, "host_since": "", "last_scraped": None, "availability_30": 31},
        {"id": 3},
    ])
    got = {r["id"]: r["reasons"] for r in quarantine_bad_listings(raw).collect()}
    assert got == {1: ["flag", "price", "review_score"], 2: ["availability", "host_since", "last_scraped"]}


def test_holdout_is_stable_under_repartitioning(spark):
    ids = spark.range(0, 5000)
    a = {r[0] for r in ids.where(in_holdout("id")).collect()}
    b = {r[0] for r in ids.repartition(7).where(in_holdout("id")).collect()}
    assert a == b and 800 < len(a) < 1200
