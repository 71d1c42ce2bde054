"""Declared schemas of the listings table and the scoring-request tables."""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("scrape_id", T.LongType()),
        T.StructField("last_scraped", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_since", T.StringType()),
        T.StructField("host_response_time", T.StringType()),
        T.StructField("host_is_superhost", T.StringType()),
        T.StructField("host_identity_verified", T.StringType()),
        T.StructField("neighbourhood_cleansed", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("beds", T.DoubleType()),
        T.StructField("amenities", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("availability_30", T.IntegerType()),
        T.StructField("availability_365", T.IntegerType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("review_scores_accuracy", T.DoubleType()),
        T.StructField("review_scores_cleanliness", T.DoubleType()),
        T.StructField("review_scores_checkin", T.DoubleType()),
        T.StructField("review_scores_communication", T.DoubleType()),
        T.StructField("review_scores_location", T.DoubleType()),
        T.StructField("review_scores_value", T.DoubleType()),
        T.StructField("instant_bookable", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]
TEXT_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
FLAG_COLUMNS = ["host_is_superhost", "host_identity_verified", "instant_bookable"]
REVIEW_SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]

_REQ_PREFIX = [
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
]


def _request(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(_REQ_PREFIX + [T.StructField(n, t) for n, t in fields])


_D, _I, _S = T.DoubleType(), T.IntegerType(), T.StringType()

REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "property_type_requests": _request(
        ("price", _D), ("accommodates", _I), ("bedrooms", _D), ("bathrooms", _D),
        ("review_scores_rating", _D), ("neighbourhood_cleansed", _S),
    ),
    "price_requests": _request(
        ("room_type", _S), ("neighbourhood_cleansed", _S), ("accommodates", _I),
        ("bathrooms", _D), ("bedrooms", _D), ("beds", _D),
        ("has_wifi", _I), ("has_pool", _I), ("has_kitchen", _I), ("has_heating", _I),
        ("has_washer", _I), ("has_dryer", _I), ("has_long_term_stays", _I),
        ("has_air_conditioning", _I),
    ),
    "superhost_requests": _request(
        *[(c, _D) for c in REVIEW_SCORE_COLUMNS], ("number_of_reviews", _I), ("instant_bookable", _I),
    ),
    "booking_rate_requests": _request(
        ("price", _D), ("review_scores_rating", _D), ("host_is_superhost", _I),
        ("instant_bookable", _I), ("accommodates", _I), ("bedrooms", _D), ("bathrooms", _D),
        ("number_of_reviews", _I),
    ),
    "verification_requests": _request(
        ("host_identity_verified", _I), ("price", _D), ("bedrooms", _D), ("bathrooms", _D),
        ("accommodates", _I),
    ),
    "response_time_requests": _request(
        ("host_response_time", _S), ("price", _D), ("accommodates", _I), ("review_scores_rating", _D),
    ),
    "availability_requests": _request(
        ("price", _D), ("accommodates", _I), ("review_scores_rating", _D),
        ("host_is_superhost", _I), ("room_type", _S),
    ),
}

REQUEST_TABLES = list(REQUEST_SCHEMAS)
