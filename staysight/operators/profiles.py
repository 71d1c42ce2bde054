"""Group profiles, medians, category lists and sketches over current listings.

Exact medians use Spark's ``median`` (interpolated percentile), which keeps a
value -> count map per group and merges partial maps, so a hot group is
pre-aggregated on every partition. The ``approx_*`` variants use
``percentile_approx`` and ``approx_count_distinct`` (HyperLogLog++), whose
state is a fixed-size sketch regardless of data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions.columns import booked_nights
from staysight.operators.current import CURRENT_LISTINGS_SQL

# Numeric columns the models impute or label with.
MEDIAN_COLUMNS = (
    "price",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "beds",
    "number_of_reviews",
    "availability_365",
    "review_scores_rating",
)

CATEGORY_COLUMNS = ("neighbourhood_cleansed", "room_type", "host_response_time")


def neighbourhood_listing_counts(current: DataFrame) -> DataFrame:
    """Current listings per neighbourhood (the ``listing_count`` each listing carries)."""
    return (
        current.where(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy("neighbourhood_cleansed")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def neighbourhood_profile(current: DataFrame) -> DataFrame:
    """Per neighbourhood: listings, distinct hosts, price, superhost share, rating, bookings, instant share."""
    return current.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("host_id").alias("hosts"),
        F.avg("price").alias("avg_price"),
        F.avg(F.col("host_is_superhost").cast("double")).alias("superhost_share"),
        F.avg("review_scores_rating").alias("avg_rating"),
        F.avg(booked_nights()).alias("avg_bookings_30"),
        F.avg(F.col("instant_bookable").cast("double")).alias("instant_share"),
    )


def host_portfolio(current: DataFrame) -> DataFrame:
    """Per host: listings, neighbourhoods, average price, total reviews, superhost listings.

    Two professional hosts hold several percent of all listings; the plain
    aggregates are combined map-side, and the distinct count is planned as a
    two-step aggregation keyed first by (host, neighbourhood).
    """
    return current.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("neighbourhood_cleansed").alias("neighbourhoods"),
        F.avg("price").alias("avg_price"),
        F.sum("number_of_reviews").cast("long").alias("total_reviews"),
        F.count(F.when(F.col("host_is_superhost") == 1, 1)).alias("superhost_listings"),
    )


def neighbourhood_room_price_rollup(current: DataFrame) -> DataFrame:
    """Listings, mean and exact median price by neighbourhood and room type, with subtotals."""
    g = F.grouping_id("neighbourhood_cleansed", "room_type")
    return (
        current.rollup("neighbourhood_cleansed", "room_type")
        .agg(
            g.alias("_g"),
            F.count(F.lit(1)).alias("listings"),
            F.avg("price").alias("avg_price"),
            F.median("price").cast("double").alias("median_price"),
        )
        .select(
            F.when(F.col("_g") == 0, "neighbourhood_room")
            .when(F.col("_g") == 1, "neighbourhood")
            .otherwise("all")
            .alias("level"),
            "neighbourhood_cleansed",
            "room_type",
            "listings",
            "avg_price",
            "median_price",
        )
    )


def _per_column_rows(wide: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{c}").alias(f) for f in fields])
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def column_medians(current: DataFrame, columns: Sequence[str] = MEDIAN_COLUMNS) -> DataFrame:
    """Exact interpolated median and non-NULL count of each column, in one aggregation."""
    aggs = []
    for c in columns:
        aggs += [
            F.median(F.col(c).cast("double")).cast("double").alias(f"median__{c}"),
            F.count(c).alias(f"non_null__{c}"),
        ]
    return _per_column_rows(current.agg(*aggs), columns, ["median", "non_null"])


def approx_column_medians(
    current: DataFrame, columns: Sequence[str] = MEDIAN_COLUMNS, accuracy: int = 10000
) -> DataFrame:
    """Approximate median (rank error about 1/accuracy of the count) and exact non-NULL count."""
    aggs = []
    for c in columns:
        aggs += [
            F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"median__{c}"),
            F.count(c).alias(f"non_null__{c}"),
        ]
    return _per_column_rows(current.agg(*aggs), columns, ["median", "non_null"])


def approx_price_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per neighbourhood, each an actual price of that neighbourhood."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        current.groupBy("neighbourhood_cleansed")
        .agg(F.count("price").alias("priced_listings"), q.alias("_q"))
        .select(
            "neighbourhood_cleansed",
            "priced_listings",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def approx_distinct_hosts(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact listings and a HyperLogLog estimate of distinct hosts per neighbourhood."""
    return (
        current.groupBy("neighbourhood_cleansed")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.approx_count_distinct("host_id", rsd).alias("_hosts"),
        )
        .select(
            "neighbourhood_cleansed",
            "listings",
            F.least(F.col("_hosts"), F.col("listings")).alias("hosts_estimate"),
        )
    )


def distinct_category_values(current: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Every value (NULL included) of each request category column, with its listing count."""
    parts = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    )
    return (
        current.select(F.inline(parts))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("listings"))
        .orderBy("column_name", F.asc_nulls_first("value"))
    )


_WITH = f"WITH current AS ({CURRENT_LISTINGS_SQL}) "

# Reference SQL (DuckDB) for the profiles above.
NEIGHBOURHOOD_LISTING_COUNTS_SQL = _WITH + """
SELECT neighbourhood_cleansed, count(*) AS listing_count FROM current
WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
"""

NEIGHBOURHOOD_PROFILE_SQL = _WITH + """
SELECT neighbourhood_cleansed, count(*) AS listings, count(DISTINCT host_id) AS hosts,
  avg(price) AS avg_price, avg(host_is_superhost) AS superhost_share,
  avg(review_scores_rating) AS avg_rating, avg(30 - availability_30) AS avg_bookings_30,
  avg(instant_bookable) AS instant_share
FROM current GROUP BY neighbourhood_cleansed
"""

HOST_PORTFOLIO_SQL = _WITH + """
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
  avg(price) AS avg_price, CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
  count(*) FILTER (WHERE host_is_superhost = 1) AS superhost_listings
FROM current GROUP BY host_id
"""

NEIGHBOURHOOD_ROOM_PRICE_ROLLUP_SQL = _WITH + """
SELECT CASE grouping(neighbourhood_cleansed, room_type) WHEN 0 THEN 'neighbourhood_room'
         WHEN 1 THEN 'neighbourhood' ELSE 'all' END AS level,
  neighbourhood_cleansed, room_type, count(*) AS listings, avg(price) AS avg_price,
  CAST(median(price) AS DOUBLE) AS median_price
FROM current GROUP BY ROLLUP (neighbourhood_cleansed, room_type)
"""

COLUMN_MEDIANS_SQL = _WITH + """
SELECT 'price' AS column_name, CAST(median(price) AS DOUBLE) AS median, count(price) AS non_null FROM current
UNION ALL SELECT 'accommodates', CAST(median(CAST(accommodates AS DOUBLE)) AS DOUBLE), count(accommodates) FROM current
UNION ALL SELECT 'bedrooms', CAST(median(bedrooms) AS DOUBLE), count(bedrooms) FROM current
UNION ALL SELECT 'bathrooms', CAST(median(bathrooms) AS DOUBLE), count(bathrooms) FROM current
UNION ALL SELECT 'beds', CAST(median(beds) AS DOUBLE), count(beds) FROM current
UNION ALL SELECT 'number_of_reviews', CAST(median(CAST(number_of_reviews AS DOUBLE)) AS DOUBLE), count(number_of_reviews) FROM current
UNION ALL SELECT 'availability_365', CAST(median(CAST(availability_365 AS DOUBLE)) AS DOUBLE), count(availability_365) FROM current
UNION ALL SELECT 'review_scores_rating', CAST(median(review_scores_rating) AS DOUBLE), count(review_scores_rating) FROM current
"""

DISTINCT_CATEGORY_VALUES_SQL = _WITH + """
SELECT * FROM (
  SELECT 'neighbourhood_cleansed' AS column_name, neighbourhood_cleansed AS value, count(*) AS listings FROM current GROUP BY 2
  UNION ALL SELECT 'room_type', room_type, count(*) FROM current GROUP BY 2
  UNION ALL SELECT 'host_response_time', host_response_time, count(*) FROM current GROUP BY 2
) ORDER BY column_name, value ASC NULLS FIRST
"""
