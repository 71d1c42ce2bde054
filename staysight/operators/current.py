"""Current listings: from raw scrape rows to the prepared table every job reads.

A listing is seen once per scrape, rows can land late and about one in a
hundred is delivered twice. The current state of a listing is its row with
the greatest ``scrape_id`` (see :func:`latest_per_id`), so landing order does
not matter and exact copies collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.columns import (
    booking_rate,
    decode_flag,
    iso_date,
    null_tokens,
)
from staysight.sources.publish import stored_step
from staysight.sources.schemas import (
    FLAG_COLUMNS,
    LISTING_COLUMNS,
    REVIEW_SCORE_COLUMNS,
    TEXT_COLUMNS,
)

PREPARED_COLUMNS = [
    "id", "scrape_id", "last_scraped", "ingested_at", "name", "host_id", "host_since",
    "host_response_time", "host_is_superhost", "host_identity_verified", "neighbourhood_cleansed",
    "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms", "bedrooms",
    "beds", "amenities", "price", "availability_30", "availability_365", "availability_365_raw",
    "number_of_reviews", *REVIEW_SCORE_COLUMNS, "instant_bookable", "booking_rate", "date",
    "listing_count",
]


def latest_per_id(raw: DataFrame, key: str = "id", version: str = "scrape_id", placed_by: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; rows without either are left out.

    Rows equal in both are copies, so any of them will do. One scan and one shuffle by key: each task
    drops older rows of its keys before the shuffle, and columns that a caller does not use are never read.
    Rows already partitioned by columns that depend on the key only, named in ``placed_by``, are not shuffled again.
    """
    turn = F.row_number().over(Window.partitionBy(*placed_by, key).orderBy(F.desc(version)))
    known = raw.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    return known.withColumn("turn", turn).where("turn = 1").drop("turn")


def current_listings(raw: DataFrame) -> DataFrame:
    """Latest scrape row per listing id, source columns unchanged."""
    return latest_per_id(raw.select(*LISTING_COLUMNS))


def clean_listing_columns(df: DataFrame) -> DataFrame:
    """Missing-value tokens to NULL, flags to 0/1, dates parsed, zero availability to NULL."""
    cols = {}
    for name in df.columns:
        c = F.col(name)
        if name in TEXT_COLUMNS:
            c = null_tokens(c)
        cols[name] = c
    for flag in FLAG_COLUMNS:
        cols[flag] = decode_flag(cols[flag])
    cols["host_since"] = iso_date(cols["host_since"])
    avail = F.col("availability_365")
    cols["availability_365"] = F.nullif(avail, F.lit(0))
    out = df.select(
        *[cols[n].alias(n) for n in df.columns],
        avail.alias("availability_365_raw"),
        iso_date(null_tokens("last_scraped")).cast("timestamp_ntz").alias("date"),
    )
    return out.withColumn(
        "booking_rate", booking_rate("number_of_reviews", "availability_365")
    )


def neighbourhood_counts(current: DataFrame, column: str = "neighbourhood_cleansed") -> DataFrame:
    """Listings per neighbourhood, compared byte for byte; a NULL name forms no row."""
    return (
        current.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def with_listing_count(current: DataFrame, column: str = "neighbourhood_cleansed") -> DataFrame:
    """Attach the neighbourhood's size to each listing (NULL for a NULL name).

    A window partitioned by neighbourhood would put a whole neighbourhood (one
    holds a tenth of the rows) into one task. Counting first and joining the
    small count table back lets adaptive execution broadcast it once its real
    size is known, and fall back to a skew-aware sort-merge join otherwise.
    """
    return current.join(neighbourhood_counts(current, column), on=column, how="left")


def newest_in_files(rows: DataFrame, key: str = "id", version: str = "scrape_id") -> DataFrame:
    """:func:`latest_per_id` for rows read from Parquet files, given with their ``file`` and ``row`` number in it.

    Only keys and row numbers are shuffled and sorted, not whole rows. They give a bitmap for every 32,768 rows of a
    file, one bit a row, that tells which of them are the latest of their key. A second scan lets just these through.
    """
    place = F.col("row") + 1
    newest = latest_per_id(rows.select(key, version, "file", "row"), key, version)
    bitmaps = stored_step(newest.groupBy("file", F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")), "newest-rows")
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), ["file", "part"])
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("file", "part", "row", "bitmap")


def prepare_listings(raw: DataFrame) -> DataFrame:
    """The published current-listings table (see :data:`PREPARED_COLUMNS`)."""
    return prepare_current(current_listings(raw))


def prepare_current(latest: DataFrame) -> DataFrame:
    """:func:`prepare_listings` for the latest row of each listing."""
    return with_listing_count(clean_listing_columns(latest)).select(*PREPARED_COLUMNS)


def prepare_listing_files(rows: DataFrame) -> DataFrame:
    """:func:`prepare_listings` for raw rows that also have their ``file`` and ``row`` number in it.

    The counts are stored first, so the planner knows that they are small and leaves the listings where they are.
    """
    current = clean_listing_columns(newest_in_files(rows))
    counts = stored_step(neighbourhood_counts(current), "listing-counts")
    # One large file may hold everything; later readers want the listings spread over several.
    return current.repartition("id").join(counts, "neighbourhood_cleansed", "left").select(*PREPARED_COLUMNS)


QUARANTINE_REASONS = ("availability", "flag", "host_since", "last_scraped", "price", "review_score")


def failing_listings(raw: DataFrame) -> DataFrame:
    """Whole raw rows that break a format rule, one per distinct (id, scrape_id), with sorted ``reasons``.

    Rules are checked on every row before any deduplication, so only the
    (rare) failing rows are shuffled to drop exact copies.
    """
    flag_bad = None
    for flag in FLAG_COLUMNS:
        c = F.col(flag)
        bad = c.isNotNull() & ~c.isin("t", "f")
        flag_bad = bad if flag_bad is None else (flag_bad | bad)
    hs = F.col("host_since")
    ls = F.col("last_scraped")
    score_bad = None
    for s in REVIEW_SCORE_COLUMNS:
        bad = F.col(s).isNotNull() & ~F.col(s).between(0, 5)
        score_bad = bad if score_bad is None else (score_bad | bad)
    checks = {
        "availability": ~F.col("availability_30").between(0, 30)
        | ~F.col("availability_365").between(0, 365),
        "flag": flag_bad,
        "host_since": hs.isNotNull() & iso_date(hs).isNull(),
        "last_scraped": ls.isNull() | iso_date(ls).isNull(),
        "price": F.col("price") < 0,
        "review_score": score_bad,
    }
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in QUARANTINE_REASONS])
    )
    return (
        raw.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .dropDuplicates(["id", "scrape_id"])
    )


def quarantine_bad_listings(raw: DataFrame) -> DataFrame:
    """Key and reasons of each row that :func:`failing_listings` finds."""
    return failing_listings(raw).select("id", "scrape_id", "reasons")


# Reference SQL (DuckDB) for the current listings every report reads.
CURRENT_LISTINGS_SQL = """
WITH latest AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), cleaned AS (
  SELECT
    id, scrape_id,
    CASE WHEN last_scraped IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE last_scraped END AS last_scraped,
    ingested_at,
    CASE WHEN name IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE name END AS name,
    host_id,
    CASE WHEN regexp_matches(host_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(host_since AS DATE) END AS host_since,
    CASE WHEN host_response_time IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE host_response_time END AS host_response_time,
    CASE host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS host_is_superhost,
    CASE host_identity_verified WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS host_identity_verified,
    CASE WHEN neighbourhood_cleansed IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE neighbourhood_cleansed END AS neighbourhood_cleansed,
    latitude, longitude,
    CASE WHEN property_type IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE property_type END AS property_type,
    CASE WHEN room_type IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE room_type END AS room_type,
    accommodates, bathrooms, bedrooms, beds,
    CASE WHEN amenities IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE amenities END AS amenities,
    price, availability_30,
    NULLIF(availability_365, 0) AS availability_365,
    availability_365 AS availability_365_raw,
    number_of_reviews,
    review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
    review_scores_communication, review_scores_location, review_scores_value,
    CASE instant_bookable WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS instant_bookable,
    COALESCE(CAST(number_of_reviews AS DOUBLE) / NULLIF(availability_365, 0), 0.0) AS booking_rate,
    CAST(CASE WHEN regexp_matches(last_scraped, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(last_scraped AS DATE) END AS TIMESTAMP) AS date
  FROM latest
)
SELECT cleaned.*,
  CASE WHEN neighbourhood_cleansed IS NOT NULL
       THEN count(*) OVER (PARTITION BY neighbourhood_cleansed) END AS listing_count
FROM cleaned
"""

# Reference SQL (DuckDB) for the prepared table.
PREPARE_LISTINGS_SQL = f"WITH current AS ({CURRENT_LISTINGS_SQL}) SELECT * FROM current"

# Reference SQL (DuckDB) for the quarantine of raw rows breaking a format rule.
QUARANTINE_BAD_LISTINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listings), checked AS (
  SELECT id, scrape_id, list_filter([
    CASE WHEN availability_30 NOT BETWEEN 0 AND 30 OR availability_365 NOT BETWEEN 0 AND 365 THEN 'availability' END,
    CASE WHEN (host_is_superhost IS NOT NULL AND host_is_superhost NOT IN ('t', 'f'))
           OR (host_identity_verified IS NOT NULL AND host_identity_verified NOT IN ('t', 'f'))
           OR (instant_bookable IS NOT NULL AND instant_bookable NOT IN ('t', 'f')) THEN 'flag' END,
    CASE WHEN host_since IS NOT NULL AND NOT (regexp_matches(host_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND TRY_CAST(host_since AS DATE) IS NOT NULL) THEN 'host_since' END,
    CASE WHEN last_scraped IS NULL OR NOT (regexp_matches(last_scraped, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND TRY_CAST(last_scraped AS DATE) IS NOT NULL) THEN 'last_scraped' END,
    CASE WHEN price < 0 THEN 'price' END,
    CASE WHEN (review_scores_rating NOT BETWEEN 0 AND 5) OR (review_scores_accuracy NOT BETWEEN 0 AND 5)
           OR (review_scores_cleanliness NOT BETWEEN 0 AND 5) OR (review_scores_checkin NOT BETWEEN 0 AND 5)
           OR (review_scores_communication NOT BETWEEN 0 AND 5) OR (review_scores_location NOT BETWEEN 0 AND 5)
           OR (review_scores_value NOT BETWEEN 0 AND 5) THEN 'review_score' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT DISTINCT id, scrape_id, reasons FROM checked WHERE len(reasons) > 0
"""
