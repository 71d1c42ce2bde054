"""Change over scrapes: price moves, churn, demand per price band and a price index.

These read every raw row (not only current listings). Rows are hash
partitioned by listing id once; dropping exact copies and the per-listing
window then reuse that partitioning, so there is a single shuffle of the raw
table. A listing has at most one row per scrape, so each window partition is
as small as the number of scrapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.columns import booked_nights, null_tokens, price_band
from staysight.sources.publish import stored_step


def _distinct_rows_by_id(raw: DataFrame, *cols: str) -> DataFrame:
    return raw.select("id", "scrape_id", *cols).repartition("id").dropDuplicates(["id", "scrape_id"])


def listing_price_changes(raw: DataFrame) -> DataFrame:
    """One row per (id, scrape) after a listing's first scrape, with the previous scrape's price."""
    w = Window.partitionBy("id").orderBy("scrape_id")
    return (
        _distinct_rows_by_id(raw, "price")
        .select(
            "id",
            "scrape_id",
            F.lag("scrape_id").over(w).alias("prev_scrape_id"),
            "price",
            F.lag("price").over(w).alias("prev_price"),
        )
        .where(F.col("prev_scrape_id").isNotNull())
        .withColumn("change", F.col("price") - F.col("prev_price"))
    )


def scrape_start(scrape_id: str = "scrape_id"):
    """Start time of a scrape, its id read as ``yyyyMMddHHmmss``."""
    return F.to_timestamp_ntz(F.col(scrape_id).cast("string"), F.lit("yyyyMMddHHmmss"))


def scrape_calendar(raw: DataFrame) -> DataFrame:
    """Each distinct scrape with the previous and next scrape and the next one's start.

    The distinct scrape ids are aggregated first, so the ordering window runs
    over a handful of rows, not over the data.
    """
    w = Window.orderBy("scrape_id")
    return (
        raw.select("scrape_id")
        .distinct()
        .select(
            "scrape_id",
            F.lag("scrape_id").over(w).alias("prev_scrape"),
            F.lead("scrape_id").over(w).alias("next_scrape"),
        )
        .withColumn("next_start", scrape_start("next_scrape"))
    )


def snapshot_coverage(raw: DataFrame) -> DataFrame:
    """Per scrape: listings seen, first seen, dropped since the previous scrape, and late rows."""
    cal = scrape_calendar(raw)
    w = Window.partitionBy("id").orderBy("scrape_id")
    rows = (
        _distinct_rows_by_id(raw, "ingested_at")
        .select(
            "id",
            "scrape_id",
            "ingested_at",
            F.lag("scrape_id").over(w).alias("own_prev"),
            F.lead("scrape_id").over(w).alias("own_next"),
        )
        .join(cal, on="scrape_id", how="left")
    )
    # A listing seen in scrape s is dropped in the next scrape when its own next scrape is not that one. Every
    # row tells what it means for its scrape and for the next, so both are counted in one aggregation.
    late = F.coalesce(F.col("ingested_at") >= F.col("next_start"), F.lit(False))
    gone = F.col("next_scrape").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("next_scrape"))

    def event(scrape, *flags):
        names = ("listings", "new_listings", "dropped_listings", "late_rows")
        return F.struct(scrape.alias("scrape_id"), *[f.cast("long").alias(n) for n, f in zip(names, flags)])

    no, yes = F.lit(False), F.lit(True)
    seen = event(F.col("scrape_id"), yes, F.col("own_prev").isNull(), no, late)
    dropped = F.when(gone, event(F.col("next_scrape"), no, no, yes, no))
    return (
        rows.select(F.inline(F.array_compact(F.array(seen, dropped))))
        .groupBy("scrape_id")
        .agg(*[F.sum(c).alias(c) for c in ("listings", "new_listings", "dropped_listings", "late_rows")])
        .orderBy("scrape_id")
    )


# Reference SQL (DuckDB) for the price changes.
LISTING_PRICE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT id, scrape_id, price FROM listings), w AS (
  SELECT id, scrape_id,
    lag(scrape_id) OVER (PARTITION BY id ORDER BY scrape_id) AS prev_scrape_id,
    price, lag(price) OVER (PARTITION BY id ORDER BY scrape_id) AS prev_price
  FROM d
)
SELECT id, scrape_id, prev_scrape_id, price, prev_price, price - prev_price AS change
FROM w WHERE prev_scrape_id IS NOT NULL
"""

# Reference SQL (DuckDB) for the churn per scrape.
SNAPSHOT_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT id, scrape_id, ingested_at FROM listings),
s AS (
  SELECT scrape_id, lag(scrape_id) OVER (ORDER BY scrape_id) AS prev_scrape,
    lead(scrape_id) OVER (ORDER BY scrape_id) AS next_scrape
  FROM (SELECT DISTINCT scrape_id FROM d)
),
firsts AS (SELECT id, min(scrape_id) AS first_scrape FROM d GROUP BY id)
SELECT s.scrape_id,
  (SELECT count(*) FROM d WHERE d.scrape_id = s.scrape_id) AS listings,
  (SELECT count(*) FROM firsts f WHERE f.first_scrape = s.scrape_id) AS new_listings,
  CASE WHEN s.prev_scrape IS NULL THEN 0 ELSE (
    SELECT count(*) FROM d p WHERE p.scrape_id = s.prev_scrape
      AND NOT EXISTS (SELECT 1 FROM d c WHERE c.id = p.id AND c.scrape_id = s.scrape_id)) END AS dropped_listings,
  CASE WHEN s.next_scrape IS NULL THEN 0 ELSE (
    SELECT count(*) FROM d WHERE d.scrape_id = s.scrape_id
      AND d.ingested_at >= strptime(CAST(s.next_scrape AS VARCHAR), '%Y%m%d%H%M%S')) END AS late_rows
FROM s ORDER BY s.scrape_id
"""


def price_band_occupancy_trend(raw: DataFrame) -> DataFrame:
    """Per scrape and price band: listings and average booked nights in the next 30 days.

    Shows how 30-day demand moves between scrapes for each band of the price
    report. Exact copies count once; the aggregation is keyed by the small
    (scrape, band) set and pre-aggregated on every partition.
    """
    rows = raw.select("id", "scrape_id", "price", "availability_30").dropDuplicates(["id", "scrape_id"])
    return (
        rows.groupBy("scrape_id", price_band("price").alias("price_range"))
        .agg(F.count(F.lit(1)).alias("listings"), F.avg(booked_nights()).alias("avg_booked_nights_30"))
        .orderBy("scrape_id", "price_range")
    )


def neighbourhood_price_index(raw: DataFrame) -> DataFrame:
    """Exact median price per neighbourhood and scrape, relative to the neighbourhood's first priced scrape.

    The medians are one grouped aggregation over distinct rows; the ratio to
    the first scrape is a window over the aggregated (neighbourhood, scrape)
    rows only, a handful per neighbourhood.
    """
    rows = raw.select(
        "id", "scrape_id", null_tokens("neighbourhood_cleansed").alias("neighbourhood_cleansed"), "price"
    ).dropDuplicates(["id", "scrape_id"])
    medians = (
        rows.where(F.col("price").isNotNull())
        .groupBy("neighbourhood_cleansed", "scrape_id")
        .agg(F.count(F.lit(1)).alias("priced_listings"), F.median("price").cast("double").alias("median_price"))
    )
    w = Window.partitionBy("neighbourhood_cleansed").orderBy("scrape_id")
    base = F.first("median_price").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return medians.select(
        "neighbourhood_cleansed",
        "scrape_id",
        "priced_listings",
        "median_price",
        (F.col("median_price") / base).alias("price_index"),
    )


# Reference SQL (DuckDB) for the demand trend per price band.
PRICE_BAND_OCCUPANCY_TREND_SQL = """
WITH d AS (SELECT DISTINCT id, scrape_id, price, availability_30 FROM listings)
SELECT scrape_id, CASE WHEN price < 50 THEN '0-50' WHEN price BETWEEN 50 AND 100 THEN '50-100'
    WHEN price BETWEEN 101 AND 150 THEN '101-150' WHEN price BETWEEN 151 AND 200 THEN '151-200'
    ELSE '200+' END AS price_range,
  count(*) AS listings, avg(30 - availability_30) AS avg_booked_nights_30
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

# Reference SQL (DuckDB) for the neighbourhood price index.
NEIGHBOURHOOD_PRICE_INDEX_SQL = """
WITH d AS (
  SELECT DISTINCT id, scrape_id,
    CASE WHEN neighbourhood_cleansed IN ('', 'N/A', 'NA', 'NaN', 'null') THEN NULL ELSE neighbourhood_cleansed END AS neighbourhood_cleansed,
    price
  FROM listings
), m AS (
  SELECT neighbourhood_cleansed, scrape_id, count(*) AS priced_listings, CAST(median(price) AS DOUBLE) AS median_price
  FROM d WHERE price IS NOT NULL GROUP BY 1, 2
)
SELECT neighbourhood_cleansed, scrape_id, priced_listings, median_price,
  median_price / first_value(median_price) OVER (PARTITION BY neighbourhood_cleansed ORDER BY scrape_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS price_index
FROM m
"""


def host_churn(raw: DataFrame) -> DataFrame:
    """Hosts that had listings in one scrape and none in the next, with how many they had.

    Listings are first counted per (host, scrape): a professional host with
    thousands of listings becomes one row per scrape before anything is
    ordered, so the per-host window only ever sees a handful of rows.
    """
    cal = scrape_calendar(raw).select("scrape_id", "next_scrape")
    per_scrape = (
        raw.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "scrape_id")
        .agg(F.countDistinct("id").alias("last_listings"))
    )
    w = Window.partitionBy("host_id").orderBy("scrape_id")
    return (
        per_scrape.select("host_id", "scrape_id", "last_listings", F.lead("scrape_id").over(w).alias("own_next"))
        .join(cal, "scrape_id")
        .where(F.col("next_scrape").isNotNull() & (F.col("own_next").isNull() | (F.col("own_next") != F.col("next_scrape"))))
        .select("host_id", F.col("next_scrape").alias("scrape_id"), F.col("scrape_id").alias("prev_scrape_id"), "last_listings")
    )


# Reference SQL (DuckDB) for the hosts that left between consecutive scrapes.
HOST_CHURN_SQL = """
WITH d AS (SELECT host_id, scrape_id, count(DISTINCT id) AS last_listings FROM listings WHERE host_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT scrape_id, lead(scrape_id) OVER (ORDER BY scrape_id) AS next_scrape FROM (SELECT DISTINCT scrape_id FROM listings))
SELECT d.host_id, s.next_scrape AS scrape_id, d.scrape_id AS prev_scrape_id, d.last_listings
FROM d JOIN s ON d.scrape_id = s.scrape_id
WHERE s.next_scrape IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d n WHERE n.host_id = d.host_id AND n.scrape_id = s.next_scrape)
"""


def host_listing_growth(raw: DataFrame) -> DataFrame:
    """Per host and scrape: listings held, and gained and lost since the previous scrape.

    Every listing of a host counts for its scrape and, as held before, for the next one. A host who lost
    everything gets a row with 0 listings. In the first scrape gained and lost are NULL.
    """
    # Once stored, the calendar's size is known, so its few rows go to the raw ones and not the other way round.
    calendar = stored_step(scrape_calendar(raw), "scrape-calendar")
    held = raw.select("host_id", "id", "scrape_id").join(calendar, "scrape_id")
    now = F.struct(F.col("scrape_id"), F.lit(1).alias("now"), F.lit(0).alias("before"),
                   F.col("prev_scrape").isNull().alias("is_first"))
    later = F.struct(F.col("next_scrape").alias("scrape_id"), F.lit(0).alias("now"), F.lit(1).alias("before"),
                     F.lit(False).alias("is_first"))
    per_listing = (
        held.select("host_id", "id", F.inline(F.array(now, later)))
        .where(F.col("scrape_id").isNotNull())
        .groupBy("host_id", "scrape_id", "is_first", "id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    since_first = lambda count: F.when(~F.col("is_first"), count)
    return (
        per_listing.groupBy("host_id", "scrape_id", "is_first")
        .agg(
            F.sum("now").alias("listings"),
            F.count_if(F.col("before") == 0).alias("gained"),
            F.count_if(F.col("now") == 0).alias("lost"),
        )
        .select("host_id", "scrape_id", "listings", since_first(F.col("gained")).alias("gained"),
                since_first(F.col("lost")).alias("lost"))
    )


# Reference SQL (DuckDB) for the hosts' portfolios over time.
HOST_LISTING_GROWTH_SQL = """
WITH now AS (SELECT DISTINCT host_id, id, scrape_id FROM listings),
s AS (SELECT scrape_id, lag(scrape_id) OVER (ORDER BY scrape_id) AS prev FROM (SELECT DISTINCT scrape_id FROM listings)),
before AS (SELECT host_id, id, s.scrape_id FROM now JOIN s ON s.prev = now.scrape_id),
both_sides AS (
  SELECT coalesce(n.host_id, b.host_id) AS host_id, coalesce(n.scrape_id, b.scrape_id) AS scrape_id,
    n.id AS now_id, b.id AS before_id
  FROM now n FULL JOIN before b ON n.host_id = b.host_id AND n.id = b.id AND n.scrape_id = b.scrape_id
)
SELECT host_id, scrape_id, count(now_id) AS listings,
  CASE WHEN prev IS NOT NULL THEN count(*) FILTER (before_id IS NULL) END AS gained,
  CASE WHEN prev IS NOT NULL THEN count(*) FILTER (now_id IS NULL) END AS lost
FROM both_sides JOIN s USING (scrape_id) GROUP BY host_id, scrape_id, prev
"""
