"""How far a week's scoring requests are from the listings the models learned from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.functions.columns import AMENITY_FLAG_COLUMNS, amenity_flag_columns
from staysight.operators.current import CURRENT_LISTINGS_SQL
from staysight.operators.listing_columns import AMENITY_FLAGS_SQL
from staysight.sources.publish import stored_step
from staysight.sources.schemas import REQUEST_SCHEMAS

VALUE = ["feature", "number", "word"]


def feature_values(df: DataFrame, features: dict[str, T.DataType]) -> list:
    """One (feature, number, word, missing) per feature; of number and word, the one that doesn't apply is empty."""
    entries = []
    for name, kind in features.items():
        text, column = isinstance(kind, T.StringType), F.col(name)
        number = F.lit(0.0) if text else F.coalesce(column.cast("double"), F.lit(0.0))
        word = F.coalesce(column, F.lit("")) if text else F.lit("")
        entries.append(F.struct(F.lit(name).alias("feature"), number.alias("number"), word.alias("word"),
                                column.isNull().alias("missing"), F.lit(text).alias("text")))
    return [F.inline(F.array(*entries))]


def request_drift(current: DataFrame, requests: dict[str, DataFrame]) -> DataFrame:
    """Per request table, feature and week: missing values on both sides, and the distance of the distributions.

    For numbers the distance is the greatest difference of the cumulative shares (Kolmogorov-Smirnov), for text half
    the sum of the differences of the shares. Both follow from the listings' shares at the requested values alone,
    so listings are counted once per distinct value and never repeated for each week.
    """
    features = {f.name: f.dataType for table in requests for f in REQUEST_SCHEMAS[table].fields[2:]}
    flags = [c for c in AMENITY_FLAG_COLUMNS if c in features]
    offered = current.select("*", *amenity_flag_columns("amenities")) if flags else current
    listed = offered.select(*feature_values(offered, features)).groupBy(*VALUE, "missing").agg(
        F.count(F.lit(1)).alias("listings"))
    asked = reduce(DataFrame.unionByName, [
        df.distinct().where("requested_at IS NOT NULL").select(
            F.lit(table).alias("request_table"), F.date_trunc("week", "requested_at").cast("date").alias("week"),
            *feature_values(df, {f.name: f.dataType for f in REQUEST_SCHEMAS[table].fields[2:]}))
        for table, df in requests.items()])
    group = ["request_table", "feature", "week"]
    asked = stored_step(asked.groupBy(*group, "number", "word", "missing", "text").agg(
        F.count(F.lit(1)).alias("requests")), "requested-values")

    # Listings at or below each value that was listed or asked for.
    known = listed.where("NOT missing").select(*VALUE, "listings").unionByName(
        asked.where("NOT missing").select(*VALUE, F.lit(0).cast("long").alias("listings")).distinct())
    upward = Window.partitionBy("feature").orderBy("number", "word")
    shares = known.groupBy(*VALUE).agg(F.sum("listings").alias("same")).withColumn("up_to", F.sum("same").over(upward))
    sides = listed.groupBy("feature").agg(
        F.sum("listings").alias("all_listings"), F.sum(F.when(F.col("missing"), 0).otherwise(F.col("listings"))).alias("with_value"))

    compared = asked.where("NOT missing").join(shares, VALUE).join(sides.select("feature", "with_value"), "feature")
    so_far = Window.partitionBy(*group).orderBy("number", "word")
    total = F.sum("requests").over(Window.partitionBy(*group))
    share, listing_share = F.col("requests") / total, F.col("same") / F.col("with_value")
    asked_up_to = F.sum("requests").over(so_far)
    # Between two requested values only the listings' share grows, so it is furthest off at one of its ends.
    gap = F.greatest(F.abs(asked_up_to / total - F.col("up_to") / F.col("with_value")),
                     F.abs((asked_up_to - F.col("requests")) / total - (F.col("up_to") - F.col("same")) / F.col("with_value")))
    distances = compared.where("with_value > 0").select(
        *group, "text", gap.alias("gap"), F.abs(share - listing_share).alias("off"), listing_share.alias("met")
    ).groupBy(*group).agg(F.when(F.max("text"), (F.sum("off") + F.greatest(1 - F.sum("met"), F.lit(0.0))) / 2).otherwise(
        F.max("gap")).alias("distance"))

    weeks = asked.groupBy(*group).agg(
        F.sum("requests").alias("requests"),
        (F.sum(F.when(F.col("missing"), F.col("requests")).otherwise(0)) / F.sum("requests")).alias("request_missing"))
    return weeks.join(sides, "feature", "left").join(distances, group, "left").select(
        *group, "requests", "request_missing", (1 - F.col("with_value") / F.col("all_listings")).alias("listing_missing"),
        "distance")


def _request_drift_sql() -> str:
    rows, listed = [], {}
    for table, schema in REQUEST_SCHEMAS.items():
        for f in schema.fields[2:]:
            text = isinstance(f.dataType, T.StringType)
            number, word = ("NULL::DOUBLE", f.name) if text else (f"CAST({f.name} AS DOUBLE)", "NULL::VARCHAR")
            rows.append(f"SELECT '{table}' AS request_table, '{f.name}' AS feature, "
                        f"CAST(date_trunc('week', requested_at) AS DATE) AS week, {number} AS v, {word} AS w "
                        f"FROM (SELECT DISTINCT * FROM {table})")
            listed[f.name] = f"SELECT '{f.name}' AS feature, {number} AS v, {word} AS w FROM offered"
    return f"""
WITH current AS ({CURRENT_LISTINGS_SQL}), flags AS ({AMENITY_FLAGS_SQL}),
offered AS (SELECT * FROM current JOIN flags USING (id)),
r AS ({' UNION ALL '.join(rows)}), l AS ({' UNION ALL '.join(listed.values())}),
weeks AS (
  SELECT request_table, feature, week, count(*) AS requests, avg(CASE WHEN v IS NULL AND w IS NULL THEN 1.0 ELSE 0 END) AS request_missing,
    count(v) AS nv, count(w) AS nw FROM r GROUP BY 1, 2, 3
), listing AS (
  SELECT feature, avg(CASE WHEN v IS NULL AND w IS NULL THEN 1.0 ELSE 0 END) AS listing_missing, count(v) AS lv, count(w) AS lw
  FROM l GROUP BY 1
), lc AS (SELECT feature, v, w, count(*) AS c FROM l WHERE v IS NOT NULL OR w IS NOT NULL GROUP BY 1, 2, 3),
rc AS (SELECT request_table, feature, week, v, w, count(*) AS c FROM r WHERE v IS NOT NULL OR w IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
every AS (
  SELECT request_table, feature, week, v, w, sum(a) AS a, sum(b) AS b FROM (
    SELECT request_table, feature, week, v, w, c AS a, 0 AS b FROM rc
    UNION ALL SELECT request_table, feature, week, v, w, 0, c FROM weeks JOIN lc USING (feature)
  ) GROUP BY 1, 2, 3, 4, 5
), summed AS (
  SELECT *, sum(a) OVER g AS sa, sum(b) OVER g AS sb FROM every
  WINDOW g AS (PARTITION BY request_table, feature, week ORDER BY v, w)
), d AS (
  SELECT request_table, feature, week,
    CASE WHEN max(nv) > 0 AND max(lv) > 0 THEN max(abs(sa / nv - sb / lv))
         WHEN max(nw) > 0 AND max(lw) > 0 THEN sum(abs(a / nw - b / lw)) / 2 END AS distance
  FROM summed JOIN weeks USING (request_table, feature, week) JOIN listing USING (feature) GROUP BY 1, 2, 3
)
SELECT request_table, feature, week, requests, request_missing, listing_missing, distance
FROM weeks LEFT JOIN listing USING (feature) LEFT JOIN d USING (request_table, feature, week)
"""


# Reference SQL (DuckDB): compares the shares at every value of either side.
REQUEST_DRIFT_SQL = _request_drift_sql()
