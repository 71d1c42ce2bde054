"""Prices in use: the price map by tile, what a price change does to bookings, and the most profitable price."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.operators.current import CURRENT_LISTINGS_SQL, latest_per_id
from staysight.sources.publish import stored_step

ZOOM_LEVELS = tuple(range(10, 17))
PRICE_FACTORS = tuple(percent / 100 for percent in range(50, 151, 5))


def price_map_tiles(current: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Listings, average price and mean position per map tile (Web Mercator) and zoom level.

    Listings are read once, for the finest level; a coarser tile adds up the finer ones within it. Positions
    off the map are left out.
    """
    finest = max(zooms)
    across = 2 ** finest
    angle = F.radians("latitude")
    x = F.floor(across * (F.col("longitude") + 180) / 360)
    y = F.floor(across * (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2)
    tiles = current.select("latitude", "longitude", "price", x.alias("x"), y.alias("y")).where(
        F.col("x").between(0, across - 1) & F.col("y").between(0, across - 1))
    sums = {"listings": F.count(F.lit(1)), "priced": F.count("price"), "prices": F.sum("price"),
            "latitudes": F.sum("latitude"), "longitudes": F.sum("longitude")}
    smallest = tiles.groupBy("x", "y").agg(*[total.alias(name) for name, total in sums.items()])
    levels = smallest.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
    within = F.pow(F.lit(2), F.lit(finest) - F.col("zoom"))
    return levels.groupBy(
        "zoom", F.floor(F.col("x") / within).cast("int").alias("tile_x"), F.floor(F.col("y") / within).cast("int").alias("tile_y")
    ).agg(*[F.sum(name).alias(name) for name in sums]).select(
        "zoom", "tile_x", "tile_y", "listings", (F.col("prices") / F.nullif("priced", F.lit(0))).alias("avg_price"),
        (F.col("latitudes") / F.col("listings")).alias("latitude"), (F.col("longitudes") / F.col("listings")).alias("longitude"))


def slope(sums: pd.DataFrame) -> float | None:
    """The coefficient of x when y is fitted by x and a constant per scrape, from the sums of one neighbourhood."""
    whole = sums[sums["a"].isna()].iloc[0]
    scrapes = sums[sums["b"].isna() & sums["a"].notna()]
    pairs = sums[sums["b"].notna()]
    number = {scrape: i for i, scrape in enumerate(scrapes["a"])}
    matrix = np.zeros((len(number), len(number)))
    matrix[pairs["a"].map(number), pairs["b"].map(number)] = pairs["n"]
    per_scrape = scrapes[["xy", "xx"]].to_numpy(float)  # sums of y and x
    fitted = np.linalg.pinv(matrix, rcond=1e-10, hermitian=True) @ per_scrape
    left = whole["xx"] - per_scrape[:, 1] @ fitted[:, 1]
    return (whole["xy"] - per_scrape[:, 1] @ fitted[:, 0]) / left if left >= 1e-9 else None


def price_response(raw: DataFrame) -> DataFrame:
    """Per neighbourhood: booked nights gained in 30 days when a listing raises its own price by a tenth.

    A least-squares fit with a constant per listing and per scrape, so neither dear listings nor busy seasons count.
    Values are taken relative to their listing's mean. What remains to be solved is as large as the number of
    scrapes; its sums are added up before the shuffle. NULL where no price moved other than with its scrape.
    """
    rows = raw.select("id", "scrape_id", "neighbourhood_cleansed", "price", "availability_30")
    homes = latest_per_id(rows).select("id", "neighbourhood_cleansed")
    seen = F.struct("scrape_id", F.ln("price").alias("x"), (30 - F.col("availability_30")).cast("double").alias("y"))
    listings = rows.where("price > 0 AND availability_30 IS NOT NULL").groupBy("id").agg(
        F.collect_set(seen).alias("seen")).where(F.size("seen") > 1).join(homes, "id")
    count = F.size("seen")
    mean = {"x": F.aggregate("seen", F.lit(0.0), lambda total, r: total + r["x"]) / count,
            "y": F.aggregate("seen", F.lit(0.0), lambda total, r: total + r["y"]) / count}
    centred = listings.select("id", "neighbourhood_cleansed", "seen", count.alias("rows"), mean["x"].alias("mx"), mean["y"].alias("my"))
    centred = stored_step(centred.select("neighbourhood_cleansed", "rows", F.transform("seen", lambda r: F.struct(
        r["scrape_id"].alias("scrape_id"), (r["x"] - F.col("mx")).alias("x"), (r["y"] - F.col("my")).alias("y"))).alias("seen")),
        "own-price-changes")

    def entry(a: Column, b: Column, xy: Column, xx: Column, n: Column) -> Column:
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"), xy.alias("xy"), xx.alias("xx"), n.cast("double").alias("n"))

    none, zero = F.lit(None), F.lit(0.0)
    totals = F.transform("seen", lambda r: entry(none, none, r["x"] * r["y"], r["x"] * r["x"], F.lit(1)))
    scrapes = F.transform("seen", lambda r: entry(r["scrape_id"], none, r["y"], r["x"], F.lit(1)))
    pairs = F.flatten(F.transform("seen", lambda r: F.transform("seen", lambda s: entry(
        r["scrape_id"], s["scrape_id"], zero, zero,
        F.when(r["scrape_id"] == s["scrape_id"], 1.0).otherwise(0.0) - 1 / F.col("rows")))))
    sums = centred.select("neighbourhood_cleansed", F.inline(F.concat(totals, scrapes, pairs))).groupBy(
        "neighbourhood_cleansed", "a", "b").agg(*[F.sum(c).alias(c) for c in ("xy", "xx", "n")])

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        found = slope(group)
        return pd.DataFrame({"neighbourhood_cleansed": group["neighbourhood_cleansed"].iloc[:1],
                             "nights_per_10_percent": [None if found is None else found * math.log(1.1)]})

    kind = "neighbourhood_cleansed string, nights_per_10_percent double"
    responses = sums.groupBy("neighbourhood_cleansed").applyInPandas(solve, kind).withColumnRenamed("neighbourhood_cleansed", "name")
    sizes = centred.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("rows").cast("long").alias("observations"))
    return sizes.join(responses, F.col("neighbourhood_cleansed").eqNullSafe(F.col("name"))).drop("name")


def suggest_prices(current: DataFrame, model, factors: Sequence[float] = PRICE_FACTORS) -> DataFrame:
    """The price with the highest expected yearly income of each priced listing, among multiples of its present one.

    ``model`` predicts yearly availability; nights not available count as booked. The lowest price wins a tie.
    """
    priced = current.where("price > 0").withColumn("own_price", F.col("price").cast("double"))
    tried = priced.withColumn("factor", F.explode(F.array(*[F.lit(float(f)) for f in sorted({1.0, *factors})]))).withColumn(
        "price", F.col("own_price") * F.col("factor"))
    income = F.col("price") * (365 - F.col("predicted_availability_365"))
    # A listing's candidates are rows of one task, so they shrink to one row before the shuffle.
    best = F.max(F.when(F.col("factor").isin([float(f) for f in factors]), F.struct("income", (-F.col("price")).alias("lower"))))
    return model.predict(tried).withColumn("income", income).groupBy("id").agg(
        F.first("own_price").alias("price"), best.alias("best"), F.max(F.when(F.col("factor") == 1, F.col("income"))).alias("current_income"),
    ).select("id", "price", (-F.col("best.lower")).alias("suggested_price"), "current_income", F.col("best.income").alias("expected_income"))


# Reference SQL (DuckDB) for the map tiles, each zoom level computed from the listings.
PRICE_MAP_TILES_SQL = f"""
WITH current AS ({CURRENT_LISTINGS_SQL}), placed AS (
  SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z) * (longitude + 180) / 360) AS BIGINT) AS tile_x,
    CAST(floor(pow(2, z) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS BIGINT) AS tile_y,
    price, latitude, longitude
  FROM (SELECT * FROM current WHERE abs(latitude) < 86), range(10, 17) AS zooms(z)
)
SELECT zoom, tile_x, tile_y, count(*) AS listings, avg(price) AS avg_price, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM placed WHERE tile_x BETWEEN 0 AND pow(2, zoom) - 1 AND tile_y BETWEEN 0 AND pow(2, zoom) - 1 GROUP BY 1, 2, 3
"""
