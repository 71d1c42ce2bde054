"""Listings next to their peers: extreme prices, missing amenities, and prices of similar listings nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.operators.current import CURRENT_LISTINGS_SQL
from staysight.sources.publish import stored_step

EARTH_RADIUS_M = 6_371_000
PEER_GROUP = ["neighbourhood_cleansed", "room_type"]


def same_group(listings: DataFrame, groups: DataFrame, keys: list[str] = PEER_GROUP) -> DataFrame:
    """Listings with the columns of their group; nulls equal each other.

    There is one row per group, so adaptive execution broadcasts ``groups`` once its size is known and a
    neighbourhood with many listings stays spread over tasks.
    """
    renamed = groups.withColumnsRenamed({k: f"group_{k}" for k in keys})
    matches = [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys]
    return listings.join(renamed, matches).drop(*[f"group_{k}" for k in keys])


def extreme_prices(current: DataFrame, reach: float = 3.0) -> DataFrame:
    """Listings priced more than ``reach`` interquartile ranges outside the quartiles of their group.

    A group is a neighbourhood and room type. The exact quartiles come from counts per distinct price, which
    are merged before the shuffle.
    """
    priced = current.where("price IS NOT NULL").select("id", *PEER_GROUP, "price")
    limits = priced.groupBy(*PEER_GROUP).agg(F.percentile("price", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).select(
        *PEER_GROUP,
        (F.col("q")[0] - reach * (F.col("q")[1] - F.col("q")[0])).alias("lower_limit"),
        (F.col("q")[1] + reach * (F.col("q")[1] - F.col("q")[0])).alias("upper_limit"))
    return same_group(priced, limits).where("price < lower_limit OR price > upper_limit").select(
        "id", *PEER_GROUP, F.col("price").cast("double").alias("price"), "lower_limit", "upper_limit")


def amenity_names(amenities: Column) -> Column:
    """Distinct lower-case names in a JSON array of strings; null for any other text."""
    parsed = F.try_parse_json(amenities)
    # An empty array, or one of JSON nulls only, has no element type.
    is_list = F.schema_of_variant(parsed).isin("ARRAY<STRING>", "ARRAY<VOID>")
    names = F.from_json(amenities, "array<string>")
    return F.when(is_list & F.forall(names, lambda x: x.isNotNull()), F.array_distinct(F.transform(names, F.lower)))


def amenity_gaps(current: DataFrame) -> DataFrame:
    """Amenities a listing lacks although more than half of its neighbourhood's listings of its room type have them.

    ``peer_share`` is the share that has them. Listings whose amenities aren't a JSON array of strings are left out.
    """
    offers = current.select("id", *PEER_GROUP, amenity_names(F.col("amenities")).alias("names")).where("names IS NOT NULL")
    sizes = offers.groupBy(*PEER_GROUP).agg(F.count(F.lit(1)).alias("peers"))
    offered = offers.select(*PEER_GROUP, F.explode("names").alias("amenity")).groupBy(*PEER_GROUP, "amenity").agg(
        F.count(F.lit(1)).alias("offering"))
    # Fewer amenities than twice the average list length can be common, so the lists stay short.
    common = same_group(offered, sizes).where(F.col("offering") * 2 > F.col("peers")).groupBy(*PEER_GROUP).agg(
        F.collect_list(F.struct("amenity", (F.col("offering") / F.col("peers")).alias("peer_share"))).alias("common"))
    lacking = F.filter("common", lambda x: ~F.array_contains(F.col("names"), x["amenity"]))
    return same_group(offers, common).select("id", F.inline(lacking))


def distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance of two positions in whole metres."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def on_sphere() -> list[Column]:
    """The position as a point in space, in metres from the earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(EARTH_RADIUS_M * x) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def comparable_prices(current: DataFrame, neighbours: int = 5, first_reach_m: int = 16) -> DataFrame:
    """The median price of each listing's nearest priced listings of the same room type and size.

    Space is cut into cubes of twice the reach. A listing looks into the eight cubes around it, which hold every
    listing within the reach; if its neighbours might lie further off, it looks again with twice the reach.
    Crowded places are thus settled among few listings and lonely ones a few rounds later. Of equal distances
    the smaller id counts first. Listings without a room type or position have no comparables.
    """
    kind = ["room_type", "accommodates"]
    located = current.select("id", *kind, "latitude", "longitude", "price").where(
        "room_type IS NOT NULL AND accommodates IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    # Of listings at one spot only the smallest ids can be chosen: one more than asked for, as one may be the asker.
    spot = Window.partitionBy(*kind, "latitude", "longitude").orderBy("id")
    points = located.where("price IS NOT NULL").withColumn("turn", F.row_number().over(spot)).where(
        F.col("turn") <= neighbours + 1)
    points = stored_step(points.select(
        "id", *kind, "latitude", "longitude", "price", F.array(*on_sphere()).alias("place")), "priced-places")
    available = points.groupBy(*kind).agg(F.count(F.lit(1)).alias("available"))
    own = points.select("id", F.lit(1).alias("own"))
    waiting = located.drop("price").withColumn("place", F.array(*on_sphere())).join(available, kind).join(
        own, "id", "left").withColumn("available", F.col("available") - F.coalesce("own", F.lit(0))).drop("own").where(
        "available > 0")
    found, reach = [], first_reach_m
    while True:
        everywhere = reach > 2 * EARTH_RADIUS_M
        nearest = nearest_within(waiting, points, kind, reach, neighbours, everywhere)
        wanted = F.least(F.lit(neighbours), "available")
        settled = (F.size("near") == wanted) & ((F.col("available") <= neighbours) | (
            F.element_at("near", -1)["metres"] < reach))
        step = stored_step(waiting.join(nearest, "id", "left").withColumn(
            "settled", F.lit(True) if everywhere else F.coalesce(settled, F.lit(False))), "comparables")
        found.append(step.where("settled").select("id", "near"))
        waiting = step.where("NOT settled").drop("near", "settled")
        if everywhere or waiting.isEmpty():
            break
        reach *= 2
    chosen = found[0]
    for more in found[1:]:
        chosen = chosen.unionByName(more)
    prices = F.array_sort(F.transform("near", lambda x: x["price"]))
    count = F.coalesce(F.size("near"), F.lit(0))
    middle = (F.element_at(prices, F.floor((count + 1) / 2).cast("int")) +
              F.element_at(prices, (F.floor(count / 2) + 1).cast("int"))) / 2
    return current.select("id", F.col("price").cast("double").alias("price")).join(chosen, "id", "left").select(
        "id", "price", F.when(F.col("near").isNull(), 0).otherwise(count).cast("int").alias("comparables"),
        F.element_at("near", -1)["metres"].alias("farthest_m"), middle.alias("comparable_price"),
    ).withColumn("price_ratio", F.col("price") / F.nullif("comparable_price", F.lit(0.0)))


def nearest_within(askers: DataFrame, points: DataFrame, kind: list[str], reach: int, neighbours: int,
                   everywhere: bool = False) -> DataFrame:
    """(id, near): the nearest points found in the cubes around each asker, nearest first."""
    side = 2 * reach
    if everywhere:
        asked, placed, keys = askers, points, kind
    else:
        # Along each axis: the asker's own cube and the one next to its nearer face.
        cubes = [F.array(F.floor(F.col("place")[i] / side - 0.5), F.floor(F.col("place")[i] / side + 0.5)) for i in range(3)]
        asked, keys = askers, [*kind, "x", "y", "z"]
        for name, cube in zip("xyz", cubes):
            asked = asked.withColumn(name, F.explode(cube))
        placed = points.withColumns({name: F.floor(F.col("place")[i] / side) for i, name in enumerate("xyz")})
    others = placed.select(*keys, F.col("id").alias("other"), F.col("latitude").alias("other_latitude"),
                           F.col("longitude").alias("other_longitude"), "price")
    pairs = asked.select("id", *keys, "latitude", "longitude").join(others, keys).where("id <> other").select(
        "id", "other", "price", distance_m("latitude", "longitude", "other_latitude", "other_longitude").alias("metres"))
    turn = F.row_number().over(Window.partitionBy("id").orderBy("metres", "other"))
    return pairs.withColumn("turn", turn).where(F.col("turn") <= neighbours).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("metres", "other", "price"))).alias("near"))


# Reference SQL (DuckDB) for the extreme prices.
EXTREME_PRICES_SQL = f"""
WITH current AS ({CURRENT_LISTINGS_SQL}), priced AS (SELECT * FROM current WHERE price IS NOT NULL),
q AS (
  SELECT neighbourhood_cleansed, room_type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM priced GROUP BY 1, 2
), limits AS (SELECT *, q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit FROM q)
SELECT p.id, p.neighbourhood_cleansed, p.room_type, p.price, lower_limit, upper_limit
FROM priced p JOIN limits l ON p.neighbourhood_cleansed IS NOT DISTINCT FROM l.neighbourhood_cleansed
  AND p.room_type IS NOT DISTINCT FROM l.room_type
WHERE p.price < lower_limit OR p.price > upper_limit
"""

# Reference SQL (DuckDB) for the missing amenities.
AMENITY_GAPS_SQL = f"""
WITH current AS ({CURRENT_LISTINGS_SQL}), parsed AS (
  SELECT id, neighbourhood_cleansed AS n, room_type AS r, CAST(amenities AS JSON) AS j
  FROM current WHERE json_valid(amenities)
), listed AS (
  SELECT id, n, r, list_distinct(list_transform(json_extract_string(j, '$[*]'), lambda x: lower(x))) AS names
  FROM parsed WHERE json_type(j) = 'ARRAY'
    AND len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
), sizes AS (SELECT n, r, count(*) AS peers FROM listed GROUP BY 1, 2),
offered AS (SELECT n, r, amenity, count(*) AS c FROM (SELECT n, r, unnest(names) AS amenity FROM listed) GROUP BY 1, 2, 3),
common AS (
  SELECT o.n, o.r, amenity, c / peers AS peer_share FROM offered o
  JOIN sizes s ON o.n IS NOT DISTINCT FROM s.n AND o.r IS NOT DISTINCT FROM s.r WHERE c * 2 > peers
)
SELECT l.id, c.amenity, c.peer_share FROM listed l
JOIN common c ON l.n IS NOT DISTINCT FROM c.n AND l.r IS NOT DISTINCT FROM c.r
WHERE NOT list_contains(l.names, c.amenity)
"""

# Reference SQL (DuckDB) for the comparable prices; compares all listings of a kind.
COMPARABLE_PRICES_SQL = f"""
WITH current AS ({CURRENT_LISTINGS_SQL}), pairs AS (
  SELECT a.id, b.id AS other, b.price, CAST(round(2 * 6371000 * asin(sqrt(least(1.0,
    pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS BIGINT) AS metres
  FROM current a JOIN current b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
  WHERE b.price IS NOT NULL
), near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, other) <= 5),
found AS (
  SELECT id, count(*) AS comparables, max(metres) AS farthest_m, median(price) AS comparable_price FROM near GROUP BY 1
)
SELECT c.id, c.price, CAST(coalesce(comparables, 0) AS INTEGER) AS comparables, farthest_m, comparable_price,
  c.price / nullif(comparable_price, 0) AS price_ratio
FROM current c LEFT JOIN found f ON c.id = f.id
"""
