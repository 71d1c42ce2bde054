"""Helpers of the tests: the test-data folder, a DuckDB oracle and listing rows."""

from __future__ import annotations

import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


TABLES = [
    "listings", "property_type_requests", "price_requests", "superhost_requests",
    "booking_rate_requests", "verification_requests", "response_time_requests",
    "availability_requests",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat() if not hasattr(v, "hour") else v.replace(tzinfo=None).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_rows, duck: list[tuple], ordered: bool = False, tol: float = 1e-6):
    """Compare Spark rows with DuckDB rows as multisets (or in order), floats with tolerance."""
    a = [tuple(_norm(v) for v in tuple(r)) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            elif isinstance(v, float) and isinstance(u, int):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)


# A plain listing row; tests override the columns they care about. Values are
# made up for the tests.
BASE_LISTING = {
    "id": 1, "scrape_id": 20240101000000, "last_scraped": "2024-01-01", "ingested_at": None,
    "name": "Test flat", "host_id": 10, "host_since": "2019-03-01", "host_response_time": "within an hour",
    "host_is_superhost": "f", "host_identity_verified": "t", "neighbourhood_cleansed": "a",
    "latitude": 1.0, "longitude": 2.0, "property_type": "Entire home", "room_type": "Entire home/apt",
    "accommodates": 2, "bathrooms": 1.0, "bedrooms": 1.0, "beds": 1.0, "amenities": '["Wifi"]',
    "price": 100.0, "availability_30": 10, "availability_365": 100, "number_of_reviews": 10,
    "review_scores_rating": 4.5, "review_scores_accuracy": 4.5, "review_scores_cleanliness": 4.5,
    "review_scores_checkin": 4.5, "review_scores_communication": 4.5, "review_scores_location": 4.5,
    "review_scores_value": 4.5, "instant_bookable": "f",
}


def listings_df(spark, rows: list[dict]):
    """Raw listing rows with the declared schema, from partial dicts."""
    import datetime

    from staysight.sources.schemas import LISTINGS_SCHEMA

    out = []
    for i, r in enumerate(rows):
        full = dict(BASE_LISTING)
        full["id"] = i + 1
        full["ingested_at"] = datetime.datetime(2024, 1, 2)
        full.update(r)
        out.append(tuple(full[f.name] for f in LISTINGS_SCHEMA.fields))
    return spark.createDataFrame(out, LISTINGS_SCHEMA)
