"""Caller-supplied SQL over the published listings, with values bound as parameters.

Values travel as named parameters (``:name``) and are never pasted into the
SQL text, so a neighbourhood such as "Miller's Wharf" needs no escaping and
cannot change the statement. Every call has a session of its own, so views of
the caller are neither visible to the statement nor replaced by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.sources.publish import read_published

PROPERTY_TYPES_IN_NEIGHBOURHOOD = """
SELECT property_type, count(*) AS count, avg(price) AS avg_price
FROM listings
WHERE neighbourhood_cleansed = :neighbourhood
GROUP BY property_type
ORDER BY count DESC, property_type
"""


def query_listings(spark: SparkSession, root: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` against the newest version of the table published at ``root``, under the name ``listings``."""
    own = spark.newSession()
    table = read_published(own, root)
    if table is None:
        raise ValueError(f"no table is published at {root}")
    table.createTempView("listings")
    return own.sql(sql, args=args or {})


def _property_types_sql() -> str:
    from staysight.operators.current import CURRENT_LISTINGS_SQL

    return (
        f"WITH current AS ({CURRENT_LISTINGS_SQL}) SELECT property_type, count(*) AS count, avg(price) AS avg_price "
        "FROM current WHERE neighbourhood_cleansed = 'Miller''s Wharf' GROUP BY property_type"
    )


# Reference SQL (DuckDB) for the bound example query above with "Miller's Wharf".
PROPERTY_TYPES_IN_MILLERS_WHARF_SQL = _property_types_sql()
