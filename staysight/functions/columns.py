"""Column expressions shared by preparation, reports and models.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage codegen; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a listings export uses for "no value".
MISSING_TOKENS = ("", "N/A", "NA", "NaN", "null")

# Amenities tracked by the reports and the price model, as written in listings.
TRACKED_AMENITIES = (
    "Wifi",
    "Pool",
    "Kitchen",
    "Heating",
    "Washer",
    "Dryer",
    "Long term stays allowed",
    "Air conditioning",
)

# Model feature names of the tracked amenities, in the same order.
AMENITY_FLAG_COLUMNS = (
    "has_wifi",
    "has_pool",
    "has_kitchen",
    "has_heating",
    "has_washer",
    "has_dryer",
    "has_long_term_stays",
    "has_air_conditioning",
)

# Holdout rule: md5 of "<seed>:<id>", first 8 hex digits below share * 2^32.
DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """Text with the export's missing-value tokens turned into NULL."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def decode_flag(c: str | Column) -> Column:
    """'t' -> 1, 'f' -> 0, anything else (including 'T', '' and NULL) -> NULL."""
    c = _col(c)
    return F.when(c == "t", F.lit(1)).when(c == "f", F.lit(0)).otherwise(F.lit(None).cast("int"))


def iso_date(c: str | Column, fmt: str | None = None) -> Column:
    """DATE for text that is a valid ``YYYY-MM-DD`` calendar date, else NULL.

    With ``fmt`` (a Spark datetime pattern such as ``yyyy/MM/dd``) text in that
    format is parsed instead; text that does not parse is NULL either way.
    """
    c = _col(c)
    if fmt is not None:
        return F.call_function("try_to_date", c, F.lit(fmt))
    return F.when(
        c.rlike(ISO_DATE_PATTERN), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd"))
    )


def in_neighbourhood(name: str, column: str = "neighbourhood_cleansed") -> Column:
    """Byte-for-byte equality with a neighbourhood name bound as a value (apostrophes are safe)."""
    return F.col(column) == F.lit(name)


def present(column: str) -> Column:
    """Rows where ``column`` is not NULL."""
    return F.col(column).isNotNull()


def booking_rate(reviews: str | Column, availability: str | Column) -> Column:
    """Reviews per open night of the year; 0.0 where undefined. May exceed 1."""
    r, a = _col(reviews).cast("double"), _col(availability).cast("double")
    return F.coalesce(F.try_divide(r, a), F.lit(0.0))


def booked_nights(availability_30: str | Column = "availability_30") -> Column:
    """Nights already booked in the next 30 days."""
    return F.lit(30) - _col(availability_30)


def annual_occupancy(availability_365: str | Column = "availability_365") -> Column:
    """Share of the next 365 nights that are not open."""
    return (F.lit(365) - _col(availability_365)) / F.lit(365.0)


def price_band(price: str | Column = "price", contiguous: bool = False) -> Column:
    """Nightly price band.

    The report's bands are inclusive integer ranges, so prices strictly between
    100 and 101 or 150 and 151, and NULL prices, land in '200+'. With
    ``contiguous=True`` the bands are closed on the right without gaps and a
    NULL price gives NULL.
    """
    p = _col(price)
    if contiguous:
        return (
            F.when(p < 50, "0-50")
            .when(p <= 100, "50-100")
            .when(p <= 150, "101-150")
            .when(p <= 200, "151-200")
            .when(p > 200, "200+")
        )
    return (
        F.when(p < 50, "0-50")
        .when(p.between(50, 100), "50-100")
        .when(p.between(101, 150), "101-150")
        .when(p.between(151, 200), "151-200")
        .otherwise("200+")
    )


def rating_band(rating: str | Column = "review_scores_rating", scale: float = 1.0) -> Column:
    """Inclusive 0-100 rating bands of ``rating * scale``; values in a gap give NULL."""
    v = _col(rating) * F.lit(float(scale))
    return (
        F.when(v.between(0, 20), "0-20")
        .when(v.between(21, 40), "21-40")
        .when(v.between(41, 60), "41-60")
        .when(v.between(61, 80), "61-80")
        .when(v.between(81, 100), "81-100")
    )


def amenity_match(amenities: str | Column, name: str) -> Column:
    """1 when the amenities text contains ``name`` ignoring ASCII case, else 0 (NULL -> 0)."""
    a = _col(amenities)
    return F.when(F.lower(a).contains(name.lower()), F.lit(1)).otherwise(F.lit(0))


def amenity_flag(amenities: str | Column, name: str) -> Column:
    """1 when the amenities text contains ``name`` case-sensitively, else 0 (NULL -> 0)."""
    a = _col(amenities)
    return F.when(a.contains(name), F.lit(1)).otherwise(F.lit(0))


def amenity_flag_columns(amenities: str | Column = "amenities") -> list[Column]:
    """The eight case-sensitive amenity flags the price model uses."""
    return [
        amenity_flag(amenities, name).alias(flag)
        for name, flag in zip(TRACKED_AMENITIES, AMENITY_FLAG_COLUMNS)
    ]


def report_alias(name: str) -> str:
    """Report column name of an amenity: lower-cased, spaces as underscores."""
    return "has_" + name.lower().replace(" ", "_")


def holdout_threshold(test_share: float = DEFAULT_TEST_SHARE) -> int:
    return int(test_share * 2**32)


def in_holdout(
    key: str | Column = "id", seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE
) -> Column:
    """True when md5('<seed>:<key>') read as an unsigned 32-bit prefix is below the share.

    The rule depends on the key only, so membership is the same for every
    model, every run, any partitioning and any data size.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return prefix < F.lit(holdout_threshold(test_share))
