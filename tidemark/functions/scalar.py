"""Column expressions: labels, keys, NULL-safe arithmetic, binning and distances.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Placeholder written in place of a NULL key part before hashing; keys built elsewhere
# with the same convention stay comparable.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Earth radius in miles and the mile-to-kilometre factor used for great-circle distances.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: ColumnLike) -> Column:
    """Lower-case, turn each character outside ``[a-z0-9 ]`` into one space, capitalise words.

    Spaces are neither trimmed nor collapsed, so ``"small_business"`` becomes ``"Small Business"``
    and a clean label is left unchanged. NULL stays NULL.
    """
    return F.initcap(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9 ]", " "))


def composite_key(cols: Sequence[ColumnLike], sep: str = "|") -> Column:
    """Key parts joined by ``sep``; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def surrogate_key(cols: Sequence[ColumnLike], null_token: str = SURROGATE_KEY_NULL) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``, each NULL part replaced by a token.

    Integers hash as decimal digits and dates as ``yyyy-MM-dd``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(cols: Sequence[ColumnLike]) -> Column:
    """Row sum with NULL counted as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(cols: Sequence[ColumnLike]) -> Column:
    """First value minus the others, NULL counted as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Quotient, NULL when the denominator is 0 or either side is NULL; never raises."""
    return F.try_divide(_col(numerator), _col(denominator))


def width_bucket(expr: ColumnLike, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bin number: 0 below ``min_value``, ``num_buckets + 1`` at or above ``max_value``."""
    return F.width_bucket(_col(expr), F.lit(float(min_value)), F.lit(float(max_value)),
                          F.lit(int(num_buckets)))


def haversine_distance(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
                       unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles (``mi``) or km (``km``)."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    inner = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(inner))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def timestamp_ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall time of ``value`` (datetime or ISO text).

    Built from text, so the session time zone never shifts it.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A DATE literal from a date or ``yyyy-MM-dd`` text."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d")
    return F.lit(text).cast("date")
