"""Column expressions; each returns a native Spark ``Column``."""

from tidemark.functions.scalar import (
    composite_key,
    haversine_distance,
    normalize_label,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    width_bucket,
)
from tidemark.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "composite_key", "haversine_distance", "normalize_label", "safe_add", "safe_divide",
    "safe_subtract", "surrogate_key", "width_bucket", "url_host", "url_parameter", "url_path",
]
