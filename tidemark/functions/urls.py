"""URL parts by plain string splits.

These keep the quirks of split-based parsing on purpose: ports and ``#fragments`` stay,
nothing is percent-decoded, and a URL without a scheme still has a host (a real URL
parser would return NULL there).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.scalar import ColumnLike, _col

# Scheme prefixes removed before the host is cut out (case-sensitive).
HOST_PREFIXES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before the path is cut out.
PATH_PREFIXES = ("http://", "https://")


def _strip(c: Column, prefixes) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(c: ColumnLike) -> Column:
    """Text before the first ``/``, then before the first ``?``, after removing the schemes."""
    stripped = _strip(_col(c), HOST_PREFIXES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c: ColumnLike) -> Column:
    """Text after the host's first ``/`` up to ``?``, without the leading slash.

    With no ``/`` but a ``?`` the path is empty; with neither it is the whole remaining text.
    """
    stripped = _strip(_col(c), PATH_PREFIXES)
    slash = F.instr(stripped, "/")
    after_slash = F.split_part(F.substr(stripped, slash + 1), F.lit("?"), F.lit(1))
    return (F.when(stripped.isNull(), F.lit(None).cast("string"))
            .when(slash > 0, after_slash)
            .when(F.instr(stripped, "?") > 0, F.lit(""))
            .otherwise(stripped))


def url_parameter(c: ColumnLike, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL when absent or empty.

    Matching is a plain substring search, so ``source`` also matches inside ``utm_source=``.
    """
    after = F.split_part(_col(c), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
