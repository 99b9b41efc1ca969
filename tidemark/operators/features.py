"""Feature preparation: group-aware imputation and one-hot encoding.

Imputation statistics are small aggregates (one row per group, one row for the table).
They are computed with map-side partial aggregation, then joined back to the rows:
the group table behind a size-checked broadcast, the table-wide row as literals.
A window over "the whole table" or over a few large groups would run in one task per
group; the aggregate-and-join plan does not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import asc, best_row_per_key, desc
from tidemark.operators.joins import join_summary, materialize, measured



def _q(name: str) -> Column:
    return F.col(f"`{name}`")


class GroupStatistics:
    """Imputation statistics of a table from one aggregate pass (grouping sets).

    One scan counts rows per (group, value) for every mode column and sums every mean column
    per group; the result, one row per group and distinct value, is materialised once. Group
    modes, group means, table-wide modes and means, and the distinct values of every column
    involved all come from that small table.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], mode_cols: Sequence[str] = (),
                 mean_cols: Sequence[str] = ()):
        self.by, self.mode_cols, self.mean_cols = list(by), list(mode_cols), list(mean_cols)
        self.types = {c: df.schema[c].dataType.simpleString() for c in self.by + self.mode_cols + self.mean_cols}
        sets = [[_q(b) for b in self.by] + [_q(m)] for m in self.mode_cols] + [[_q(b) for b in self.by]]
        grouping = [_q(b) for b in self.by] + [_q(m) for m in self.mode_cols]
        aggs = [F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set")]
        aggs += [x for c in self.mean_cols for x in (F.sum(_q(c).cast("double")).alias(f"_sum_{c}"),
                                                     F.count(_q(c)).alias(f"_cnt_{c}"))]
        table = df.groupingSets(sets, *grouping).agg(*aggs)
        self.table = materialize(table)
        # grouping_id bit i (from the left, over `grouping`) is 1 when that column is not grouped.
        width = len(grouping)
        self._set_ids = {}
        for j, m in enumerate(self.mode_cols):
            bits = 0
            for i, _ in enumerate(grouping):
                if i >= len(self.by) and i - len(self.by) != j:
                    bits |= 1 << (width - 1 - i)
            self._set_ids[m] = bits
        self._group_set = sum(1 << (width - 1 - i) for i in range(len(self.by), width))

    def _mode_rows(self, m: str) -> DataFrame:
        return self.table.where((F.col("_set") == self._set_ids[m]) & _q(m).isNotNull()) \
            .select(*[_q(b) for b in self.by], _q(m), "_n")

    def group_table(self) -> DataFrame:
        """One row per group: ``_g_<c>`` holds the group's mode or mean of each column.

        One aggregate over the statistics gives all of them. It is written, so that Spark joins
        it by its measured size and need not shuffle the rows that are filled.
        """
        values = [F.max(F.when(F.col("_set") == self._group_set, F.try_divide(F.col(f"_sum_{c}"), F.col(f"_cnt_{c}"))))
                  .alias(f"_g_{c}") for c in self.mean_cols]
        for m in self.mode_cols:
            # The most rows, then the lowest value.
            counted = F.when((F.col("_set") == self._set_ids[m]) & _q(m).isNotNull(), F.struct(-F.col("_n"), _q(m).alias("v")))
            values.append(F.min(counted)["v"].alias(f"_g_{m}"))
        return measured(self.table.groupBy(*[_q(b) for b in self.by]).agg(*values))

    def table_values(self) -> dict:
        """Table-wide fallback per column: the mode (ties to the lowest value) or the mean,
        all taken from the statistics table in one job."""
        parts = []
        for i, m in enumerate(self.mode_cols):
            totals = self._mode_rows(m).groupBy(_q(m)).agg(F.sum("_n").alias("_t"))
            top = best_row_per_key(totals.withColumn("_all", F.lit(1)), ["_all"], [desc("_t"), asc(m)])
            parts.append(top.select(F.lit(i).alias("_i"), _q(m).cast("string").alias("_mode"),
                                    F.lit(None).cast("double").alias("_mean")))
        if self.mean_cols:
            sums = self.table.where(F.col("_set") == self._group_set).agg(
                *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_cnt_{c}")).alias(c) for c in self.mean_cols])
            for j, c in enumerate(self.mean_cols):
                parts.append(sums.select(F.lit(len(self.mode_cols) + j).alias("_i"),
                                         F.lit(None).cast("string").alias("_mode"), F.col(c).alias("_mean")))
        out = {c: None for c in self.mode_cols + self.mean_cols}
        if not parts:
            return out
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        names = self.mode_cols + self.mean_cols
        for r in union.collect():
            name = names[r["_i"]]
            out[name] = r["_mean"] if name in self.mean_cols else r["_mode"]
        # Modes travel as text; the imputation casts them back to the column's type.
        return out

    def distinct_values(self, cols: Sequence[str]) -> dict[str, list[str]]:
        """Distinct non-NULL values (as text, sorted) of group and mode columns. They come
        to the driver, as each names a column of the feature table."""
        parts = []
        for c in cols:
            rows = self.table.where(F.col("_set") == (self._set_ids[c] if c in self.mode_cols else self._group_set))
            parts.append(rows.where(_q(c).isNotNull()).select(F.lit(c).alias("k"), _q(c).cast("string").alias("v")))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        out: dict[str, list[str]] = {c: [] for c in cols}
        for r in union.distinct().collect():
            out[r["k"]].append(r["v"])
        return {c: sorted(v) for c, v in out.items()}


def impute_from(df: DataFrame, stats: GroupStatistics, cast_to: Mapping[str, str] | None = None) -> DataFrame:
    """Fill NULLs of the statistics' mode and mean columns: the group's value, else the table's.

    The group table is joined back; the table-wide values
    are literals. Means cast to an integer type are rounded half away from zero first.
    """
    cast_to = dict(cast_to or {})
    fallback = stats.table_values()
    groups = stats.group_table()
    if stats.by:
        joined = join_summary(df, groups, stats.by, "left", null_safe=True)
    else:
        joined = df.crossJoin(F.broadcast(groups))
    out = []
    for c in df.columns:
        if c in stats.mode_cols:
            t = stats.types[c]
            value = F.coalesce(_q(c), F.col(f"_g_{c}"), F.lit(fallback[c]).cast(t)).cast(t)
        elif c in stats.mean_cols:
            value = F.coalesce(_q(c).cast("double"), F.col(f"_g_{c}"), F.lit(fallback[c]).cast("double"))
            target = cast_to.get(c)
            if target:
                if target in ("bigint", "int", "long", "integer", "smallint", "tinyint"):
                    value = F.round(value, 0)
                value = value.cast(target)
        else:
            value = _q(c)
        out.append(value.alias(c))
    return joined.select(*out)


def impute_mode(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Each NULL in ``cols`` becomes its group's mode, else the table's mode.

    Groups are ``by`` values with NULL as its own group; both statistics come from the
    original values of ``df``, and ties take the lowest value.
    """
    return impute_from(df, GroupStatistics(df, by, mode_cols=cols))


def impute_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                cast_to: Mapping[str, str] | None = None) -> DataFrame:
    """Each NULL in ``cols`` becomes its group's mean, else the table's mean.

    With ``cast_to`` an integer type, the value is rounded half away from zero first.
    """
    return impute_from(df, GroupStatistics(df, by, mean_cols=cols), cast_to=cast_to)


def slugify(value: str) -> str:
    """Column-name-safe text: lower case, runs of spaces or hyphens as ``_``, other characters
    outside ``[a-z0-9_]`` removed, ``_`` before a leading digit."""
    s = re.sub(r"[ -]+", "_", value.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    if s[:1].isdigit():
        s = "_" + s
    return s


def discover_categories(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values of every column in ``cols``, found by one distributed job.

    Values are compared as text and sorted by character code.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("k"), _q(c).cast("string").alias("v")) for c in cols]))
    distinct = (df.select(pairs.alias("p")).select("p.k", "p.v").where(F.col("v").isNotNull()).distinct())
    found: dict[str, list[str]] = {c: [] for c in cols}
    for row in distinct.collect():
        found[row["k"]].append(row["v"])
    return {c: sorted(v) for c, v in found.items()}


# Symbols spelled out in indicator names, so that "< 1 year" and "1 year" stay apart.
_SPELLED_SYMBOLS = {"<": " lt ", ">": " gt ", "+": " plus ", "&": " and ", "%": " pct "}


def indicator_slug(value: str) -> str:
    """``slugify`` with comparison and plus signs spelled out and repeated ``_`` collapsed.

    A value with unusual spacing or capitals, such as ``"CHARGED OFF"`` or ``"Take A Trip "``,
    shares this text with the usual spelling. It gets a checksum of its own, so the name of a
    value never depends on which other values occur.
    """
    slug = value
    for sym, word in _SPELLED_SYMBOLS.items():
        slug = slug.replace(sym, word)
    slug = re.sub("_+", "_", slugify(slug)).strip("_")
    usual = " ".join(w[:1] + w[1:].lower() for w in value.split()) == value and not value[:1].islower()
    return slug if usual else f"{slug}_{zlib.crc32(value.encode()):08x}"


def indicator_name(column: str, value: str, naming: str) -> str:
    """Name of the indicator column for ``value``: ``<column>_<slug>`` by default,
    ``'value'`` (quoted) or the bare value on request."""
    if naming == "slug":
        return f"{column}_{indicator_slug(value)}"
    if naming == "quoted":
        return f"'{value}'"
    if naming == "value":
        return value
    raise ValueError(f"unknown naming {naming!r}")


def one_hot(df: DataFrame, cols: Sequence[str], categories: Mapping[str, Sequence[str]] | None = None,
            naming: str = "slug", drop_source: bool = True) -> DataFrame:
    """One 0/1 integer column per category value of each column in ``cols``; no level is dropped.

    Categories are discovered in one job unless given (give them to score new data with the
    training columns; unseen values then get all zeros). A NULL category sets no indicator.
    Indicator blocks follow ``cols`` order, values sorted by character code. Names come from
    ``indicator_name``; should two still be equal ignoring case, the later one gets ``_2``.
    """
    cats = dict(categories) if categories is not None else discover_categories(df, cols)
    new_cols, seen = [], {}
    for c in cols:
        for v in cats.get(c, []):
            base = name = indicator_name(c, v, naming)
            suffix = 1
            while name.lower() in seen:
                suffix += 1
                name = f"{base}_{suffix}"
            seen[name.lower()] = name
            new_cols.append(F.when(_q(c).cast("string") == F.lit(v), F.lit(1)).otherwise(F.lit(0))
                            .cast("int").alias(name))
    kept = [_q(c) for c in df.columns if not (drop_source and c in cols)]
    return df.select(*kept, *new_cols)
