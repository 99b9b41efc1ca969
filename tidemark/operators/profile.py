"""Distributed profiling: overview, missing values, duplicates, keys, frequencies, alerts,
numeric summaries, histograms and correlations.

Every profile is a handful of aggregates over the whole table (partial aggregation on each
partition, then a small merge); results are small tables, one row per column or pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tidemark.operators.joins import join_summary
from tidemark.operators.ordered import running_count
from tidemark.operators.reshape import double_text

# Text tokens that stand for a missing value in the loan files.
MISSING_TOKENS = ("NA", "n/a")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _text(df: DataFrame, c: str) -> Column:
    data_type = df.schema[c].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return double_text(_q(c))
    return _q(c).cast("string")


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, position, value as text) per row and column: one Expand, no shuffle."""
    stacked = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols)
                                          for x in (F.lit(c), F.lit(i), _text(df, c))])
    return df.select(stacked.alias("column_name", "position", "value"))


def profile_overview(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``column_count``, ``missing_cells`` (NULL cells), ``missing_share``."""
    n_cols = len(df.columns)
    nulls = sum((F.count_if(_q(c).isNull()) for c in df.columns), F.lit(0).cast("bigint"))
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("missing_cells"))
    return agg.select(
        "row_count", F.lit(n_cols).cast("int").alias("column_count"), F.col("missing_cells").cast("bigint"),
        F.try_divide(F.col("missing_cells").cast("double"), F.col("row_count") * F.lit(n_cols)).alias("missing_share"))


def profile_missing(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per column: NULL count and share, and NULL-or-token count and share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_q(c).isNull()).alias(f"n{i}"))
        if isinstance(df.schema[c].dataType, StringType):
            aggs.append(F.count_if(_q(c).isNull() | _q(c).isin(list(tokens))).alias(f"m{i}"))
        else:
            aggs.append(F.count_if(_q(c).isNull()).alias(f"m{i}"))
    stacked = F.stack(F.lit(len(df.columns)), *[x for i, c in enumerate(df.columns)
                                                for x in (F.lit(c), F.lit(i), F.col(f"n{i}"), F.col(f"m{i}"))])
    wide = df.agg(*aggs)
    long = wide.select("_rows", stacked.alias("column_name", "position", "null_count", "missing_count"))
    rows = F.col("_rows").cast("double")
    return long.orderBy("position").select(
        "column_name", F.col("null_count").cast("bigint"), F.try_divide(F.col("null_count"), rows).alias("null_share"),
        F.col("missing_count").cast("bigint"), F.try_divide(F.col("missing_count"), rows).alias("missing_share"))


def profile_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``duplicate_patterns`` (value combinations seen more than once), ``surplus_rows``
    (rows minus distinct combinations) and ``duplicated_rows`` (rows in a repeated combination)."""
    cols = list(cols) if cols is not None else list(df.columns)
    patterns = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return patterns.agg(
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_patterns"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicated_rows"))


def profile_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Tests a candidate key: rows, distinct keys, rows with a NULL key part, keys on more than
    one row, and keys whose rows differ in ``cols`` (NULL equals NULL).

    Two stacked aggregates: distinct (key, values) pairs first, then per key. Both combine
    map-side, so a key shared by a third of the rows is reduced before any shuffle.
    """
    variants = (df.groupBy(*[_q(k) for k in keys], *[_q(c) for c in cols if c not in keys])
                .agg(F.count(F.lit(1)).alias("_n")))
    per_key = variants.groupBy(*[_q(k) for k in keys]).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | _q(k).isNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).cast("bigint").alias("conflicting_keys"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, position, value, row_count) for every column and value as text, NULL included."""
    return (_long_form(df, cols).groupBy("column_name", "position", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def profile_frequencies(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """Per column: distinct non-NULL values and the ``k`` most frequent values with their shares.

    Ranking is by row count descending, then value ascending with NULL last. The
    ``row_number() <= k`` filter lets Spark keep only the top ``k`` per column in each task
    before the shuffle, so a column with millions of values sends k rows per task.
    """
    counts = value_counts(df, cols)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_last())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # Counted from the same value counts (no filter below the aggregate), so the counting
    # shuffle is shared with the top-k branch.
    distinct = counts.groupBy("column_name").agg(F.count_if(F.col("value").isNotNull()).alias("distinct_count"))
    out = top.join(distinct, "column_name", "left").crossJoin(F.broadcast(total))
    return out.orderBy("position", "rank").select(
        "column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("rank").cast("int"), "value", F.col("row_count").cast("bigint"),
        F.try_divide(F.col("row_count").cast("double"), F.col("_total")).alias("share"))


def column_alerts(missing: Column, top: Column, drop_above: float = 0.5, rows_below: float = 0.01,
                  dominant_above: float = 0.5) -> Column:
    """The alerts of a column, as an array, from its missing share and the share of its top value."""
    return F.array_compact(F.array(
        F.when(missing > drop_above, F.lit("drop_column")),
        F.when((missing > 0) & (missing < rows_below), F.lit("drop_rows")),
        F.when((missing >= rows_below) & (missing <= drop_above), F.lit("impute")),
        F.when(top > dominant_above, F.lit("dominant_value"))))


def profile_alerts(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS,
                   drop_above: float = 0.5, rows_below: float = 0.01, dominant_above: float = 0.5) -> DataFrame:
    """Alerts per column from its missing share ``m`` (NULL or token) and top value share.

    ``drop_column`` when m > 0.5; ``drop_rows`` when 0 < m < 0.01; ``impute`` when
    0.01 <= m <= 0.5; ``dominant_value`` when the most frequent non-missing value covers more
    than half of all rows. Columns without an alert give no row.
    """
    long = _long_form(df, cols)
    missing = F.col("value").isNull() | F.col("value").isin(list(tokens))
    counts = long.where(~missing).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy("column_name").agg(F.max("_n").alias("_top"))
    miss = long.groupBy("column_name", "position").agg(F.count_if(missing).alias("_missing"),
                                                       F.count(F.lit(1)).alias("_rows"))
    stats = miss.join(top, "column_name", "left").select(
        "column_name", "position",
        F.try_divide(F.col("_missing").cast("double"), F.col("_rows")).alias("missing_share"),
        F.try_divide(F.coalesce(F.col("_top"), F.lit(0)).cast("double"), F.col("_rows")).alias("top_share"))
    alerts = column_alerts(F.col("missing_share"), F.col("top_share"), drop_above, rows_below, dominant_above)
    return (stats.select("*", F.explode(alerts).alias("alert"))
            .orderBy("position", "alert")
            .select("column_name", "alert", "missing_share", "top_share"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """(column_name, q, value): smallest value with at least q x n values <= it, per column.

    Counts per distinct value first (combined map-side), then running counts over range
    partitions of (column, value), so no column's values pass through a single task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("v")) for c in cols])).alias("p")) \
        .select("p.column_name", "p.v").where(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_count(counts, ["column_name"], "v", "_n")
    hits = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col("v"))).alias(f"q{i}")
            for i, q in enumerate(qs)]
    wide = cum.groupBy("column_name").agg(*hits)
    stacked = F.stack(F.lit(len(qs)), *[x for i, q in enumerate(qs) for x in (F.lit(q), F.col(f"q{i}"))])
    return wide.select("column_name", stacked.alias("q", "value"))


def _numeric_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, position, v) for every numeric column: one Expand, no shuffle."""
    stacked = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols)
                                          for x in (F.lit(c), F.lit(i), _q(c).cast("double"))])
    return df.select(stacked.alias("column_name", "position", "v"))


def profile_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column, over non-NULL values: n, min, max, mean, sample stddev (NULL when
    n < 2), exact quartiles p25/p50/p75 (smallest v with at least q x n values <= v) and zeros.

    The columns are stacked into (column, value) rows so that one small set of aggregates,
    grouped by column, serves every column."""
    v = F.col("v")
    basic = _numeric_long(df, cols).groupBy("column_name", "position").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"), F.count_if(v == 0).alias("zeros"))
    qs = _exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide_q = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"))
    return (basic.join(wide_q, "column_name", "left").orderBy("position").select(
        "column_name", F.col("n").cast("bigint"), "min", "max", "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "p25", "p50", "p75",
        F.col("zeros").cast("bigint")))


def profile_numeric_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000,
                           distinct_rsd: float = 0.01) -> DataFrame:
    """Per numeric column in one pass: exact n, min and max; approximate quartiles (rank error
    at most n / ``accuracy``) and distinct count (HyperLogLog++ with relative standard
    deviation ``distinct_rsd``; the 5% bound is 5 standard deviations)."""
    v = F.col("v")
    out = _numeric_long(df, cols).groupBy("column_name", "position").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.approx_count_distinct(v, distinct_rsd).alias("approx_distinct"))
    return out.orderBy("position").select(
        "column_name", F.col("n").cast("bigint"), "min", "max",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        F.col("approx_distinct").cast("bigint"))


def profile_histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per numeric column over non-NULL values; bin i covers
    [min + (i-1)w, min + iw), the maximum falls in the last bin, and all values fall in bin 1
    when min = max. Empty bins are listed with 0."""
    spark = df.sparkSession
    bounds = df.agg(*[x for c in cols for x in (F.min(_q(c).cast("double")).alias(f"mn_{c}"),
                                                F.max(_q(c).cast("double")).alias(f"mx_{c}"))]).first()
    edges = []
    for i, c in enumerate(cols):
        lo, hi = bounds[f"mn_{c}"], bounds[f"mx_{c}"]
        if lo is None:
            continue
        edges.append((c, i, float(lo), float(hi)))
    if not edges:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, row_count bigint")
    cases = []
    for c, i, lo, hi in edges:
        w = (hi - lo) / bins
        v = _q(c).cast("double")
        b = F.lit(1) if w == 0 else F.least(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
        cases.append(F.struct(F.lit(c).alias("column_name"), F.when(v.isNotNull(), b).alias("bin")))
    counts = (df.select(F.explode(F.array(*cases)).alias("p")).select("p.column_name", "p.bin")
              .where(F.col("bin").isNotNull()).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid_rows = []
    for c, i, lo, hi in edges:
        w = (hi - lo) / bins
        n_bins = 1 if w == 0 else bins
        for b in range(1, n_bins + 1):
            lower = lo + (b - 1) * w
            upper = lo + b * w
            grid_rows.append((c, i, b, lower, upper))
    grid = spark.createDataFrame(grid_rows, "column_name string, position int, bin int, lower double, upper double")
    joined = join_summary(counts, grid, ["column_name", "bin"], "right")
    return joined.orderBy("position", "bin").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def profile_correlations(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation and pair count for every pair of columns (a before b), over rows
    where both are non-NULL; NULL when fewer than two pairs or either side is constant.

    One aggregate over the rows as they are holds the regression sums of all pairs, for the whole
    table or for each ``by`` group."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    keys = [_q(b) for b in by]
    if not pairs:
        none = {"column_a": "string", "column_b": "string", "n_pairs": "bigint", "correlation": "double"}
        return df.select(*keys, *[F.lit(None).cast(t).alias(c) for c, t in none.items()]).where(F.lit(False))
    sums = []
    for j, (a, b) in enumerate(pairs):
        x, y = _q(a).cast("double"), _q(b).cast("double")
        sums.append(F.struct(F.lit(j).alias("_position"), F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                             F.regr_count(y, x).alias("n_pairs"), F.regr_sxy(y, x).alias("_sxy"),
                             F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy")))
    out = df.groupBy(*keys).agg(F.array(*sums).alias("_sums")).select(*keys, F.inline("_sums"))
    varies = (F.col("n_pairs") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    corr = F.when(varies, F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))))
    return out.orderBy(*keys, "_position").select(*keys, "column_a", "column_b", "n_pairs", corr.alias("correlation"))


#: Accuracy of stored sketches: distinct counts within about 1%, ranks within about 0.2%.
_HLL_BITS, _KLL_SIZE = 14, 2000


def summarize_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One small row per column (and ``by`` group) from which profiles of any union of groups follow:
    counts, range and sketches of the distinct values and of the distribution."""
    stats = []
    for c in cols:
        v = _q(c).cast("double")
        stats.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("n"), F.count_if(v.isNull()).alias("missing"),
            F.min(v).alias("min"), F.max(v).alias("max"),
            F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v)), _HLL_BITS).alias("distinct_values"),
            F.kll_sketch_agg_double(v, _KLL_SIZE).alias("distribution")))
    keys = [_q(b) for b in by]
    return df.groupBy(*keys).agg(F.array(*stats).alias("found")).select(*keys, F.inline("found"))


def cumulative_profile(summaries: DataFrame, order: str) -> DataFrame:
    """Profile of everything up to each value of ``order``, per column, from ``summarize_numeric`` rows.

    A step may have several summaries, such as those of several loads. They are merged first, so
    the windows hold one row per step and column, whatever the number of rows summarised.
    """
    steps = summaries.groupBy("column_name", _q(order)).agg(
        F.sum("n").alias("n"), F.sum("missing").alias("missing"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_union_agg("distinct_values").alias("distinct_values"),
        F.kll_merge_agg_double("distribution").alias("distribution"))
    so_far = Window.partitionBy("column_name").orderBy(_q(order)).rowsBetween(Window.unboundedPreceding, 0)
    merged = steps.select(
        _q(order), "column_name", *[total(c).over(so_far).alias(c) for c, total in (
            ("n", F.sum), ("missing", F.sum), ("min", F.min), ("max", F.max))],
        F.hll_union_agg("distinct_values").over(so_far).alias("distinct_values"),
        F.kll_merge_agg_double("distribution").over(so_far).alias("distribution"))
    return merged.select(
        _q(order), "column_name", "n", "missing", "min", "max",
        F.hll_sketch_estimate("distinct_values").alias("distinct_approx"),
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("distribution", F.lit(0.5))).alias("median_approx"))
