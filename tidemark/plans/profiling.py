"""Profiling jobs over the raw loan table, and the end-to-end profile of landing files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import profile as prof
from tidemark.operators.joins import join_summary, materialize, measured
from tidemark.plans.landing import read_inferred_csv_lines
from tidemark.schemas import LOAN_KEY, RAW_BUSINESS_COLUMNS, RAW_NUMERIC_COLUMNS
from tidemark.sources.csv import utc_now
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table

# Number of most frequent values listed per column.
TOP_VALUES = 5
# Bins per numeric histogram.
HISTOGRAM_BINS = 10


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_loans_raw")


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and overall share of NULL cells of the raw loan table."""
    return prof.profile_overview(_raw(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, and NULLs or missing-value tokens, per raw column."""
    return prof.profile_missing(_raw(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully duplicated raw records on the business columns (load time and file ignored)."""
    return prof.profile_duplicates(_raw(spark, data_dir), RAW_BUSINESS_COLUMNS)


def profile_loan_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether (loan_id, customer_id) identifies a raw record."""
    return prof.profile_key(_raw(spark, data_dir), LOAN_KEY, RAW_BUSINESS_COLUMNS)


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and top values with shares for every raw business column."""
    return prof.profile_frequencies(_raw(spark, data_dir), RAW_BUSINESS_COLUMNS, TOP_VALUES)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop / remove-rows / impute / dominant-value alerts for the raw business columns."""
    return prof.profile_alerts(_raw(spark, data_dir), RAW_BUSINESS_COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the numeric raw columns."""
    return prof.profile_numeric(_raw(spark, data_dir), RAW_NUMERIC_COLUMNS)


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quartiles and distinct counts of the numeric raw columns."""
    return prof.profile_numeric_approx(_raw(spark, data_dir), RAW_NUMERIC_COLUMNS)


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histograms of the numeric raw columns."""
    return prof.profile_histograms(_raw(spark, data_dir), RAW_NUMERIC_COLUMNS, HISTOGRAM_BINS)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric raw columns."""
    return prof.profile_correlations(_raw(spark, data_dir), RAW_NUMERIC_COLUMNS)


def cumulative_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all loans loaded up to the end of each month.

    Each table adds one stored summary per month of loading; adding a later load reads none of the
    earlier ones again. A table that is added twice replaces its own summaries.
    """
    store = TableStore(spark)
    table = f"loan_months_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    for name in ("bank_loans_raw", "loan_updates"):
        rows = read_table(spark, data_dir, name).withColumn("month", F.trunc("loaded_at", "month"))
        summaries = prof.summarize_numeric(rows, RAW_NUMERIC_COLUMNS, by=["month"])
        store.write_batch(summaries, "profiles", table, name)
    stored = store.read_appended("profiles", table, summaries.schema)
    return prof.cumulative_profile(stored, "month")


def profile_csv_lines(lines: DataFrame) -> DataFrame:
    """Profile of each landing file, from its lines read with inferred types (see
    ``profile_table``): one set of sections per ``source_file``."""
    return profile_table(read_inferred_csv_lines(lines, keep_file=True), by=["source_file"])


def profile_table(data: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile of a table as one long table (``by`` columns, section, column_name, metric,
    value, text): overview, missing values, duplicates, top values, alerts, numeric distributions,
    histograms and correlations, per ``by`` group (for example per source file) or for the whole table.

    A histogram has ten bins of equal width, or one if all values are equal; ``text`` is where a bin
    begins. For a correlation ``text`` names the other column.

    The columns are stacked into (group, column, value) rows once, so every section is an
    aggregate grouped by column and group; nothing loops over groups on the driver.
    """
    by = list(by)
    cols = [c for c in data.columns if c not in by]
    if not cols:
        fields = ", ".join(f"`{b}` {t}" for b, t in data.select(*by).dtypes)
        return data.sparkSession.createDataFrame(
            [], (fields + ", " if fields else "") + "section string, column_name string, metric string, "
                                                  "value double, text string")
    numeric = [c for c in prof.numeric_columns(data) if c in cols]
    keys = [F.col(f"`{b}`") for b in by]
    text = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols)
                                       for x in (F.lit(c), F.lit(i), prof._text(data, c))])
    long = data.select(*keys, text.alias("column_name", "position", "value"))

    def metric(df: DataFrame, section: str, name: str, value, text_value=None) -> DataFrame:
        return df.select(*keys, F.lit(section).alias("section"), "column_name", F.lit(name).alias("metric"),
                         value.cast("double").alias("value"),
                         (text_value if text_value is not None else F.lit(None)).cast("string").alias("text"))

    per_column = long.groupBy(*keys, "column_name").agg(F.count(F.lit(1)).alias("_rows"),
                                                       F.count_if(F.col("value").isNull()).alias("_nulls"))
    missing = per_column.withColumn("_share", F.try_divide(F.col("_nulls").cast("double"), F.col("_rows")))
    overview = per_column.groupBy(*keys).agg(F.max("_rows").alias("_rows"), F.count(F.lit(1)).alias("_cols"),
                                             F.sum("_nulls").alias("_nulls")) \
        .withColumn("column_name", F.lit("*"))
    overview = overview.withColumn("_share", F.try_divide(F.col("_nulls").cast("double"),
                                                          F.col("_rows") * F.col("_cols")))
    patterns = data.groupBy(*keys, *[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    dups = patterns.groupBy(*keys).agg(
        F.count_if(F.col("_n") > 1).alias("_patterns"), F.sum(F.col("_n") - 1).alias("_surplus"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_dup_rows")) \
        .withColumn("column_name", F.lit("*"))
    counts = long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys, "column_name").orderBy(F.col("_n").desc(), F.col("value").asc_nulls_last())
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= TOP_VALUES) \
        .join(per_column.select(*keys, "column_name", "_rows"), by + ["column_name"]) if by else \
        counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= TOP_VALUES) \
        .join(per_column.select("column_name", "_rows"), ["column_name"])
    sections = [
        metric(overview, "overview", "rows", F.col("_rows")),
        metric(overview, "overview", "columns", F.col("_cols")),
        metric(overview, "overview", "missing_cells", F.col("_nulls")),
        metric(overview, "overview", "missing_share", F.col("_share")),
        metric(missing, "missing", "null_count", F.col("_nulls")),
        metric(missing, "missing", "null_share", F.col("_share")),
        metric(dups, "duplicates", "duplicate_patterns", F.col("_patterns")),
        metric(dups, "duplicates", "surplus_rows", F.col("_surplus")),
        metric(dups, "duplicates", "duplicated_rows", F.col("_dup_rows")),
        top.select(*keys, F.lit("frequencies").alias("section"), "column_name",
                   F.concat(F.lit("top"), F.col("_rank").cast("string")).alias("metric"),
                   F.try_divide(F.col("_n").cast("double"), F.col("_rows")).alias("value"),
                   F.col("value").alias("text")),
    ]
    shares = counts.groupBy(*keys, "column_name").agg(
        F.sum("_n").alias("_rows"), F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("_nulls"),
        F.max(F.when(F.col("value").isNotNull(), F.col("_n"))).alias("_top"))
    missing_share, top_share = (F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("_rows")), F.lit(0.0))
                                for c in ("_nulls", "_top"))
    alerts = shares.select(*keys, "column_name", missing_share.alias("_missing"), top_share.alias("_top"),
                           F.explode(prof.column_alerts(missing_share, top_share)).alias("_alert"))
    sections.append(alerts.select(
        *keys, F.lit("alerts").alias("section"), "column_name", F.col("_alert").alias("metric"),
        F.when(F.col("_alert") == "dominant_value", F.col("_top")).otherwise(F.col("_missing")).alias("value"),
        F.lit(None).cast("string").alias("text")))
    if numeric:
        nums = F.stack(F.lit(len(numeric)), *[x for c in numeric for x in (F.lit(c), F.col(f"`{c}`").cast("double"))])
        v = F.col("v")
        values = data.select(*keys, nums.alias("column_name", "v"))
        stats = values.groupBy(*keys, "column_name").agg(
            F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
            F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_stddev"), F.count_if(v == 0).alias("_zeros"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], 10_000).alias("_q"),
            F.approx_count_distinct(v, 0.01).alias("_distinct"))
        stats = measured(stats)
        for name, value in (("n", F.col("_n")), ("min", F.col("_min")), ("max", F.col("_max")),
                            ("mean", F.col("_mean")), ("stddev", F.col("_stddev")), ("zeros", F.col("_zeros")),
                            ("p25", F.col("_q")[0]), ("p50", F.col("_q")[1]), ("p75", F.col("_q")[2]),
                            ("approx_distinct", F.col("_distinct"))):
            sections.append(metric(stats, "numeric", name, value))
        sections.append(_histograms(values, stats, by))
        sections.append(prof.profile_correlations(data, numeric, by).select(
            *keys, F.lit("correlations").alias("section"), F.col("column_a").alias("column_name"),
            F.lit("pearson").alias("metric"), F.col("correlation").alias("value"), F.col("column_b").alias("text")))
    out = sections[0]
    for part in sections[1:]:
        out = out.unionByName(part)
    return out


def _histograms(values: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Bins of equal width for each column of ``values`` and group, between the ``_min`` and ``_max`` in ``stats``."""
    groups = [*by, "column_name"]
    keys = [F.col(f"`{g}`") for g in groups]
    width = (F.col("_max") - F.col("_min")) / HISTOGRAM_BINS
    place = F.when(width > 0, F.least(F.floor((F.col("v") - F.col("_min")) / width), F.lit(HISTOGRAM_BINS - 1))).otherwise(0)
    ranges = stats.where("_n > 0").select(*keys, "_min", "_max")
    placed = join_summary(values.where("v is not null"), ranges, groups, null_safe=True)
    counts = placed.groupBy(*keys, "_min", "_max").agg(
        F.array(*[F.count_if(place == i) for i in range(HISTOGRAM_BINS)]).alias("_counts"))
    bins = counts.select(*keys, "_min", width.alias("_width"), F.posexplode("_counts").alias("_bin", "_n"))
    return bins.where("_bin = 0 or _width > 0").select(
        *keys[:-1], F.lit("histogram").alias("section"), "column_name",
        F.concat(F.lit("bin"), (F.col("_bin") + 1).cast("string")).alias("metric"), F.col("_n").cast("double").alias("value"),
        (F.col("_min") + F.col("_bin") * F.col("_width")).cast("string").alias("text"))


def _stamp(now: datetime | None) -> str:
    return (now or utc_now()).strftime("%Y%m%d%H%M%S%f")[:-3]


def profile_file(spark: SparkSession, path: str, target: str, now: datetime | None = None,
                 name: str = "profile") -> DataFrame:
    """Read CSV file(s) at ``path`` with inferred types, profile them, and store the profile as
    ``<target>/<name>_<UTC yyyyMMddHHmmssSSS>``; returns the stored profile."""
    from tidemark.sources.csv import read_inferred_csv

    out = f"{target.rstrip('/')}/{name}_{_stamp(now)}"
    profile_table(materialize(read_inferred_csv(spark, path))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def profile_loan_file(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Profile every landing CSV file end to end (each file on its own: columns, missing
    values, duplicates, top values, distributions) and store the profiles under a UTC-stamped
    name (``profiles/loan_csv_<yyyyMMddHHmmssSSS>``); returns the stored profiles."""
    stamp = _stamp(now)
    # Every section reads the parsed lines, so they are parsed once and written to the shared folder.
    data = materialize(read_inferred_csv_lines(read_table(spark, data_dir, "loan_csv_lines"), keep_file=True))
    return TableStore(spark).publish(profile_table(data, by=["source_file"]), "profiles", f"loan_csv_{stamp}")
