"""CSV readers.

``parse_csv_lines`` turns landing-file lines (one row per line) into typed rows with a
rejection reason, using Spark's own CSV parser (``from_csv``) per line. It is a pure
projection: no shuffle, one pass, so a file of any size is split across tasks.

``read_typed_csv`` and ``read_inferred_csv`` read CSV files from storage directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.joins import measured

# Parser options: comma separated, double quotes around fields holding commas, a doubled
# quote inside quotes, spaces around a field removed.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

# Whole-number and decimal text accepted by the typed columns.
_BIGINT_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Holds the text of a line whose fields do not fit the schema.
UNREAD = "_unread"

REASON_FIELD_COUNT = "field_count"
REASON_TYPE = "type"
REASON_TOO_LONG = "too_long"


def _typed(field: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one parsed text field."""
    if type_name == "bigint":
        ok = field.rlike(_BIGINT_TEXT)
        value = F.when(ok, field.try_cast("bigint"))
    elif type_name == "double":
        ok = field.rlike(_DOUBLE_TEXT)
        value = F.when(ok, field.try_cast("double"))
    else:
        return field, F.lit(False)
    return value, field.isNotNull() & value.isNull()


def single_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lines`` with one row for each value of ``keys``; rows that repeat it are copies.

    Only the keys are shuffled to find the repeated ones, which are few. Their lines alone are
    then shuffled with their text.
    """
    repeated = measured(lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys))
    if repeated.isEmpty():
        return lines
    return lines.join(repeated, list(keys), "left_anti").unionByName(
        lines.join(repeated, list(keys), "left_semi").dropDuplicates(list(keys)))


def parse_csv_lines(lines: DataFrame, fields: Sequence[tuple[str, str]], widths: Mapping[str, int],
                    text_col: str = "line", number_col: str = "line_number",
                    keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """Parse CSV data lines by position into typed columns plus ``reason`` and ``line``.

    Line 1 of each file is its header and is skipped; blank lines are not data. A trailing
    carriage return belongs to the line break. Empty fields are NULL and text tokens such
    as ``NA`` stay text. ``reason`` is NULL for a loadable line, else the first broken rule:
    ``field_count`` (not exactly ``len(fields)`` fields), ``type`` (a field that does not
    convert exactly), ``too_long`` (text longer than its width). ``line`` keeps the stored
    text of rejected lines only. A line that was delivered twice, with the same file and number,
    counts once; equal lines with different numbers are rows of their own.
    """
    text = F.regexp_replace(F.col(text_col), "\r$", "")
    lines = single_lines(lines, [*keep, number_col])
    data = lines.where((F.col(number_col) != 1) & (F.trim(text) != "")).withColumn("_text", text)
    schema = ", ".join(f"`_f{i}` string" for i in range(len(fields))) + f", `{UNREAD}` string"
    # The parser fills the last column when a line has too few or too many fields.
    parsed = F.struct(F.from_csv(F.col("_text"), schema, CSV_LINE_OPTIONS | {"columnNameOfCorruptRecord": UNREAD})
                      .alias("_p"))
    # The parse runs once per line inside a generator; later filters on its fields (such as
    # "rejected lines only") stay above it instead of being inlined into many copies of it.
    data = data.select(*keep, number_col, text_col, F.inline(F.array(parsed)))

    values, type_bad, long_bad = [], [], []
    for i, (name, type_name) in enumerate(fields):
        raw = F.col(f"_p._f{i}")
        value, bad = _typed(raw, type_name)
        values.append(value.alias(name))
        type_bad.append(bad)
        if type_name == "string" and name in widths:
            long_bad.append(F.coalesce(F.length(raw) > widths[name], F.lit(False)))

    def any_of(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    reason = (F.when(F.col(f"_p.{UNREAD}").isNotNull(), F.lit(REASON_FIELD_COUNT))
              .when(any_of(type_bad), F.lit(REASON_TYPE))
              .when(any_of(long_bad), F.lit(REASON_TOO_LONG)))
    return data.select(
        *keep, F.col(number_col), *values,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col(text_col)).alias(text_col),
    )


def utc_now() -> datetime:
    """Current UTC wall time without a zone, as stored in TIMESTAMP_NTZ columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: StructType,
                   mode: str = "FAILFAST") -> DataFrame:
    """Read header-first CSV files by position into ``schema``, trimming spaces around fields.

    ``NA`` and similar tokens stay text (no ``nullValue`` is set); empty fields are NULL.
    FAILFAST stops the read at the first malformed row; PERMISSIVE loads NULLs instead.
    """
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true")
            .option("escape", '"')
            .option("mode", mode)
            .csv(path))


def read_inferred_csv(spark: SparkSession, path: str | list[str],
                      null_tokens: Sequence[str] = ("NA", "n/a")) -> DataFrame:
    """Read header-first UTF-8 CSV files, inferring column types, with ``null_tokens`` as NULL.

    Spark's reader takes a single ``nullValue``, so the tokens are read as text and each
    token becomes NULL afterwards; types are then inferred on the cleaned text with one
    extra pass over a sample of the data (``samplingRatio``).
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
           .option("escape", '"').option("encoding", "UTF-8").csv(path))
    return infer_types(nullify_tokens(raw, null_tokens))


def nullify_tokens(df: DataFrame, tokens: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Replace exact ``tokens`` by NULL in every string column but those in ``exclude``."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string" and tokens and field.name not in exclude:
            c = F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def infer_types(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Narrow each text column (but those in ``exclude``) to bigint, double or timestamp when
    every non-NULL value converts.

    The text columns are stacked into (column, value) rows and one grouped aggregate decides
    the types of all of them in a single pass.
    """
    string_cols = [f.name for f in df.schema.fields
                   if f.dataType.simpleString() == "string" and f.name not in exclude]
    if not string_cols:
        return df
    stacked = F.stack(F.lit(len(string_cols)), *[x for c in string_cols for x in (F.lit(c), F.col(f"`{c}`"))])
    v = F.col("v")
    verdicts = (df.select(stacked.alias("c", "v")).where(v.isNotNull()).groupBy("c").agg(
        F.bool_and(v.rlike(_BIGINT_TEXT) & v.try_cast("bigint").isNotNull()).alias("bigint"),
        F.bool_and(v.rlike(_DOUBLE_TEXT) & v.try_cast("double").isNotNull()).alias("double"),
        F.bool_and(F.try_to_timestamp(v).isNotNull()).alias("timestamp")).collect())
    found = {r["c"]: r for r in verdicts}
    out = []
    for field in df.schema.fields:
        name = field.name
        c = F.col(f"`{name}`")
        if name in string_cols:
            # A column without any value has nothing against the narrowest type.
            verdict = found.get(name) or {"bigint": True, "double": True, "timestamp": True}
            if verdict["bigint"]:
                c = c.cast("bigint")
            elif verdict["double"]:
                c = c.cast("double")
            elif verdict["timestamp"]:
                c = F.try_to_timestamp(c)
        out.append(c.alias(name))
    return df.select(*out)
