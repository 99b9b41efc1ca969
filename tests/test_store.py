"""Written tables, catalog entries and names that must not depend on other runs or values."""

import pytest
from pyspark.sql import functions as F


def test_earlier_results_survive_a_new_version_and_a_failed_one(spark, scratch):
    from tidemark.sources.store import TableStore

    store = TableStore(spark, scratch)
    first = store.publish(spark.range(3), "layer", "numbers")
    store.publish(spark.range(5), "layer", "numbers")
    with pytest.raises(Exception):
        store.publish(spark.range(7).select(F.raise_error(F.lit("stop")).alias("id")), "layer", "numbers")
    assert first.count() == 3 and store.read("layer", "numbers").count() == 5


def test_registering_leaves_existing_tables_alone(spark, scratch):
    from tidemark.sources.catalog import register_tables

    spark.range(4).write.parquet(f"{scratch}/kept.parquet")
    register_tables(spark, "tidemark_test_catalog", scratch, ["kept"])
    spark.range(9).write.parquet(f"{scratch}/other/kept.parquet")
    register_tables(spark, "tidemark_test_catalog", f"{scratch}/other", ["kept"])
    assert spark.table("tidemark_test_catalog.kept").count() == 4


def test_indicator_names_come_from_the_value_alone(spark):
    from tidemark.operators.features import one_hot

    few = one_hot(spark.createDataFrame([("Charged Off",)], "s string"), ["s"]).columns
    more = one_hot(spark.createDataFrame([("Charged Off",), ("CHARGED OFF",), ("Charged Off ",)], "s string"), ["s"]).columns
    assert few == ["s_charged_off"] and set(few) < set(more) and len(more) == 3


def test_thousands_of_categories(spark):
    from tidemark.operators.features import discover_categories

    df = spark.range(5000).select(F.concat(F.lit("Value "), F.col("id")).alias("s"))
    assert len(discover_categories(df, ["s"])["s"]) == 5000


def test_neighbours_match_lag_without_exchange_reuse(spark):
    from pyspark.sql import Window

    from tidemark.operators.dedup import Order
    from tidemark.operators.ordered import with_neighbors

    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"), F.hash("id").alias("extra"))
        got = with_neighbors(df, ["g"], [Order("v")], lag_cols=["v"], num_partitions=7)
        want = df.withColumn("w", F.lag("v").over(Window.partitionBy("g").orderBy("v")))
        assert got.join(want, "v").where(~F.col("prev_v").eqNullSafe(F.col("w"))).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_a_folder_table_streams_each_row_once(spark, scratch):
    from tidemark.streaming.common import read_table_stream, run_to_end

    spark.range(1000).repartition(3).write.parquet(f"{scratch}/numbers.parquet")
    stream = read_table_stream(spark, scratch, "numbers", spark.range(1).schema)
    run_to_end(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == 1000


def test_doubles_in_plain_digits(spark):
    from tidemark.operators.reshape import double_text

    values = [12345678.9, 0.0001, 1e20, -1.5e-7, 0.0, -3.25, 1e7]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t")).collect()
    assert all("E" not in r.t and float(r.t) == r.v for r in rows) and rows[0].t == "12345678.9"


def test_a_computed_table_leaves_no_shuffled_files(spark):
    import glob
    import tempfile
    import time

    from tidemark.operators.joins import materialize

    def shuffled():
        return set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    kept = materialize(spark.range(10_000).repartition(7, "id"))
    end = time.time() + 10
    while shuffled() - before and time.time() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffled() - before and kept.count() == 10_000
