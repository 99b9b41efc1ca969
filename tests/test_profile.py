"""Approximate profiles stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from tidemark.operators import profile as prof
from tidemark.schemas import RAW_NUMERIC_COLUMNS
from tidemark.sources.tables import read_table


def test_approximate_quartiles_and_distincts_within_bounds(spark, sf001):
    raw = read_table(spark, sf001, "bank_loans_raw")
    approx = {r.column_name: r for r in prof.profile_numeric_approx(raw, RAW_NUMERIC_COLUMNS).collect()}
    exact = {r.column_name: r for r in prof.profile_numeric(raw, RAW_NUMERIC_COLUMNS).collect()}
    for c in RAW_NUMERIC_COLUMNS:
        a, e = approx[c], exact[c]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        values = raw.where(F.col(c).isNotNull()).select(F.col(c).cast("double").alias("v"))
        for q, got in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            below = values.where(F.col("v") < got).count()
            at_most = values.where(F.col("v") <= got).count()
            target = q * a.n
            # Some rank of the returned value lies within 1% of n of the exact rank.
            assert below - 0.01 * a.n <= target <= at_most + 0.01 * a.n
        distinct = values.distinct().count()
        assert abs(a.approx_distinct - distinct) <= 0.05 * distinct


def test_frequencies_limit_per_column(spark, sf001):
    raw = read_table(spark, sf001, "bank_loans_raw")
    freq = prof.profile_frequencies(raw, ["loan_id", "term"], 5).collect()
    assert sum(1 for r in freq if r.column_name == "loan_id") == 5
    assert {r.rank for r in freq if r.column_name == "term"} <= {1, 2, 3, 4, 5}


def test_histogram_counts_add_up(spark, sf001):
    raw = read_table(spark, sf001, "bank_loans_raw")
    hist = prof.profile_histograms(raw, RAW_NUMERIC_COLUMNS, 10).collect()
    for c in RAW_NUMERIC_COLUMNS:
        total = sum(r.row_count for r in hist if r.column_name == c)
        assert total == raw.where(F.col(c).isNotNull()).count()


def test_approximate_keys_per_file_within_bound(spark, sf001):
    from tidemark.plans.loan_tables import approx_distinct_keys_per_file

    raw = read_table(spark, sf001, "bank_loans_raw")
    exact = {r.source_file: r for r in raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loan_id").alias("loans"),
        F.count_distinct("customer_id").alias("customers")).collect()}
    got = approx_distinct_keys_per_file(spark, sf001).collect()
    assert {r.source_file for r in got} == set(exact)
    for r in got:
        e = exact[r.source_file]
        assert r.rows == e.rows
        assert abs(r.approx_loans - e.loans) <= 0.05 * e.loans
        assert abs(r.approx_customers - e.customers) <= 0.05 * e.customers


def test_approximate_deciles_within_rank_bound(spark, sf001):
    from tidemark.plans.loan_tables import approx_amount_deciles_by_term

    raw = read_table(spark, sf001, "bank_loans_raw")
    amounts = raw.where(F.col("current_loan_amount").isNotNull() & (F.col("current_loan_amount") != 99999999))
    got = approx_amount_deciles_by_term(spark, sf001).collect()
    for term in {r.term for r in got}:
        values = sorted(r[0] for r in amounts.where(F.col("term").eqNullSafe(F.lit(term))).select(
            "current_loan_amount").collect())
        n = len(values)
        for r in (x for x in got if x.term == term):
            assert r.n == n
            below = sum(1 for v in values if v < r.amount)
            at_most = sum(1 for v in values if v <= r.amount)
            target = r.decile / 100 * n
            assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_cumulative_profile_follows_from_stored_summaries(spark, sf001):
    """Counts and ranges are exact, distinct values and median within their error."""
    import datetime as dt

    from tidemark.plans.profiling import RAW_NUMERIC_COLUMNS, cumulative_load_profile

    names = ["bank_loans_raw", "loan_updates"]
    found = cumulative_load_profile(spark, sf001).collect()
    again = cumulative_load_profile(spark, sf001).collect()  # replaces the summaries; medians are estimates
    assert {tuple(r)[:7] for r in again} == {tuple(r)[:7] for r in found}
    rows = [r for n in names for r in spark.read.parquet(f"{sf001}/{n}.parquet").select("loaded_at", *RAW_NUMERIC_COLUMNS).collect()]
    months = sorted({r.loaded_at.date().replace(day=1) for r in rows})
    assert len(found) == len(months) * len(RAW_NUMERIC_COLUMNS)
    for r in found:
        end = (r.month + dt.timedelta(days=32)).replace(day=1)
        values = [x[r.column_name] for x in rows if x.loaded_at.date() < end]
        known = [float(v) for v in values if v is not None]
        assert (r.n, r.missing, r.min, r.max) == (len(known), len(values) - len(known), min(known), max(known))
        assert abs(r.distinct_approx - len(set(known))) <= max(1, 0.05 * len(set(known)))
        assert sum(v <= r.median_approx for v in known) >= 0.49 * len(known) <= sum(v >= r.median_approx for v in known)


def test_exact_quartiles_without_a_set_partition_count(plain_spark):
    df = plain_spark.createDataFrame([(x,) for x in (1, 2, 3, 4, None)], "v int")
    found = prof.profile_numeric(df, ["v"]).collect()
    assert [(r.n, r.p25, r.p50, r.p75) for r in found] == [(4, 1.0, 2.0, 3.0)]
