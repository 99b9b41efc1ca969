"""The loan pipeline on a worked example built here: which record wins, how values are
imputed and which indicators are set."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.loans import loan_features, stage_loans
from tidemark.schemas import RAW_LOAN_SCHEMA

LOAD1 = dt.datetime(2025, 1, 1)
LOAD2 = dt.datetime(2025, 1, 2)


def raw_row(loan, load, score, income, job, home, purpose, bankruptcies):
    return (loan, "C" + loan, "Fully Paid", 1000, "Short Term", score, income, job, home, purpose, 10.5, 7.0, "NA",
            3, 0, 500, 2000, bankruptcies, "0", load, f"data/batch_{1 if load == LOAD1 else 2}.csv")


ROWS = [
    raw_row("A", LOAD1, 700, 100, "2 years", "Home Mortgage", "other", "0"),
    raw_row("A", LOAD1, 700, 100, "2 years", "Home Mortgage", "other", "0"),
    raw_row("A", LOAD1, None, None, "2 years", "Home Mortgage", "other", "0"),
    raw_row("B", LOAD1, 650, 101, "2 years", "HaveMortgage", "Other", "0"),
    raw_row("C", LOAD1, 800, 900, "9 years", "Home Mortgage", "other", "0"),
    raw_row("C", LOAD2, None, None, "n/a", "Home Mortgage", "other", "0"),
    raw_row("D", LOAD1, None, None, "n/a", "Rent", "small_business", "0"),
    raw_row("E", LOAD1, 500, 9000, "5 years", "Rent", "small_business", "NA"),
    raw_row("F", LOAD1, 700, 399, "1 year", "Own Home", "buy a car", "0"),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, RAW_LOAN_SCHEMA)


def test_staging_picks_newest_then_most_complete(spark):
    staged = stage_loans(_raw(spark), now=dt.datetime(2025, 2, 1)).collect()
    by_loan = {r.loan_id: r for r in staged}
    assert sorted(by_loan) == ["A", "B", "C", "D", "E", "F"]
    assert {k: r.completeness_score for k, r in by_loan.items()} == {"A": 18, "B": 18, "C": 15, "D": 15, "E": 17,
                                                                      "F": 18}
    assert by_loan["C"].loaded_at == LOAD2 and by_loan["C"].credit_score is None
    assert by_loan["A"].credit_score == 700
    assert by_loan["B"].home_ownership == "Home Mortgage" and by_loan["B"].purpose == "Other"
    assert by_loan["D"].purpose == "Small Business" and by_loan["D"].years_in_current_job is None
    assert by_loan["E"].bankruptcies is None and by_loan["A"].bankruptcies == 0
    assert all(r.loaded_at_trans == dt.datetime(2025, 2, 1) for r in staged)


def test_features_impute_within_groups_then_globally(spark):
    staged = stage_loans(_raw(spark))
    feats = loan_features(staged, keep_columns=["loan_id"]).collect()
    by_loan = {r.loan_id: r.asDict() for r in feats}
    assert sorted(by_loan) == ["A", "B", "C", "D", "F"]
    assert {k: (v["credit_score"], v["anual_income"]) for k, v in by_loan.items()} == {
        "A": (700, 100), "B": (650, 101), "C": (650, 101), "D": (700, 200), "F": (700, 399)}
    assert by_loan["C"]["years_in_current_job_2_years"] == 1
    assert by_loan["D"]["years_in_current_job_2_years"] == 1 and by_loan["D"]["purpose_small_business"] == 1
    assert by_loan["F"]["purpose_buy_a_car"] == 1 and by_loan["F"]["home_ownership_own_home"] == 1
    # 1 key column + 11 numbers + status 1 + term 1 + job years 2 + home 3 + purpose 3.
    assert len(next(iter(by_loan.values()))) == 1 + 11 + 1 + 1 + 2 + 3 + 3


def test_each_known_category_sets_exactly_one_indicator(spark):
    feats = loan_features(stage_loans(_raw(spark)))
    blocks = {}
    for c in feats.columns:
        for prefix in ("loan_status_", "term_", "years_in_current_job_", "home_ownership_", "purpose_"):
            if c.startswith(prefix):
                blocks.setdefault(prefix, []).append(c)
    for cols in blocks.values():
        total = feats.select(sum(F.col(c) for c in cols).alias("t")).distinct().collect()
        assert [r.t for r in total] == [1]


def test_staging_is_idempotent_and_independent_of_partitioning(spark):
    raw = _raw(spark)
    now = dt.datetime(2025, 2, 1)
    once = stage_loans(raw, now)
    twice = stage_loans(once.drop("completeness_score", "loaded_at_trans").select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_LOAN_SCHEMA.fields]), now)
    a = sorted(tuple(r) for r in once.drop("completeness_score").collect())
    assert sorted(tuple(r) for r in stage_loans(raw.repartition(7), now).drop("completeness_score").collect()) == a
    assert twice.count() == once.count()


def test_impute_mode_and_mean_with_null_groups(spark):
    from tidemark.operators.features import impute_mean, impute_mode

    df = spark.createDataFrame([("a", 1, 10), ("a", 1, None), ("a", None, 20), ("a", 2, None),
                                (None, 5, 30), (None, None, None), ("b", None, None)],
                               "g string, m long, x long")
    got = sorted((tuple(r) for r in impute_mode(df, ["m"], ["g"]).collect()), key=str)
    # Group "a" mode 1, NULL group mode 5, group "b" falls back to the table mode (1).
    assert sorted(r[1] for r in got) == [1, 1, 1, 1, 2, 5, 5]
    means = impute_mean(df, ["x"], ["g"], cast_to={"x": "bigint"}).collect()
    assert sorted((r.g or "", r.x) for r in means) == [("", 30), ("", 30), ("a", 10), ("a", 15), ("a", 15),
                                                       ("a", 20), ("b", 20)]


def test_layers_stop_at_a_failed_check_and_are_replaced_on_rerun(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from tidemark.plans.loans import build_loans
    from tidemark.sources.store import TableStore
    from tidemark.sources.tables import read_table

    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemark-layers-"))
    raw = read_table(spark, sf001, "bank_loans_raw")
    stopped = build_loans(spark, raw, store).collect()
    assert [(r.layer, r.check_name, r.status) for r in stopped] == [("raw", "not_null_loan_id", "error")]
    clean = raw.where(F.col("loan_id").isNotNull() & F.col("customer_id").isNotNull())
    first = build_loans(spark, clean, store, stop_on_error=False).collect()
    assert [r.layer for r in first] == ["raw"] + ["staged"] * 2 + ["features"] * 11
    assert all((r.status == "pass") == (r.failures == 0) for r in first)
    assert [r.status for r in first[:3]] == ["pass"] * 3
    features = store.read("features", "bank_loan_features")
    for r in first[3:]:
        assert r.failures == features.where(F.col(r.check_name[len("not_null_"):]).isNull()).count()
    staged_rows = store.read("staged", "bank_loans").count()
    build_loans(spark, clean, store).collect()
    assert store.read("staged", "bank_loans").count() == staged_rows
    assert store.read("features", "bank_loan_features").count() < staged_rows


def test_sparse_staged_columns(spark, sf001):
    from tidemark.plans.loans import drop_sparse_loan_columns
    from tidemark.sources.store import TableStore

    report = {r.column_name: (r.null_share, r.dropped) for r in drop_sparse_loan_columns(spark, sf001).collect()}
    staged = TableStore(spark).read("staged", "bank_loans")
    total = staged.count()
    for c in staged.columns:
        share = staged.where(F.col(c).isNull()).count() / total
        assert abs(report[c][0] - share) < 1e-12 and report[c][1] == (share > 0.5)
    compact = TableStore(spark).read("staged", "bank_loans_compact")
    assert compact.columns == [c for c in staged.columns if not report[c][1]]
    assert compact.count() == total


def test_staging_a_dominant_key(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        # A third of the rows belong to one loan; its loads and completeness vary.
        loan = "HOT" if i % 3 == 0 else f"L{i}"
        load = LOAD1 + dt.timedelta(days=rnd.randint(0, 3))
        score = None if rnd.random() < 0.3 else 600 + rnd.randint(0, 200)
        rows.append(raw_row(loan, load, score, None if rnd.random() < 0.3 else 1000, "2 years", "Rent", "other",
                            "0"))
    df = spark.createDataFrame(rows, RAW_LOAN_SCHEMA).repartition(8)
    hot = [r for r in stage_loans(df).collect() if r.loan_id == "HOT"]
    assert len(hot) == 1
    newest = max(r[19] for r in rows if r[0] == "HOT")
    best = [r for r in rows if r[0] == "HOT" and r[19] == newest]
    most = max(sum(v is not None for v in r[:19]) - (r[12] == "NA") for r in best)
    assert hot[0].loaded_at == newest and hot[0].completeness_score == most
    candidates = sorted((r[5] is None, r[5] or 0, r[6] is None, r[6] or 0) for r in best
                        if sum(v is not None for v in r[:19]) - (r[12] == "NA") == most)
    assert (hot[0].credit_score is None, hot[0].credit_score or 0) == candidates[0][:2]
