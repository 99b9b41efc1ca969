"""Properties checked on generated tables against plain Python versions of the same rules."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions import normalize_label
from tidemark.operators.dedup import asc, best_row_per_key, desc
from tidemark.operators.features import impute_mode
from tidemark.operators.ordered import running_count, with_neighbors
from tidemark.operators.reshape import unpivot

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(-5, 5))
rows = st.lists(st.tuples(keys, values, st.integers(0, 3)), min_size=0, max_size=40)


@SETTINGS
@given(rows)
def test_best_row_per_key_matches_python(spark, data):
    df = spark.createDataFrame(data, "k string, v int, t int")
    got = sorted((tuple(r) for r in best_row_per_key(df, ["k"], [desc("t"), asc("v")]).collect()), key=str)
    best = {}
    for k, v, t in data:
        rank = (-t, v is None, v if v is not None else 0)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, v, t))
    assert got == sorted((r for _, r in best.values()), key=str)
    again = best_row_per_key(best_row_per_key(df, ["k"], [desc("t"), asc("v")]), ["k"], [desc("t"), asc("v")])
    assert sorted((tuple(r) for r in again.collect()), key=str) == got


@SETTINGS
@given(rows, st.integers(1, 6))
def test_neighbors_match_window_for_any_partition_count(spark, data, parts):
    df = spark.createDataFrame(data, "k string, v int, t int")
    nb = with_neighbors(df, ["k"], [asc("v")], lag_cols=["v"], lead_cols=["v"], num_partitions=parts)
    got = Counter(tuple(r) for r in nb.select("k", "v", "prev_v", "next_v").collect())
    w = Window.partitionBy("k").orderBy(F.col("v").asc_nulls_last())
    ref = df.select("k", "v", F.lag("v").over(w), F.lead("v").over(w))
    assert got == Counter(tuple(r) for r in ref.collect())


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 20), st.integers(1, 4)), min_size=1, max_size=30,
                unique_by=lambda r: (r[0], r[1])), st.integers(1, 5))
def test_running_count_matches_python(spark, data, parts):
    df = spark.createDataFrame(data, "k string, v int, n int")
    got = {(r.k, r.v): (r._cum, r._total) for r in running_count(df, ["k"], "v", "n", parts).collect()}
    groups = defaultdict(list)
    for k, v, n in data:
        groups[k].append((v, n))
    want = {}
    for k, items in groups.items():
        total, cum = sum(n for _, n in items), 0
        for v, n in sorted(items):
            cum += n
            want[(k, v)] = (cum, total)
    assert got == want


@SETTINGS
@given(rows)
def test_imputation_keeps_known_values_and_fills_the_rest(spark, data):
    df = spark.createDataFrame(data, "k string, v int, t int")
    out = impute_mode(df, ["v"], ["k"]).collect()
    assert Counter((r.k, r.t) for r in out) == Counter((k, t) for k, _, t in data)
    known = Counter((k, v, t) for k, v, t in data if v is not None)
    assert not known - Counter((r.k, r.v, r.t) for r in out)
    if any(v is not None for _, v, _ in data):
        assert all(r.v is not None for r in out)


@SETTINGS
@given(st.lists(st.text(alphabet="aB_ -é1", max_size=8), max_size=10))
def test_normalized_labels_are_stable(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "p string")
    once = [r[0] for r in df.select(normalize_label("p")).collect()]
    twice = [r[0] for r in df.select(normalize_label(normalize_label("p"))).collect()]
    assert once == twice
    assert all(len(a) == len(b) for a, b in zip(once, labels))


@SETTINGS
@given(rows)
def test_unpivot_round_trips(spark, data):
    df = spark.createDataFrame([(i, k, v) for i, (k, v, _) in enumerate(data)], "id long, k string, v int")
    long = unpivot(df, exclude=["id"])
    assert long.count() == 2 * len(data)
    back = long.groupBy("id").pivot("field_name", ["k", "v"]).agg(F.first("value"))
    got = sorted((r.id, r.k, None if r.v is None else int(r.v)) for r in back.collect())
    assert got == sorted((i, k, v) for i, (k, v, _) in enumerate(data))
