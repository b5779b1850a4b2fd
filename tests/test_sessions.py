"""Dynamic-gap sessions against a brute-force merge of intervals, with
blocks small enough that sessions cross many block boundaries."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators import windows
from tests.helpers import bag


def brute_sessions(rows):
    """Merge each key's intervals [t, t + gap) in (t, seq) order; touching
    intervals merge.  rows: (seq, key, t, n)."""
    out = []
    by_key = {}
    for seq, k, t, n in rows:
        by_key.setdefault(k, []).append((t, seq, n))
    for k, items in by_key.items():
        cur = None
        for t, seq, n in sorted(items):
            end = t + (5000 if n % 10 == 0 else 2000)
            if cur is None or t > cur[1]:
                if cur:
                    out.append((k, *cur))
                cur = [t, end, n, 1]
            else:
                cur = [cur[0], max(cur[1], end), cur[2] + n, cur[3] + 1]
        out.append((k, *cur))
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 40_000), st.integers(1, 99)),
    min_size=1, max_size=60,
)


@settings(max_examples=20, deadline=None)
@given(rows=rows_strategy, block=st.sampled_from([1, 700, 2000, 5000, 100_000]))
def test_session_sums_match_brute_force(spark, rows, block):
    data = [(i, k, t, n) for i, (k, t, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor string, event_ms long, n int")
    got = windows.session_sums(df, "sensor", "event_ms", windows.reading_gap("n"), "n",
                               block_size=block)
    assert bag(got.collect()) == bag(brute_sessions(data))


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, block=st.sampled_from([1, 700, 5000]))
def test_sessionize_rows_agree_with_sums(spark, rows, block):
    data = [(i, k, t, n) for i, (k, t, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor string, event_ms long, n int")
    per_row = windows.sessionize(df, "sensor", "event_ms", windows.reading_gap("n"), block_size=block)
    agg = per_row.groupBy("sensor", "session_start").agg(
        F.max("_end"), F.sum(F.col("n").cast("long")), F.count(F.lit(1))
    )
    assert bag(agg.collect()) == bag(brute_sessions(data))


def test_touching_and_repeated_rows(spark):
    # Made-up readings: touching intervals and a repeated row.
    data = [(1, "s", 0, 1), (2, "s", 2000, 1), (3, "s", 2000, 1), (4, "s", 4001, 10),
            (5, "s", 9001, 3)]
    df = spark.createDataFrame(data, "seq long, sensor string, event_ms long, n int")
    got = windows.session_sums(df, "sensor", "event_ms", windows.reading_gap("n"), "n", block_size=1000)
    # 9001 touches the end of [4001, 9001), so the last two rows are one session.
    assert bag(got.collect()) == bag([("s", 0, 4000, 3, 3), ("s", 4001, 11001, 13, 2)])
