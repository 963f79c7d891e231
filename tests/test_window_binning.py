"""Window binning against a brute-force rule, on random cutoffs and times."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.functions.windows import placed, window_table


def brute(seconds, cutoffs):
    if seconds is None:
        return None, None
    bounds = [int(c * 3600 + 0.5) for c in cutoffs]
    s = seconds - 86400 if max(cutoffs) <= 24 and seconds >= 86400 else seconds
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a <= s < b:
            return s, i
    return s, None


cutoff_lists = st.lists(st.integers(min_value=0, max_value=60), min_size=2, max_size=6, unique=True) \
    .map(lambda xs: tuple(sorted(x / 2 for x in xs)))
times = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=48 * 3600)), min_size=1,
                 max_size=30)


@settings(max_examples=15, deadline=None)
@given(cutoffs=cutoff_lists, seconds=times)
def test_binning_matches_brute_force(spark, cutoffs, seconds):
    windows = window_table(cutoffs)
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    got = [(r.p.s if r.p else None, r.p.idx if r.p else None)
           for r in df.select(placed(F.col("s"), cutoffs, windows).alias("p")).collect()]
    assert got == [brute(s, cutoffs) for s in seconds]
