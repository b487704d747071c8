"""Sequence operators against brute-force scans on random short event strings.

Events are made up for the test: per user a string over A, B, C with small,
possibly tied times; order is (time, arrival). Each example also runs with a
tiny chunk size so the chunked paths are compared too.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.sequences import adjacent, later_pairs, runs_within_segments, skip_past_last

ORDER = ["ts", "seq"]

events = st.lists(
    st.tuples(st.integers(1, 2), st.sampled_from("ABC"), st.integers(0, 6)), min_size=0, max_size=14
)


def frame(spark, evs):
    rows = [(i, user, sym, ts) for i, (user, sym, ts) in enumerate(evs)]
    return spark.createDataFrame(rows, "seq long, user_id long, behavior string, ts long")


def sequences(evs):
    by_user = {}
    for i, (user, sym, ts) in enumerate(evs):
        by_user.setdefault(user, []).append((ts, i, sym))
    return {u: sorted(v) for u, v in by_user.items()}


def brute_next(evs):
    out = set()
    for seq in sequences(evs).values():
        for (_, i, a), (_, j, b) in zip(seq, seq[1:]):
            if a == "A" and b == "B":
                out.add((i, j))
    return out


def brute_pairs(evs):
    out = set()
    for seq in sequences(evs).values():
        for x in range(len(seq)):
            for y in range(x + 1, len(seq)):
                if seq[x][2] == "A" and seq[y][2] == "B":
                    out.add((seq[x][1], seq[y][1]))
    return out


def brute_skip(evs):
    out = set()
    for seq in sequences(evs).values():
        k = 0
        while k < len(seq):
            starts = [x for x in range(k, len(seq)) if seq[x][2] == "A"]
            if not starts:
                break
            ends = [y for y in range(starts[0] + 1, len(seq)) if seq[y][2] == "B"]
            if not ends:
                break
            out.add((seq[starts[0]][1], seq[ends[0]][1]))
            k = ends[0] + 1
    return out


def brute_runs(evs):
    out = set()
    for seq in sequences(evs).values():
        for x in range(len(seq)):
            for y in range(x, len(seq)):
                part = [s for _, _, s in seq[x : y + 1]]
                if part[0] == "A" and part[-1] == "A" and "C" not in part:
                    out.add((seq[x][1], seq[y][1], part.count("A")))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, tiny=st.booleans())
def test_operators_match_brute_force(spark, evs, tiny):
    df = frame(spark, evs)
    kw = {"target_rows": 3} if tiny and evs else {}
    a, b, c = (F.col("behavior") == s for s in "ABC")

    n = adjacent(df, ["user_id"], ORDER, [1], ["seq", "behavior"], **kw)
    got = {(r["seq"], r["next1"]["seq"]) for r in n.where(a & (F.col("next1.behavior") == "B")).collect()}
    assert got == brute_next(evs)

    pairs = later_pairs(df.where(a), df.where(b), ["user_id"], ORDER, "x", "y", **kw)
    assert {(r["x"]["seq"], r["y"]["seq"]) for r in pairs.collect()} == brute_pairs(evs)

    skips = skip_past_last(df, ["user_id"], ORDER, a, b, **kw)
    assert {(r["first"]["seq"], r["second"]["seq"]) for r in skips.collect()} == brute_skip(evs)

    runs = runs_within_segments(df, ["user_id"], ORDER, a, c, **kw)
    assert {(r["first"]["seq"], r["last"]["seq"], r["n"]) for r in runs.collect()} == brute_runs(evs)
