"""Behaviour-sequence patterns per user over the behaviour log.

Rows of a user are ordered by ``(ts, seq)``. Stage names: ``pv`` page view,
``cart`` add-to-cart, ``buy`` purchase, compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_to_timestamp
from eventide.operators.sequences import adjacent, first_after, later_pairs, runs_within_segments, skip_past_last
from eventide.sources.tables import read_table

KEYS = ["user_id"]
ORDER = ["ts", "seq"]


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior").select("seq", "user_id", "behavior", "ts")


def _is(col: str, value: str):
    return F.col(col) == value


def match_single_event(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour events that are add-to-cart or purchase."""
    return _rows(spark, base).where(F.col("behavior").isin("cart", "buy")).select("user_id", "seq")


MATCH_SINGLE_EVENT_SQL = "SELECT user_id, seq FROM user_behavior WHERE behavior IN ('cart', 'buy')"


def match_next(spark: SparkSession, base: str) -> DataFrame:
    """A page view immediately followed by an add-to-cart."""
    n = adjacent(_rows(spark, base), KEYS, ORDER, [1], ["seq", "behavior"])
    return n.where(_is("behavior", "pv") & _is("next1.behavior", "cart")).select(
        "user_id", F.col("seq").alias("a_seq"), F.col("next1.seq").alias("b_seq")
    )


_LEAD = """
WITH n AS (SELECT *, lead(behavior, 1) OVER w AS b1, lead(seq, 1) OVER w AS s1, lead(ts, 1) OVER w AS t1,
                  lead(behavior, 2) OVER w AS b2, lead(seq, 2) OVER w AS s2,
                  lead(behavior, 3) OVER w AS b3, lead(seq, 3) OVER w AS s3,
                  lag(behavior, 1) OVER w AS p1, lag(behavior, 2) OVER w AS p2, lag(seq, 2) OVER w AS ps2,
                  first_value(CASE WHEN behavior = 'buy' THEN seq END IGNORE NULLS) OVER
                     (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_buy,
                  first_value(CASE WHEN behavior = 'buy' THEN (ts, seq) END IGNORE NULLS) OVER
                     (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_buy_pos,
                  first_value(CASE WHEN behavior = 'cart' THEN (ts, seq) END IGNORE NULLS) OVER
                     (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_cart_pos
           FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
"""

MATCH_NEXT_SQL = _LEAD + "SELECT user_id, seq AS a_seq, s1 AS b_seq FROM n WHERE behavior = 'pv' AND b1 = 'cart'"


def match_next_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """Page view, next add-to-cart, then the first later purchase."""
    rows = first_after(_rows(spark, base), KEYS, ORDER, _is("behavior", "buy"), ["seq"], "_next_buy")
    n = adjacent(rows, KEYS, ORDER, [1], ["seq", "behavior"], descending=True)
    # The next event is a cart, so the first purchase after the page view also comes after the cart.
    hit = _is("behavior", "pv") & _is("next1.behavior", "cart") & F.col("_next_buy").isNotNull()
    return n.where(hit).select(
        "user_id", F.col("seq").alias("a_seq"), F.col("next1.seq").alias("b_seq"), F.col("_next_buy.seq").alias("c_seq")
    )


MATCH_NEXT_FOLLOWED_BY_SQL = _LEAD + """,
m AS (SELECT n.*, (SELECT x.next_buy FROM n x WHERE x.seq = n.s1) AS c_seq FROM n WHERE behavior = 'pv' AND b1 = 'cart')
SELECT user_id, seq AS a_seq, s1 AS b_seq, c_seq FROM m WHERE c_seq IS NOT NULL
"""


def match_followed_by_any(spark: SparkSession, base: str) -> DataFrame:
    """Every add-to-cart paired with every later purchase of the same user."""
    rows = _rows(spark, base)
    carts = rows.where(_is("behavior", "cart")).select("user_id", "ts", "seq")
    buys = rows.where(_is("behavior", "buy")).select("user_id", "ts", "seq")
    pairs = later_pairs(carts, buys, KEYS, ORDER, "a", "b")
    return pairs.select("user_id", F.col("a.seq").alias("a_seq"), F.col("b.seq").alias("b_seq"))


MATCH_FOLLOWED_BY_ANY_SQL = """
SELECT a.user_id, a.seq AS a_seq, b.seq AS b_seq FROM user_behavior a JOIN user_behavior b
  ON a.user_id = b.user_id AND (a.ts, a.seq) < (b.ts, b.seq)
WHERE a.behavior = 'cart' AND b.behavior = 'buy'
"""


def match_not_next(spark: SparkSession, base: str) -> DataFrame:
    """A page view whose next event exists and is not add-to-cart, then the first later purchase."""
    rows = first_after(_rows(spark, base), KEYS, ORDER, _is("behavior", "buy"), ["seq"], "_next_buy")
    n = adjacent(rows, KEYS, ORDER, [1], ["behavior"], descending=True)
    hit = _is("behavior", "pv") & F.col("next1").isNotNull() & ~F.coalesce(_is("next1.behavior", "cart"), F.lit(False))
    return n.where(hit & F.col("_next_buy").isNotNull()).select(
        "user_id", F.col("seq").alias("a_seq"), F.col("_next_buy.seq").alias("c_seq")
    )


MATCH_NOT_NEXT_SQL = _LEAD + """
SELECT user_id, seq AS a_seq, next_buy AS c_seq FROM n
WHERE behavior = 'pv' AND s1 IS NOT NULL AND b1 IS DISTINCT FROM 'cart' AND next_buy IS NOT NULL
"""


def match_not_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """A page view followed by a purchase with no add-to-cart in between."""
    rows = first_after(_rows(spark, base), KEYS, ORDER, _is("behavior", "buy"), ["seq"], "_next_buy")
    rows = first_after(rows, KEYS, ORDER, _is("behavior", "cart"), ["seq"], "_next_cart")
    nb, nc = F.col("_next_buy"), F.col("_next_cart")
    clear = nc.isNull() | (F.struct(nc.ts, nc.seq) > F.struct(nb.ts, nb.seq))
    return rows.where(_is("behavior", "pv") & nb.isNotNull() & clear).select(
        "user_id", F.col("seq").alias("a_seq"), nb.seq.alias("c_seq")
    )


MATCH_NOT_FOLLOWED_BY_SQL = _LEAD + """
SELECT user_id, seq AS a_seq, next_buy AS c_seq FROM n
WHERE behavior = 'pv' AND next_buy IS NOT NULL AND (next_cart_pos IS NULL OR next_cart_pos > next_buy_pos)
"""


def _buys(spark: SparkSession, base: str) -> DataFrame:
    return _rows(spark, base).where(_is("behavior", "buy"))


def match_times(spark: SparkSession, base: str) -> DataFrame:
    """Two successive purchases of a user, other events in between allowed."""
    n = adjacent(_buys(spark, base), KEYS, ORDER, [1], ["seq"])
    return n.where(F.col("next1").isNotNull()).select(
        "user_id", F.col("seq").alias("first_seq"), F.col("next1.seq").alias("second_seq")
    )


_BUY_LEAD = """
WITH n AS (SELECT *, lead(seq, 1) OVER w AS s1, lead(seq, 2) OVER w AS s2, lead(seq, 3) OVER w AS s3
           FROM user_behavior WHERE behavior = 'buy' WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
"""

MATCH_TIMES_SQL = _BUY_LEAD + "SELECT user_id, seq AS first_seq, s1 AS second_seq FROM n WHERE s1 IS NOT NULL"


def match_times_range(spark: SparkSession, base: str, lo: int = 2, hi: int = 4) -> DataFrame:
    """Runs of ``lo`` to ``hi`` successive purchases starting at each purchase."""
    offsets = list(range(1, hi))
    n = adjacent(_buys(spark, base), KEYS, ORDER, offsets, ["seq"])
    ends = F.array(*[F.struct(F.lit(k + 1).alias("n"), F.col(f"next{k}.seq").alias("last_seq")) for k in range(lo - 1, hi)])
    out = n.select("user_id", F.col("seq").alias("first_seq"), F.inline(ends))
    return out.where(F.col("last_seq").isNotNull()).select("user_id", "first_seq", "last_seq", F.col("n").cast("int"))


MATCH_TIMES_RANGE_SQL = _BUY_LEAD + """
SELECT user_id, seq AS first_seq, s1 AS last_seq, 2 AS n FROM n WHERE s1 IS NOT NULL
UNION ALL SELECT user_id, seq, s2, 3 FROM n WHERE s2 IS NOT NULL
UNION ALL SELECT user_id, seq, s3, 4 FROM n WHERE s3 IS NOT NULL
"""


def match_one_or_more_until(spark: SparkSession, base: str) -> DataFrame:
    """Every run of one or more add-to-carts not crossing a purchase."""
    runs = runs_within_segments(_rows(spark, base), KEYS, ORDER, _is("behavior", "cart"), _is("behavior", "buy"))
    return runs.select("user_id", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"), "n")


MATCH_ONE_OR_MORE_UNTIL_SQL = """
WITH s AS (SELECT *, sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, seq) AS seg
           FROM user_behavior),
a AS (SELECT *, row_number() OVER (PARTITION BY user_id, seg ORDER BY ts, seq) AS k FROM s WHERE behavior = 'cart')
SELECT x.user_id, x.seq AS first_seq, y.seq AS last_seq, (y.k - x.k + 1)::INT AS n
FROM a x JOIN a y ON x.user_id = y.user_id AND x.seg = y.seg AND x.k <= y.k
"""


def _consecutive_carts(spark: SparkSession, base: str) -> DataFrame:
    n = adjacent(_rows(spark, base), KEYS, ORDER, [1], ["seq", "behavior"])
    return n.where(_is("behavior", "cart") & _is("next1.behavior", "cart"))


def match_consecutive(spark: SparkSession, base: str) -> DataFrame:
    """Two adjacent add-to-cart events with nothing between them."""
    return _consecutive_carts(spark, base).select(
        "user_id", F.col("seq").alias("first_seq"), F.col("next1.seq").alias("second_seq")
    )


MATCH_CONSECUTIVE_SQL = _LEAD + "SELECT user_id, seq AS first_seq, s1 AS second_seq FROM n WHERE behavior = 'cart' AND b1 = 'cart'"


def match_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Adjacent add-to-cart pairs flattened to one row per matched event."""
    m = _consecutive_carts(spark, base)
    events = F.array(
        F.struct(F.lit(0).alias("stage_pos"), F.col("seq").alias("seq")),
        F.struct(F.lit(1).alias("stage_pos"), F.col("next1.seq").alias("seq")),
    )
    return m.select("user_id", F.col("seq").alias("match_seq"), F.inline(events))


MATCH_FLATTEN_SQL = _LEAD + """
SELECT user_id, seq AS match_seq, 0 AS stage_pos, seq FROM n WHERE behavior = 'cart' AND b1 = 'cart'
UNION ALL SELECT user_id, seq, 1, s1 FROM n WHERE behavior = 'cart' AND b1 = 'cart'
"""


def match_combinations(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of two purchases of a user."""
    buys = _buys(spark, base).select("user_id", "ts", "seq")
    pairs = later_pairs(buys, buys, KEYS, ORDER, "a", "b")
    return pairs.select("user_id", F.col("a.seq").alias("first_seq"), F.col("b.seq").alias("second_seq"))


MATCH_COMBINATIONS_SQL = """
SELECT a.user_id, a.seq AS first_seq, b.seq AS second_seq FROM user_behavior a JOIN user_behavior b
  ON a.user_id = b.user_id AND (a.ts, a.seq) < (b.ts, b.seq)
WHERE a.behavior = 'buy' AND b.behavior = 'buy'
"""


def match_optional(spark: SparkSession, base: str) -> DataFrame:
    """A purchase alone, and a purchase directly preceded by two adjacent add-to-carts."""
    n = adjacent(_rows(spark, base), KEYS, ORDER, [-2, -1], ["seq", "behavior"])
    buys = n.where(_is("behavior", "buy"))
    alone = buys.select("user_id", F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"), F.lit(1).alias("n_events"))
    full = buys.where(_is("prev1.behavior", "cart") & _is("prev2.behavior", "cart")).select(
        "user_id", F.col("prev2.seq").alias("first_seq"), F.col("seq").alias("last_seq"), F.lit(3).alias("n_events")
    )
    return alone.unionByName(full)


MATCH_OPTIONAL_SQL = _LEAD + """
SELECT user_id, seq AS first_seq, seq AS last_seq, 1 AS n_events FROM n WHERE behavior = 'buy'
UNION ALL SELECT user_id, ps2, seq, 3 FROM n WHERE behavior = 'buy' AND p1 = 'cart' AND p2 = 'cart'
"""


def match_group(spark: SparkSession, base: str) -> DataFrame:
    """Page view then add-to-cart, twice in a row (four adjacent events)."""
    n = adjacent(_rows(spark, base), KEYS, ORDER, [1, 2, 3], ["seq", "behavior"])
    hit = _is("behavior", "pv") & _is("next1.behavior", "cart") & _is("next2.behavior", "pv") & _is("next3.behavior", "cart")
    return n.where(hit).select("user_id", F.col("seq").alias("first_seq"), F.col("next3.seq").alias("last_seq"))


MATCH_GROUP_SQL = _LEAD + """
SELECT user_id, seq AS first_seq, s3 AS last_seq FROM n WHERE behavior = 'pv' AND b1 = 'cart' AND b2 = 'pv' AND b3 = 'cart'
"""


def match_within(spark: SparkSession, base: str, span: int = 2) -> DataFrame:
    """A page view directly followed by add-to-cart at most ``span`` seconds later."""
    n = adjacent(_rows(spark, base), KEYS, ORDER, [1], ["seq", "behavior", "ts"])
    hit = _is("behavior", "pv") & _is("next1.behavior", "cart") & (F.col("next1.ts") - F.col("ts") <= span)
    return n.where(hit).select("user_id", F.col("seq").alias("a_seq"), F.col("next1.seq").alias("b_seq"))


MATCH_WITHIN_SQL = _LEAD + "SELECT user_id, seq AS a_seq, s1 AS b_seq FROM n WHERE behavior = 'pv' AND b1 = 'cart' AND t1 - ts <= 2"


def match_timeouts(spark: SparkSession, base: str, span: int = 2) -> DataFrame:
    """Page view then add-to-cart within ``span`` s, plus page views whose partial match expired.

    A page view whose next event comes within the span but is not an
    add-to-cart is discarded.
    """
    n = adjacent(_rows(spark, base), KEYS, ORDER, [1], ["seq", "behavior", "ts"])
    within = F.col("next1").isNotNull() & (F.col("next1.ts") - F.col("ts") <= span)
    status = (
        F.when(within & _is("next1.behavior", "cart"), F.lit("match"))
        .when(~within, F.lit("timeout"))
    )
    out = n.where(_is("behavior", "pv")).withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(
        "user_id", F.col("seq").alias("a_seq"), "status",
        F.when(F.col("status") == "match", F.col("next1.seq")).alias("b_seq"),
        epoch_to_timestamp(F.col("ts") + span, "s").alias("deadline"),
    )


MATCH_TIMEOUTS_SQL = _LEAD + """
SELECT user_id, seq AS a_seq, CASE WHEN s1 IS NOT NULL AND t1 - ts <= 2 THEN 'match' ELSE 'timeout' END AS status,
       CASE WHEN s1 IS NOT NULL AND t1 - ts <= 2 THEN s1 END AS b_seq, make_timestamp((ts + 2) * 1000000) AS deadline
FROM n WHERE behavior = 'pv' AND (s1 IS NULL OR t1 - ts > 2 OR b1 = 'cart')
"""


def match_skip_past_last(spark: SparkSession, base: str) -> DataFrame:
    """Non-overlapping add-to-cart ... purchase matches, each search resuming after the last match."""
    m = skip_past_last(_rows(spark, base), KEYS, ORDER, _is("behavior", "cart"), _is("behavior", "buy"))
    return m.select("user_id", F.col("first.seq").alias("a_seq"), F.col("second.seq").alias("b_seq"))


MATCH_SKIP_PAST_LAST_SQL = """
WITH s AS (SELECT *, coalesce(sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM user_behavior),
g AS (SELECT user_id, seg, arg_min(seq, (ts, seq)) FILTER (WHERE behavior = 'cart') AS a_seq,
             max(seq) FILTER (WHERE behavior = 'buy') AS b_seq FROM s GROUP BY user_id, seg)
SELECT user_id, a_seq, b_seq FROM g WHERE a_seq IS NOT NULL AND b_seq IS NOT NULL
"""
