"""Ordered per-key computations that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a key holding a third of the data becomes a third of the job in a
single task. The helpers here first count rows per key. If no key has more than
``target_rows`` rows, one plain window per key does the work. Otherwise the
*busy* keys alone are cut into *chunks*, ranges of the first order column
narrow enough to hold about ``target_rows`` rows, and work runs in two levels:

1. inside each ``(key, chunk)`` with an ordinary window, in parallel;
2. a small table with one row per chunk of a busy key carries what its other
   chunks contribute (a prefix over chunk totals, or the rows next to its
   borders), and is joined back on ``(key, chunk)``.

Cut points come from exact counts, so a task that runs again after a lost
executor cuts the rows in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

DEFAULT_CHUNK_ROWS = 2_000_000
CHUNK_ROWS_SETTING = "eventide.scan.chunkRows"
_CHUNK = "_chunk"


def chunk_rows(df: DataFrame, target_rows: int | None = None) -> int:
    """Rows per chunk: ``target_rows`` if given, else the session setting ``eventide.scan.chunkRows``.

    The default (two million rows) keeps a chunk's sort and window buffer
    comfortably inside one task's memory.
    """
    if target_rows:
        return int(target_rows)
    try:
        configured = df.sparkSession.conf.get(CHUNK_ROWS_SETTING, None)
    except Exception:
        configured = None
    return int(configured) if configured else DEFAULT_CHUNK_ROWS


@dataclass(frozen=True)
class ChunkPlan:
    """How to cut the rows of busy keys into chunks of ``width`` along ``column``; other keys are one chunk.

    ``busy`` holds the hashes of the busy keys. Without ``keys`` all rows count as one busy key.
    """

    column: str
    width: int
    chunks: int
    is_time: bool = False
    keys: tuple[str, ...] = ()
    busy: tuple[int, ...] = ()

    @property
    def single(self) -> bool:
        return self.chunks <= 1

    def is_busy(self, within: str = "") -> Column:
        """Whether a row's key is busy; ``within`` names the struct that holds the keys, if any."""
        return F.xxhash64(*[F.col(within + k) for k in self.keys]).isin(*self.busy) if self.keys else F.lit(True)

    def expr(self, column: str | None = None, within: str = "") -> Column:
        """A row's chunk number. Rows without a value in the column come first, as in an ascending sort."""
        number = F.floor(_numeric(F.col(column or self.column), self.is_time) / F.lit(self.width)).cast("long")
        return F.when(self.is_busy(within), F.coalesce(number, F.lit(-(2**62)))).otherwise(F.lit(0).cast("long"))


def _numeric(col: Column, is_time: bool) -> Column:
    return F.unix_micros(col) if is_time else col


def plan_chunks(
    df: DataFrame, column: str, target_rows: int | None = None, max_rounds: int = 8, keys: Sequence[str] = ()
) -> ChunkPlan:
    """Chunk width for ``column`` so that no chunk of a key holds more than about twice ``target_rows`` rows.

    One aggregate counts rows per key. Only keys above ``target_rows`` reach
    the driver, as one number each, so at most one for every ``target_rows``
    rows of input. If there are any, a histogram over equal-width intervals of
    their rows finds the densest one and the width is narrowed in proportion,
    repeated (at most ``max_rounds`` times) until the densest interval fits.
    """
    target_rows, keys = chunk_rows(df, target_rows), tuple(keys)
    is_time = df.schema[column].dataType.typeName() in ("timestamp", "timestamp_ntz")
    c = _numeric(F.col(column), is_time)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    hashed = F.xxhash64(*[F.col(k) for k in keys]) if keys else F.lit(0).cast("long")
    busy = sizes.where(F.col("_n") > target_rows).select(hashed.alias("_h"), "_n", "_lo", "_hi").collect()
    busy = [row for row in busy if row["_lo"] is not None]
    if not busy:
        return ChunkPlan(column, 1, 1, is_time, keys)
    found = tuple(sorted({row["_h"] for row in busy}))
    width = min(max(1, -(-(int(row["_hi"]) - int(row["_lo"]) + 1) // -(-row["_n"] // target_rows))) for row in busy)
    rows = df.where(hashed.isin(*found)) if keys else df
    for _ in range(max_rounds):
        densest = rows.groupBy(*keys, F.floor(c / F.lit(width)).alias("_b")).count().agg(F.max("count").alias("m")).first()["m"]
        if densest <= 2 * target_rows or width == 1:
            break
        width = max(1, (width * target_rows) // int(densest))
    chunks = max(2, *(-(-(int(row["_hi"]) - int(row["_lo"]) + 1) // width) for row in busy))
    return ChunkPlan(column, width, chunks, is_time, keys, found)


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` and input expression.

    Kinds: ``sum`` (null while every input is null), ``count`` (non-null
    inputs), ``max``, ``min``, ``last`` (latest non-null value) and ``set``
    (ascending distinct non-null values).
    """

    name: str
    kind: str
    expr: Column


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _within(kind: str, e: Column, w: Window) -> Column:
    if kind == "sum":
        return F.sum(e).over(w)
    if kind == "count":
        return F.count(e).over(w)
    if kind == "max":
        return F.max(e).over(w)
    if kind == "min":
        return F.min(e).over(w)
    if kind == "last":
        return F.last(e, ignorenulls=True).over(w)
    raise ValueError(f"unknown running kind {kind!r}")


def _chunk_total(kind: str, e: Column, order: Sequence[str], descending: bool) -> Column:
    if kind == "sum":
        return F.sum(e)
    if kind == "count":
        return F.count(e)
    if kind == "max":
        return F.max(e)
    if kind == "min":
        return F.min(e)
    if kind == "last":
        rank = F.struct(*[F.col(c) for c in order])
        picker = F.min_by if descending else F.max_by
        return picker(e, F.when(e.isNotNull(), rank))
    raise ValueError(f"unknown running kind {kind!r}")


def _chunk_prefix(kind: str, total: Column, w: Window) -> Column:
    if kind in ("sum", "count"):
        return F.sum(total).over(w)
    if kind == "max":
        return F.max(total).over(w)
    if kind == "min":
        return F.min(total).over(w)
    if kind == "last":
        return F.last(total, ignorenulls=True).over(w)
    raise ValueError(f"unknown running kind {kind!r}")


def _combine(kind: str, inside: Column, before: Column) -> Column:
    if kind == "sum":
        return F.when(inside.isNull() & before.isNull(), F.lit(None)).otherwise(
            F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
        )
    if kind == "count":
        return inside + F.coalesce(before, F.lit(0))
    if kind == "max":
        return F.greatest(inside, before)
    if kind == "min":
        return F.least(inside, before)
    if kind == "last":
        return F.coalesce(inside, before)
    raise ValueError(f"unknown running kind {kind!r}")


def _with_chunks(df: DataFrame, keys: Sequence[str], plan: ChunkPlan) -> DataFrame:
    """Add the key as ``_gk``, the chunk, and both together as ``_ck``.

    Struct equality treats null fields as equal, so joining on ``_ck`` is a plain
    equi-join that reuses the partitioning of a window over ``_ck``.
    """
    group_key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    return df.withColumn("_gk", group_key).withColumn(_CHUNK, plan.expr()).withColumn("_ck", F.struct("_gk", _CHUNK))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Running],
    *,
    inclusive: bool = True,
    descending: bool = False,
    target_rows: int | None = None,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Add running aggregates per key along ``order``.

    With ``inclusive`` the current row counts; otherwise only rows before it.
    With ``descending`` the scan runs from the last row backwards (suffix
    aggregates). ``order`` must be a total order within each key.
    """
    keys, order = list(keys), list(order)
    sets = [a for a in aggs if a.kind == "set"]
    if sets:
        rest = [a for a in aggs if a.kind != "set"]
        out = running(df, keys, order, rest, inclusive=inclusive, descending=descending, target_rows=target_rows, plan=plan) if rest else df
        for a in sets:
            out = _running_set(out, keys, order, a, inclusive, descending, target_rows)
        return out.select(*df.columns, *[a.name for a in aggs])
    plan = plan or plan_chunks(df, order[0], target_rows, keys=keys)
    frame_end = 0 if inclusive else -1
    ordered = _order_cols(order, descending)

    if plan.single:
        w = Window.partitionBy(*keys).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, frame_end)
        out = df
        for a in aggs:
            out = out.withColumn(a.name, _within(a.kind, a.expr, w))
        return out

    chunked = _with_chunks(df, keys, plan)
    w_in = Window.partitionBy("_ck").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, frame_end)
    inside = chunked
    for a in aggs:
        inside = inside.withColumn(f"_in_{a.name}", _within(a.kind, a.expr, w_in))

    totals = chunked.where(plan.is_busy()).groupBy("_gk", _CHUNK).agg(
        *[_chunk_total(a.kind, a.expr, order, descending).alias(f"_tot_{a.name}") for a in aggs]
    )
    chunk_order = F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc()
    w_chunks = Window.partitionBy("_gk").orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        F.struct("_gk", _CHUNK).alias("_ck"),
        *[_chunk_prefix(a.kind, F.col(f"_tot_{a.name}"), w_chunks).alias(f"_pre_{a.name}") for a in aggs],
    )
    joined = inside.join(prefix, "_ck", "left")
    for a in aggs:
        ins, pre = F.col(f"_in_{a.name}"), F.col(f"_pre_{a.name}")
        joined = joined.withColumn(a.name, _combine(a.kind, ins, pre))
    drop = ["_gk", "_ck", _CHUNK] + [f"_in_{a.name}" for a in aggs] + [f"_pre_{a.name}" for a in aggs]
    return joined.drop(*drop)


def _running_set(
    df: DataFrame, keys: list[str], order: list[str], agg: Running, inclusive: bool, descending: bool, target_rows: int | None
) -> DataFrame:
    """Add a running ``set``, which is worked out only where a value appears for the first time and carried on from there.

    Rows with long sets are wide, so busy keys are cut into an eighth of the usual chunks.
    """
    values = df.select(*keys, *order, agg.expr.alias("_value")).where(F.col("_value").isNotNull())
    place = F.struct(*order)
    firsts = values.groupBy(*keys, "_value").agg((F.max if descending else F.min)(place).alias("_place"))
    so_far = Window.partitionBy(*keys).orderBy(F.col("_place").desc() if descending else F.col("_place").asc())
    marks = firsts.select(*keys, "_place.*", F.sort_array(F.collect_list("_value").over(so_far)).alias("_set"))
    # A mark stands before the rows at its place if these count themselves, else after them.
    row, mark = (1, 0) if inclusive != descending else (0, 1)
    rows = df.withColumn("_turn", F.lit(row)).unionByName(marks.withColumn("_turn", F.lit(mark)), allowMissingColumns=True)
    carried = running(
        rows, keys, [*order, "_turn"], [Running(agg.name, "last", F.col("_set"))], descending=descending,
        target_rows=target_rows or max(1, chunk_rows(df) // 8))
    empty = F.array().cast(ArrayType(values.schema["_value"].dataType))
    return carried.where(F.col("_turn") == row).withColumn(agg.name, F.coalesce(agg.name, empty)).drop("_turn", "_set")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "pos",
    *,
    target_rows: int | None = None,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key along ``order``."""
    out = running(df, keys, order, [Running(name, "count", F.lit(1))], target_rows=target_rows, plan=plan)
    return out.withColumn(name, F.col(name).cast("long"))


def _neighbor_name(offset: int) -> str:
    return f"next{offset}" if offset > 0 else f"prev{-offset}"


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offsets: Sequence[int],
    cols: Sequence[str],
    *,
    descending: bool = False,
    target_rows: int | None = None,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Add one struct column per offset holding ``cols`` of the row that far away.

    Offset ``1`` is the next row of the key along ``order`` (column
    ``next1``), ``-1`` the previous one (``prev1``). Missing neighbours are
    null. ``descending`` sorts rows from the last one backwards, which changes
    no result, but shares the sort of a ``descending`` :func:`running`.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    plan = plan or plan_chunks(df, order[0], target_rows, keys=keys)
    packed = F.struct(*[F.col(c) for c in cols])
    shifted = lambda o, w: (F.lead(packed, o) if o > 0 else F.lag(packed, -o)).over(w)
    if plan.single:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order, descending))
        return df.select("*", *[shifted(-o if descending else o, w).alias(_neighbor_name(o)) for o in offsets])

    w = Window.partitionBy("_ck").orderBy(*[F.col(c) for c in order])
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inside = _with_chunks(df, keys, plan).select(
        "*",
        F.row_number().over(w).alias("_from_start"),
        F.count(F.lit(1)).over(whole).alias("_rows"),
        *[shifted(o, w).alias(_neighbor_name(o)) for o in offsets],
    ).withColumn("_to_end", F.col("_rows") - F.col("_from_start"))

    # Every chunk has a row, so the rows within reach of a border lie in the next `back` or `ahead` chunks.
    back, ahead = max(0, *[-o for o in offsets]), max(0, *offsets)
    first, last = F.col("_from_start") <= ahead, F.col("_to_end") < back
    placed = F.struct("_from_start", packed.alias("row"))
    borders = inside.where(plan.is_busy() & (first | last)).groupBy("_gk", _CHUNK).agg(
        F.array_sort(F.collect_list(F.when(first, placed))).alias("_first"),
        F.array_sort(F.collect_list(F.when(last, placed))).alias("_last"),
    )
    chunks = Window.partitionBy("_gk").orderBy(_CHUNK)
    around = borders.select(
        F.struct("_gk", _CHUNK).alias("_ck"),
        F.flatten(F.collect_list("_last").over(chunks.rowsBetween(-max(back, 1), -1)))["row"].alias("_before"),
        F.flatten(F.collect_list("_first").over(chunks.rowsBetween(1, max(ahead, 1))))["row"].alias("_after"),
    )

    def neighbor(o: int) -> Column:
        beyond = F.get("_after", F.lit(o - 1) - F.col("_to_end")) if o > 0 else F.get("_before", F.size("_before") + F.lit(o - 1) + F.col("_from_start"))
        return F.coalesce(F.col(_neighbor_name(o)), beyond).alias(_neighbor_name(o))

    return inside.join(around, "_ck", "left").select(*df.columns, *[neighbor(o) for o in offsets])


def trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lower: int,
    aggs: Sequence[Running],
    *,
    target_rows: int | None = None,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Aggregate, per row, the rows of its key with ``time - lower <= t <= time``.

    Rows at equal times see each other. Kinds ``sum``, ``count``, ``max`` and
    ``min`` are supported. Each row of a busy key is also copied, as a
    read-only *halo* row, into the next chunk when it lies within ``lower`` of
    that chunk's start, so every frame is complete inside one chunk.
    """
    keys = list(keys)
    plan = plan or plan_chunks(df, time_col, target_rows, keys=keys)
    if plan.single:
        w = Window.partitionBy(*keys).orderBy(F.col(time_col)).rangeBetween(-lower, 0)
        out = df
        for a in aggs:
            out = out.withColumn(a.name, _within(a.kind, a.expr, w))
        return out
    plan = replace(plan, width=max(plan.width, lower + 1))
    chunk = plan.expr()
    next_start = (chunk + 1) * F.lit(plan.width)
    staged = df.select(
        "*",
        *[a.expr.alias(f"_v_{a.name}") for a in aggs],
        F.explode(
            F.when(plan.is_busy() & (F.col(time_col) + F.lit(lower) >= next_start), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        ).alias("_halo"),
    ).withColumn(_CHUNK, chunk + F.col("_halo"))
    w = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(time_col)).rangeBetween(-lower, 0)
    out = staged
    for a in aggs:
        out = out.withColumn(a.name, _within(a.kind, F.col(f"_v_{a.name}"), w))
    return out.where(F.col("_halo") == 0).drop("_halo", _CHUNK, *[f"_v_{a.name}" for a in aggs])


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start,
    step,
    finish,
    schema: str,
) -> DataFrame:
    """Run sequential per-key logic over rows sorted along ``order``.

    Rows are hash-partitioned on ``keys`` and sorted within each partition;
    Arrow batches then stream through ``step`` one row at a time, so memory
    holds only the current key's state, however many rows the key has.

    ``start(key) -> state``; ``step(state, row) -> (state, out_rows)`` with
    ``row`` a dict; ``finish(state) -> out_rows`` at the end of each key.
    Output rows are tuples matching DDL ``schema``.
    """
    import pandas as pd

    keys, order = list(keys), list(order)
    out_cols = [f.name for f in StructType.fromDDL(schema).fields]

    def run(batches):
        current, state, buf = None, None, []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = tuple(None if pd.isna(row[c]) else row[c] for c in keys)
                if k != current:
                    if current is not None:
                        buf.extend(finish(state))
                    current, state = k, start(k)
                state, emitted = step(state, row)
                buf.extend(emitted)
            if buf:
                yield pd.DataFrame.from_records(buf, columns=out_cols)
                buf = []
        if current is not None:
            buf.extend(finish(state))
        if buf:
            yield pd.DataFrame.from_records(buf, columns=out_cols)

    arranged = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    return arranged.mapInPandas(run, schema)
