"""Sensor jobs with late data, control rules, routing, files and user functions.

``ts`` is epoch milliseconds. Late-data jobs use the arrival-order watermark
of :mod:`eventide.operators.lateness`: the largest ``ts`` among readings of
all sensors that arrived earlier, minus the allowed disorder.
"""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.functions.time import with_processing_time
from eventide.operators.joins import asof_lookup
from eventide.operators.lateness import classify_lateness, firing_parts, late_firings
from eventide.operators.ranking import top_n
from eventide.operators.routing import route, write_outputs
from eventide.operators.scan import Running, keyed_scan, plan_chunks, running, with_neighbors
from eventide.session import new_work_dir
from eventide.sources import files
from eventide.sources.tables import read_table

WINDOW_MS = 5000
DELAY_MS = 3000
GRACE_MS = 2000


def _ms_ts(col: str):
    return F.timestamp_millis(F.col(col))


# ---------------------------------------------------------------- late data

def on_time_sums(classified: DataFrame) -> DataFrame:
    """Window sums per sensor over the readings that arrived before their window closed."""
    kept = classified.where(F.col("lateness") == "on_time")
    return kept.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("long").alias("vc_sum")
    ).select("id", _ms_ts("window_start").alias("window_start"), _ms_ts("window_end").alias("window_end"), "readings", "vc_sum")


def windowed_counts_drop_late(spark: SparkSession, base: str) -> DataFrame:
    """Five-second sums per sensor over readings that arrived before their window closed."""
    return on_time_sums(classify_lateness(read_table(spark, base, "sensor_log"), "ts", "seq", WINDOW_MS, DELAY_MS))


_WATERMARKED_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm,
                  (ts // 5000) * 5000 AS ws, (ts // 5000) * 5000 + 5000 AS we FROM sensor_log)
"""

WINDOWED_COUNTS_DROP_LATE_SQL = _WATERMARKED_SQL + """
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM m WHERE wm IS NULL OR we > wm GROUP BY id, ws, we
"""


def late_readings(classified: DataFrame) -> DataFrame:
    """Readings whose window had closed when they arrived, with the watermark they met."""
    return classified.where(F.col("lateness") != "on_time").select(
        "seq", "id", "ts", _ms_ts("window_start").alias("window_start"), _ms_ts("watermark").alias("watermark")
    )


def split_late(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose window had closed on arrival; the main window sums are written alongside."""
    folder = new_work_dir(spark, "split_late")
    classify_lateness(read_table(spark, base, "sensor_log"), "ts", "seq", WINDOW_MS, DELAY_MS).write.parquet(f"{folder}/classified")
    classified = spark.read.parquet(f"{folder}/classified")
    on_time_sums(classified).write.parquet(f"{folder}/main")
    return late_readings(classified)


SPLIT_LATE_SQL = _WATERMARKED_SQL + """
SELECT seq, id, ts, make_timestamp(ws * 1000) AS window_start, make_timestamp(wm * 1000) AS watermark
FROM m WHERE wm IS NOT NULL AND we <= wm
"""


def lateness_firings(parts: DataFrame) -> DataFrame:
    """The firings of five-second windows with their borders as timestamps."""
    return late_firings(parts, ["id"]).select(
        "id", _ms_ts("window_start").alias("window_start"), _ms_ts("window_end").alias("window_end"),
        "kind", "trigger_seq", "readings", "vc_sum",
    )


def allowed_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Five-second sums firing when a window closes and again per reading arriving in the grace period."""
    c = classify_lateness(read_table(spark, base, "sensor_log"), "ts", "seq", WINDOW_MS, DELAY_MS, GRACE_MS)
    return lateness_firings(firing_parts(c, ["id"], "vc", "seq"))


ALLOWED_LATENESS_SQL = _WATERMARKED_SQL + """,
c AS (SELECT *, CASE WHEN wm IS NULL OR we > wm THEN 'on' WHEN wm < we + 2000 THEN 'late' ELSE 'drop' END AS k FROM m),
o AS (SELECT id, ws, we, count(*) AS n, sum(vc) AS s FROM c WHERE k = 'on' GROUP BY id, ws, we)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       'on_time' AS kind, NULL::BIGINT AS trigger_seq, n AS readings, s::BIGINT AS vc_sum FROM o
UNION ALL
SELECT l.id, make_timestamp(l.ws * 1000), make_timestamp(l.we * 1000), 'late', l.seq,
       coalesce(o.n, 0) + (SELECT count(*) FROM c x WHERE x.k = 'late' AND x.id = l.id AND x.ws = l.ws AND x.seq <= l.seq),
       (coalesce(o.s, 0) + (SELECT coalesce(sum(vc), 0) FROM c x WHERE x.k = 'late' AND x.id = l.id AND x.ws = l.ws AND x.seq <= l.seq))
         * CASE WHEN o.s IS NULL AND (SELECT count(vc) FROM c x WHERE x.k = 'late' AND x.id = l.id AND x.ws = l.ws AND x.seq <= l.seq) = 0
                THEN NULL ELSE 1 END
FROM c l LEFT JOIN o ON o.id = l.id AND o.ws = l.ws WHERE l.k = 'late'
"""


# ---------------------------------------------------------------- control rules

def rule_logic(value):
    """Processing logic named by a control value: exactly ``1``, ``2`` or ``3``, else ``default``."""
    return F.when(value.isin("1", "2", "3"), value).otherwise(F.lit("default"))


def apply_rules(spark: SparkSession, base: str) -> DataFrame:
    """Tag each reading with the logic of the control value in effect at its time."""
    readings = read_table(spark, base, "sensor_log").select("seq", "id", "ts")
    rules = read_table(spark, base, "rule_changes")
    tagged = asof_lookup(readings, rules, "ts", "effective_from", "seq", "value", "_rule")
    return tagged.select("seq", "id", rule_logic(F.col("_rule")).alias("logic"))


APPLY_RULES_SQL = """
WITH r AS (SELECT effective_from, arg_max(value, seq) AS value FROM rule_changes GROUP BY effective_from)
SELECT s.seq, s.id, CASE WHEN r.value IN ('1', '2', '3') THEN r.value ELSE 'default' END AS logic
FROM sensor_log s ASOF LEFT JOIN r ON s.ts >= r.effective_from
"""


class RuleReader:
    """Control rules by time in a folder's Parquet files (or only those ``named``), of which only the needed row groups are read."""

    def __init__(self, folder: str, named: list[str] | None = None):
        paths = sorted(glob.glob(f"{folder}/*.parquet")) if named is None else [f"{folder}/{name}" for name in named]
        self.files = [pq.ParquetFile(path) for path in paths]

    def between(self, first: int, last: int) -> pd.DataFrame:
        """Rules in effect at any time from ``first`` to ``last``, in order of time."""
        found = [pd.DataFrame({"starts": [], "value": []}, dtype="object")]
        for file in self.files:
            for i in range(file.metadata.num_row_groups):
                starts, ends = (file.metadata.row_group(i).column(c).statistics for c in (0, 1))
                if starts.min <= last and ends.max > first:
                    rules = file.read_row_group(i).to_pandas()
                    found.append(rules.loc[(rules["starts"] <= last) & (rules["ends"] > first), ["starts", "value"]])
        return pd.concat(found).sort_values("starts")

    def close(self) -> None:
        for file in self.files:
            file.close(force=True)


def _tag_with_rules(rules: RuleReader, readings: pd.DataFrame) -> pd.DataFrame:
    times = readings["ts"].to_numpy("int64")
    known = rules.between(int(times.min()), int(times.max())) if len(times) else rules.between(0, -1)
    values = np.array([None, *known["value"]], dtype="object")
    picked = values[np.searchsorted(known["starts"].to_numpy("int64"), times, side="right")]
    logic = [value if value in ("1", "2", "3") else "default" for value in picked]
    return readings[["seq", "id", "ts", "vc"]].assign(logic=logic)


def enrich_with_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Tag readings through a rule lookup that every task opens once and closes.

    The control rules are stored as Parquet files sorted by time, each rule with
    the time at which the next one replaces it, and ``addFile`` copies them to
    every executor's disk, file by file, since a cluster takes no local folders.
    A task reads only the rules in effect during a batch of its readings, so its
    memory does not grow with the number of rules.
    """
    rules = read_table(spark, base, "rule_changes").where(F.col("effective_from").isNotNull())
    latest = rules.groupBy("effective_from").agg(F.max_by("value", "seq").alias("value"))
    ranges = with_neighbors(latest, [], ["effective_from"], [1], ["effective_from"]).select(
        F.col("effective_from").alias("starts"), F.coalesce("next1.effective_from", F.lit(2**63 - 1)).alias("ends"), "value"
    )
    folder = new_work_dir(spark, "rule_lookup")
    ranges.repartitionByRange("starts").sortWithinPartitions("starts").write.parquet(folder)
    paths = sorted(spark.read.parquet(folder).inputFiles())
    for path in paths:
        spark.sparkContext.addFile(path)
    names = [path.rsplit("/", 1)[-1] for path in paths]
    return udfs.map_with_resource(
        read_table(spark, base, "sensor_log"), lambda: RuleReader(SparkFiles.getRootDirectory(), names), _tag_with_rules,
        "seq long, id string, ts long, vc int, logic string", RuleReader.close,
    )


# ---------------------------------------------------------------- routing and files

def route_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Route readings to outputs ``main``, ``s2`` and ``other`` by sensor id, first rule wins.

    Each output is written as its own dataset in one pass; the result reads them back.
    """
    rows = read_table(spark, base, "sensor_log")
    tagged = route(rows, [("main", F.col("id") == "ws-hub"), ("s2", F.col("id") == "ws-00-00001")], "other")
    folder = new_work_dir(spark, "routed_readings")
    write_outputs(tagged.select("seq", "id", "ts", "vc", "output"), folder)
    return spark.read.parquet(folder).select("seq", "output", "id", "ts", "vc")


ROUTE_BY_SENSOR_SQL = """
SELECT seq, CASE WHEN id = 'ws-hub' THEN 'main' WHEN id = 'ws-00-00001' THEN 's2' ELSE 'other' END AS output, id, ts, vc
FROM sensor_log
"""

HUB_COPY_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, vc INT"


def csv_to_json_copy(spark: SparkSession, base: str, sensor: str = "ws-hub") -> DataFrame:
    """Copy one sensor's readings into JSON-lines files, columns inserted by position."""
    rows = read_table(spark, base, "sensor_log").where(F.col("id") == sensor)
    folder = new_work_dir(spark, "sensor_json_copy")
    files.write_json(files.insert_by_position(rows.select("seq", "id", "ts", "vc"), HUB_COPY_SCHEMA), folder)
    return files.read_json(spark, folder, HUB_COPY_SCHEMA)


HUB_ROWS_SQL = "SELECT seq, id, ts, vc FROM sensor_log WHERE id = 'ws-hub'"
CSV_TO_JSON_COPY_SQL = HUB_ROWS_SQL


def filter_to_csv(spark: SparkSession, base: str, sensor: str = "ws-hub") -> DataFrame:
    """Write one sensor's readings as headerless CSV files and read them back."""
    rows = read_table(spark, base, "sensor_log").where(F.col("id") == sensor).select("seq", "id", "ts", "vc")
    folder = new_work_dir(spark, "sensor_csv")
    files.write_csv(rows, folder)
    return files.read_csv(spark, folder, HUB_COPY_SCHEMA)


FILTER_TO_CSV_SQL = HUB_ROWS_SQL


def sensor_sum_snapshot(spark: SparkSession, base: str, sensor: str = "ws-hub") -> DataFrame:
    """One sensor's total level written as a one-row headerless CSV snapshot."""
    rows = read_table(spark, base, "sensor_log").where(F.col("id") == sensor)
    total = rows.agg(F.lit(sensor).alias("id"), F.sum("vc").cast("long").alias("vc_sum"))
    folder = new_work_dir(spark, "sensor_snapshot")
    files.write_snapshot_csv(total, folder)
    return files.read_csv(spark, folder, "id STRING, vc_sum BIGINT")


SENSOR_SUM_SNAPSHOT_SQL = "SELECT 'ws-hub' AS id, sum(vc)::BIGINT AS vc_sum FROM sensor_log WHERE id = 'ws-hub'"


# ---------------------------------------------------------------- user functions

def scalar_udf_label(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased sensor id joined with its level, through a function registered for SQL."""
    udfs.register_label_function(spark, "sensor_label")
    read_table(spark, base, "sensor_log").createOrReplaceTempView("sensor_readings")
    return spark.sql("SELECT seq, id, sensor_label(id, vc) AS label FROM sensor_readings")


SCALAR_UDF_LABEL_SQL = """
SELECT seq, id, CASE WHEN id IS NULL THEN NULL ELSE upper(id) || coalesce(vc::VARCHAR, 'null') END AS label FROM sensor_log
"""


def aggregate_udf_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor through a user aggregate with partial and merge steps."""
    return udfs.aggregate_udf(read_table(spark, base, "sensor_log"), ["id"], "vc", udfs.MEAN, "vc_mean")


AGGREGATE_UDF_MEAN_SQL = "SELECT id, avg(vc)::DOUBLE AS vc_mean FROM sensor_log GROUP BY id"


def top_two_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's two largest levels labelled ``first`` and ``second``, via a table aggregate."""
    rows = read_table(spark, base, "sensor_log").select("id", "vc")
    out = udfs.table_aggregate(rows, ["id"], udfs.top_two, "id string, vc int, rank_label string")
    return out.select("id", "rank_label", "vc")


TOP_TWO_PER_SENSOR_SQL = """
SELECT id, CASE WHEN r = 1 THEN 'first' ELSE 'second' END AS rank_label, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS r FROM sensor_log WHERE vc IS NOT NULL)
WHERE r <= 2
"""


# ---------------------------------------------------------------- running top three

def running_top_n_from(rows: DataFrame, n: int = 3, *, target_rows: int | None = None) -> DataFrame:
    """After each non-null reading, the sensor's ``n`` largest levels so far, descending.

    Each place keeps the larger of its value and the incoming one and hands
    the smaller one down to the next place, so a place is a running maximum
    over what the place above handed down. A busy sensor's readings are ranked
    in chunks, and the largest values of earlier chunks are merged in
    afterwards (taking the ``n`` largest is associative).
    """
    present = rows.where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    plan = plan_chunks(present, "seq", target_rows, keys=["id"])
    chunked = present.withColumn("_chunk", F.lit(0).cast("long") if plan.single else plan.expr())
    w = Window.partitionBy("id", "_chunk").orderBy("seq")
    inside = chunked.withColumn("_in", F.col("vc"))
    for place in range(n):
        held = F.max("_in").over(w.rowsBetween(Window.unboundedPreceding, -1))
        inside = inside.withColumn("_held", held).withColumn(f"_top{place}", F.greatest("_held", "_in"))
        inside = inside.withColumn("_in", F.when(F.col("_held").isNotNull() & F.col("_in").isNotNull(), F.least("_held", "_in")))
    top = F.array_compact(F.array(*[F.col(f"_top{place}") for place in range(n)]))
    inside = inside.select("seq", "id", "_chunk", top.alias("top"))
    if plan.single:
        return inside.select("seq", "id", F.col("top").alias(f"top{n}"))
    best = top_n(chunked, ["id", "_chunk"], [F.col("vc").desc(), F.col("seq").asc()], n, "_r")
    chunk_top = best.groupBy("id", "_chunk").agg(F.slice(F.sort_array(F.collect_list("vc"), asc=False), 1, n).alias("_ct"))
    w = Window.partitionBy("id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_top.select(
        "id", "_chunk", F.slice(F.sort_array(F.flatten(F.collect_list("_ct").over(w)), asc=False), 1, n).alias("_pt")
    )
    joined = inside.join(prior, ["id", "_chunk"], "left")
    merged = F.slice(F.sort_array(F.concat(F.coalesce(F.col("_pt"), F.array().cast("array<int>")), F.col("top")), asc=False), 1, n)
    return joined.select("seq", "id", merged.alias(f"top{n}"))


def running_top_n(spark: SparkSession, base: str) -> DataFrame:
    """After each reading, the sensor's three largest levels so far."""
    return running_top_n_from(read_table(spark, base, "sensor_log"))


RUNNING_TOP_N_SQL = """
SELECT seq, id, list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC'), 1, 3) AS top3
FROM sensor_log WHERE vc IS NOT NULL
"""


# ---------------------------------------------------------------- rising level alert

def rising_alert_from(rows: DataFrame, span_ms: int = 5000) -> DataFrame:
    """Alert when a sensor's level has not fallen for ``span_ms`` of event time.

    A fall (a level below the previous one) restarts the period; after an
    alert the next reading starts a new one; at the end of input a pending
    period fires. Readings are cut into *runs* between falls (a chunked
    running count), each run is scanned on its own, and the period pending at
    the end of a run fires if the next run starts at or after it.
    """
    present = rows.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    plan = plan_chunks(present, "ts", keys=["id"])
    prev = with_neighbors(present, ["id"], ["ts", "seq"], [-1], ["vc"], plan=plan)
    falls = prev.withColumn("_fall", F.when(F.col("vc") < F.col("prev1.vc"), 1).otherwise(0)).drop("prev1")
    runs = running(falls, ["id"], ["ts", "seq"], [Running("_run", "sum", F.col("_fall"))], plan=plan)

    def start(key):
        return {"due": None, "first": None, "id": key[0], "run": key[1]}

    def step(state, row):
        out = []
        if state["due"] is None:
            state["first"], state["due"] = row["ts"], row["ts"] + span_ms
        elif state["due"] <= row["ts"]:
            out.append((state["id"], state["run"], state["due"], None))
            state["due"] = row["ts"] + span_ms
        return state, out

    def finish(state):
        return [(state["id"], state["run"], state["due"], state["first"])]

    # The pending period of a run carries the run's first time, which is also sent to the run before.
    scanned = keyed_scan(runs, ["id", "_run"], ["ts", "seq"], start, step, finish, "id string, run long, due long, first long")
    none, pending = F.lit(None).cast("long"), F.col("first").isNotNull()
    place = lambda run, alert, due, following: F.struct(run.alias("run"), alert.alias("alert"), due.alias("due"), following.alias("following"))
    own = place(F.col("run"), F.when(~pending, F.col("due")), F.col("due"), none)
    sent = F.when(pending, F.array(own, place(F.col("run") - 1, none, none, F.col("first")))).otherwise(F.array(own))
    checked = scanned.select("id", F.inline(sent)).groupBy("id", "run", "alert").agg(F.max("due").alias("due"), F.max("following").alias("following"))
    fired = F.col("alert").isNotNull() | F.col("following").isNull() | (F.col("due") <= F.col("following"))
    return checked.where(F.col("due").isNotNull() & fired).select("id", F.timestamp_millis("due").alias("alert_time"))


def rising_alert(spark: SparkSession, base: str) -> DataFrame:
    """Alert when a sensor's level has not fallen for five seconds of event time."""
    return rising_alert_from(read_table(spark, base, "sensor_log"))


# ---------------------------------------------------------------- processing time

def processing_time_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the time it was processed."""
    return with_processing_time(read_table(spark, base, "sensor_log"), "proc_time")


# ---------------------------------------------------------------- keyed user logic

def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor user logic in arrival order with its own state, emitting any number of rows.

    For every reading it emits the running level sum, and a second row when
    the level is a new maximum for the sensor.
    """
    rows = read_table(spark, base, "sensor_log").select("seq", "id", "vc")

    def start(key):
        return {"sum": None, "max": None}

    def step(state, row):
        out = []
        vc = row["vc"]
        if vc is not None and not pd.isna(vc):
            vc = int(vc)
            state["sum"] = vc if state["sum"] is None else state["sum"] + vc
            if state["max"] is None or vc > state["max"]:
                state["max"] = vc
                out.append((row["id"], row["seq"], "new_max", vc))
        out.insert(0, (row["id"], row["seq"], "running_sum", state["sum"]))
        return state, out

    return keyed_scan(rows, ["id"], ["seq"], start, step, lambda s: [], "id string, seq long, kind string, value long")


# ---------------------------------------------------------------- catalogs

def catalog_table_read(spark: SparkSession, base: str, db: str = "eventide_metastore") -> DataFrame:
    """Read same-named ``sensor_log`` tables from a metastore database and the default namespace.

    The metastore entry is an external table over the stored log; the bare
    name is a temporary view of the same log, so each reading appears once
    per catalog.
    """
    from eventide.sources.catalog import register_external_table, same_named_tables
    from eventide.sources.tables import table_path

    register_external_table(spark, db, "sensor_log_copy", table_path(base, "sensor_log"))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW sensor_log_copy AS SELECT * FROM parquet.`{table_path(base, 'sensor_log')}`")
    return same_named_tables(spark, db, "sensor_log_copy")


def hub_relative_levels(spark: SparkSession, base: str, hub: str = "ws-hub") -> DataFrame:
    """Every other sensor's reading next to the hub's latest level at that time: ``hub_seq`` and the difference."""
    log = read_table(spark, base, "sensor_log")
    levels = log.where((F.col("id") == hub) & F.col("vc").isNotNull()).select("ts", "seq", F.struct("seq", "vc").alias("_level"))
    others = log.where(F.col("id") != hub)
    found = asof_lookup(others, levels, "ts", "ts", "seq", "_level", "_hub")
    return found.select("seq", "id", F.col("_hub.seq").alias("hub_seq"), (F.col("vc").cast("long") - F.col("_hub.vc")).alias("diff"))


HUB_RELATIVE_LEVELS_SQL = """
WITH h AS (SELECT ts, max(seq) AS seq, arg_max(vc, seq) AS vc FROM sensor_log WHERE id = 'ws-hub' AND vc IS NOT NULL GROUP BY ts)
SELECT s.seq, s.id, h.seq AS hub_seq, s.vc::BIGINT - h.vc AS diff
FROM (SELECT * FROM sensor_log WHERE id <> 'ws-hub') s ASOF LEFT JOIN h ON s.ts >= h.ts
"""
