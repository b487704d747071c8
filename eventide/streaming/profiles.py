"""A live profile of each sensor, renewed with every reading.

The profile lives in Spark's state store. Counts, sums and the few levels that a
profile shows are one small value; the distinct levels are a map, of which a
micro-batch touches only the levels it brings. So a sensor that has shown
thousands of levels costs no more than any other. A sensor's readings of one
micro-batch are worked out together, column by column.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.session import new_work_dir
from eventide.streaming.jobs import FEW_BATCHES, staged_stream
from eventide.streaming.replay import ROCKSDB, run_to_end

# So many levels are read from the state store at once; of more, only those that a micro-batch brings are looked up.
FEW_LEVELS = 500
NO_LEVEL = -(2**31) - 1  # stands for a missing level; below every int
PLACES = ("highest", "second", "third")
PROFILE_SCHEMA = "seq long, id string, readings long, vc_sum long, levels long, top3 array<int>, last3_sum long"


def _nullable(values: np.ndarray, present: np.ndarray) -> pd.arrays.IntegerArray:
    return pd.arrays.IntegerArray(values, ~present)


class SensorProfile(StatefulProcessor):
    """Keeps one sensor's profile and returns it as it was after each reading."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.profile = handle.getValueState("profile", "readings long, vc_sum long, levels long, top array<int>, latest array<int>")
        self.levels = handle.getMapState("levels", "vc int", "known boolean")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        parts = list(rows)
        seq, vc = (np.concatenate([part[name] for part in parts]) for name in ("seq", "vc"))
        order = np.argsort(seq, kind="stable")  # readings of a micro-batch come in no order
        seq, vc = seq[order], vc[order].astype("float64")
        known = ~np.isnan(vc)
        vc = np.where(known, vc, NO_LEVEL).astype("int64")
        readings, total, levels, top, latest = self.profile.get() if self.profile.exists() else (0, None, 0, [], [])

        sums = (total or 0) + np.cumsum(np.where(known, vc, 0))
        summed = np.logical_or.accumulate(known) | (total is not None)
        counts = levels + np.cumsum(self._shows_new_level(vc, known, levels))
        places, rest = [], vc
        for best in [*top, NO_LEVEL, NO_LEVEL, NO_LEVEL][:3]:  # what a place does not keep goes on to the next
            highest = np.maximum.accumulate(np.append(best, rest))
            places.append(highest[1:])
            rest = np.minimum(rest, highest[:-1])
        before = [NO_LEVEL, NO_LEVEL, *(NO_LEVEL if level is None else level for level in latest)][-2:]
        last3 = np.lib.stride_tricks.sliding_window_view(np.append(before, vc), 3)

        top = [int(place[-1]) for place in places if place[-1] != NO_LEVEL]
        latest = [*latest, *(None if level == NO_LEVEL else level for level in vc[-3:].tolist())][-3:]
        self.profile.update((readings + len(vc), int(sums[-1]) if summed[-1] else None, int(counts[-1]), top, latest))
        yield pd.DataFrame({
            "seq": seq, "id": key[0], "readings": readings + np.arange(1, len(vc) + 1), "vc_sum": _nullable(sums, summed), "levels": counts,
            **{name: _nullable(place, place != NO_LEVEL) for name, place in zip(PLACES, places, strict=True)},
            "last3_sum": _nullable(np.where(last3 == NO_LEVEL, 0, last3).sum(axis=1), (last3 != NO_LEVEL).any(axis=1))})

    def _shows_new_level(self, vc: np.ndarray, known: np.ndarray, levels: int) -> np.ndarray:
        """Whether each reading is the first with its level; such levels are stored."""
        present, first = np.unique(vc[known], return_index=True)
        present = present.tolist()
        if levels <= FEW_LEVELS:
            stored = {level for (level,) in self.levels.keys()} if levels else set()
            fresh = [level not in stored for level in present]
        else:
            fresh = [not self.levels.containsKey((level,)) for level in present]
        for level in compress(present, fresh):
            self.levels.updateValue((level,), (True,))
        new = np.zeros(len(vc), dtype=bool)
        new[np.flatnonzero(known)[first[fresh]]] = True
        return new

    def close(self) -> None:
        pass


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """One profile for each reading of a stream that delivers each sensor's readings in order from batch to batch."""
    schema = PROFILE_SCHEMA.replace("top3 array<int>", ", ".join(f"{name} int" for name in PLACES))
    profiles = readings.select("id", "seq", "vc").groupBy("id").transformWithStateInPandas(SensorProfile(), schema, "Append", "None")
    return profiles.select("seq", "id", "readings", "vc_sum", "levels", F.array_compact(F.array(*PLACES)).alias("top3"), "last3_sum")


def streaming_sensor_profile(spark: SparkSession, base: str) -> DataFrame:
    """After each reading of the sensor stream: count, level sum, distinct levels, top three levels and sum of the last three readings."""
    work = new_work_dir(spark, "stream_profiles")
    profiles = sensor_profiles(staged_stream(spark, base, "sensor_log", "seq", f"{work}/in", files=1, most_batches=FEW_BATCHES))
    run_to_end(profiles.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint", state_store=ROCKSDB)
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{work}/out")


SENSOR_PROFILE_SQL = """
SELECT seq, id, count(*) OVER w AS readings, (sum(vc) OVER w)::BIGINT AS vc_sum, count(DISTINCT vc) OVER w AS levels,
       coalesce(list_slice(list_sort(list(vc) FILTER (vc IS NOT NULL) OVER w, 'DESC'), 1, 3), []) AS top3,
       (sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))::BIGINT AS last3_sum
FROM sensor_log WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
