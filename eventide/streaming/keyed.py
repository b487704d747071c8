"""Per-key sequential logic on streams, the streaming form of ``operators.scan.keyed_scan``.

Rows of each key are handed to the user's ``step`` in ``order`` within every
micro-batch, with the key's state carried between micro-batches in Spark's
state store (serialised as JSON), so the logic resumes after a restart. When
the stream delivers rows in arrival order (a log replayed range by range, or
a bus partitioned by key), the result equals the batch scan.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType


def keyed_stream_scan(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: Callable[[tuple], dict],
    step: Callable[[dict, dict], tuple[dict, list[tuple]]],
    schema: str,
) -> DataFrame:
    """Apply ``step(state, row) -> (state, out_rows)`` per key along ``order``, across micro-batches.

    ``start(key)`` gives a new key's state, a JSON-serialisable dict. Output
    rows are tuples matching DDL ``schema``; the query runs in append mode.
    """
    keys, order = list(keys), list(order)
    out_cols = [f.name for f in StructType.fromDDL(schema).fields]

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = json.loads(state.get[0]) if state.exists else start(tuple(key))
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        out = []
        for row in rows.to_dict("records"):
            current, emitted = step(current, row)
            out.extend(emitted)
        state.update((json.dumps(current),))
        if out:
            yield pd.DataFrame.from_records(out, columns=out_cols)

    return stream.groupBy(*keys).applyInPandasWithState(fn, schema, "state string", "append", "NoTimeout")
