"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Each shard stands at many places of a ring. A row belongs to the first place
clockwise from the hash of its key. A shard takes no more rows than its share;
rows beyond that go on clockwise to the next shard with room. So shard sizes
differ by one row at most, and when rows or shards are added, most rows stay.

The ring has a fixed number of cells. Only row counts by cell reach the driver,
which works out the overflow; rows then find their shard by a join with that
small table and their rank within the cell.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
VIRTUAL_NODES = 64


def _ring(spark: SparkSession, shards: int) -> list[int]:
    """The shard that owns each cell of the ring."""
    places = spark.range(shards * VIRTUAL_NODES).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).alias("cell"), F.floor(F.col("id") / VIRTUAL_NODES).cast("int").alias("shard"))
    stands = dict(places.groupBy("cell").agg(F.min("shard")).collect())
    owners, owner = [0] * CELLS, stands[min(stands)]
    for cell in reversed(range(CELLS)):
        owner = stands.get(cell, owner)
        owners[cell] = owner
    return owners


def _plan(owners: list[int], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of ranks within a cell that go to one shard: cell, first rank, end, shard, first slot."""
    share, more = divmod(sum(counts.values()), shards)
    room = [share + (shard < more) for shard in range(shards)]
    taken, plan, over = defaultdict(int), [], []

    def take(cell: int, start: int, end: int, shard: int) -> int:
        size = min(end - start, room[shard] - taken[shard])
        if size:
            plan.append((cell, start, start + size, shard, taken[shard]))
            taken[shard] += size
        return start + size

    for cell in sorted(counts):
        start = take(cell, 0, counts[cell], owners[cell])
        if start < counts[cell]:
            over.append((cell, start, counts[cell]))
    for cell, start, end in over:
        tried = {owners[cell]}
        place = cell
        while start < end:
            place = (place + 1) % CELLS
            shard = owners[place]
            if place == cell:  # a shard that has no place of its own on the ring
                shard = next(s for s in range(shards) if taken[s] < room[s])
            elif shard in tried:
                continue
            tried.add(shard)
            start = take(cell, start, end, shard)
    return plan


def assign_shards(rows: DataFrame, shards: int, *, key: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless place in the shard from 0.

    Row counts of any two shards differ by at most one. Rows with equal keys
    start from the same place of the ring, a null key being a key like any other;
    rows equal in every column are interchangeable. Columns already named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark, rows = rows.sparkSession, rows.drop("shard", "slot")
    placed = rows.withColumn("_place", F.xxhash64(key)).withColumn("_cell", F.pmod("_place", F.lit(CELLS)).cast("int"))
    counts = dict(placed.groupBy("_cell").count().collect())
    plan = _plan(_ring(spark, shards), counts, shards)
    runs = spark.createDataFrame(plan, "_owner int, _start long, _end long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", F.xxhash64(*rows.columns))) - 1
    ranked = placed.withColumn("_rank", rank.cast("long"))
    # The plan has a fixed bound: one run for each cell, and one more for each split.
    found = ranked.join(F.broadcast(runs), (F.col("_cell") == F.col("_owner")) & (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
    return found.select(*(rows[c] for c in rows.columns), "shard", (F.col("_slot") + F.col("_rank") - F.col("_start")).alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, shards, key="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
