"""Merkle manifests: one short digest that proves every row of a dataset.

Each row is a leaf. The leaves of a group, in order, are hashed together in runs
of 16, those digests again in runs of 16, and so on up to the group's own root;
the group roots, in order, form one more tree above. Who knows the top digest can
check any row with the digests of its neighbours on the way up.

The nodes of a tree go to an append log in the order in which they are completed,
which is postorder: each run's parent follows the run's last member. So a node's
place in the log follows from the sizes of the subtrees before it, and nobody has
to look for it. Builders use this to write aligned parts of a tree independently,
4,096 leaves each, and proofs to find the siblings of a node. No task holds more
than such a part, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from eventide.session import new_work_dir

RUN = 16
LEVELS = 3
PART = RUN**LEVELS
_NODES = pa.list_(pa.struct([("position", pa.int64()), ("digest", pa.string())]))
_TOP_LEVEL = 15  # 16**15 leaves are as many as a long can count


def digest(*columns: str | Column) -> Column:
    """A row's leaf: SHA-256 of its values, each preceded by its length in bytes, or ``-`` for a null."""
    values = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _join(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def node_position(level: int, index: int, leaves: int) -> int:
    """Where the log holds node ``index`` of ``level`` in a tree of ``leaves`` leaves.

    Before it come all leaves up to its last one, the nodes that those leaves
    completed, and the nodes of lower levels that its own last leaf completes.
    """
    last = min((index + 1) * RUN**level, leaves) - 1
    position, rest = last + level, last // RUN
    while rest:
        position, rest = position + rest, rest // RUN
    return position


# The same as an expression over ``height``, ``sibling`` and ``leaves``.
_LAST = f"(least((sibling + 1) * bigint(pow({RUN}, height)), leaves) - 1)"
_POSITION = " + ".join([_LAST, "height", *(f"{_LAST} div {RUN**step}" for step in range(1, _TOP_LEVEL))])


def _rank_leaves(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` (with a ``tree``) numbered from 0 in each tree, as ``rank``, with the tree's number of ``leaves``.

    Rows are sorted into ranges and stored; a row's number is its place in the
    range plus the rows of its tree in earlier ranges. A tree may span many ranges.
    """
    spark = rows.sparkSession
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("_range", F.shiftright("_row", 33))
    ranges = stored.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    tree = Window.partitionBy("tree")
    before = F.sum("_count").over(tree.orderBy("_range")) - F.col("_count")
    ranges = ranges.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_count").over(tree).alias("leaves"))
    return stored.join(ranges, ["tree", "_range"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("rank"), "leaves")


def _build_part(level: int):
    """Appends the nodes above one aligned part of a level, each when its run is complete."""
    def run(part: pa.Table) -> pa.Table:
        order = np.argsort(part.column("rank").to_numpy())
        ranks, digests = part.column("rank").to_numpy()[order].tolist(), part.column("digest").take(pa.array(order)).to_pylist()
        tree, leaves = part.column("tree")[0].as_py(), part.column("leaves")[0].as_py()
        open_: list[list[str]] = [[] for _ in range(LEVELS + 1)]
        nodes = []
        for rank, node in zip(ranks, digests, strict=True):
            for height in range(LEVELS + 1):
                index, width = rank // RUN**height, -(-leaves // RUN ** (level + height))
                if height or not level:
                    nodes.append({"position": node_position(level + height, index, leaves), "digest": node})
                open_[height].append(node)
                if width == 1 or height == LEVELS or (len(open_[height]) < RUN and index < width - 1):
                    break
                node, open_[height] = _join(open_[height]), []
        return pa.table({"tree": [tree], "part": [ranks[0] // PART], "nodes": pa.array([nodes], _NODES)})
    return run


def build_log(leaves: DataFrame, folder: str) -> DataFrame:
    """The append log of all trees: the ``nodes`` of each part of 4,096 leaves, then of as many nodes of a higher level.

    ``leaves`` has ``tree``, ``rank``, ``leaves`` (their number in the tree) and ``digest``.
    """
    spark, schema = leaves.sparkSession, "tree string, part long, nodes array<struct<position: long, digest: string>>"
    sizes = leaves.where("rank = 0").select("tree", "leaves")
    most, level = sizes.agg(F.max("leaves")).first()[0] or 0, 0
    nodes = leaves.select("tree", "rank", "leaves", "digest")
    while True:
        parts = nodes.groupBy("tree", F.floor(F.col("rank") / PART).alias("part")).applyInArrow(_build_part(level), schema)
        parts.write.parquet(f"{folder}/level={level}")
        level += LEVELS
        if most <= RUN**level:
            return spark.read.schema(f"{schema}, level int").parquet(folder)
        # The last node of a part is its top, and a node of the next level.
        tops = spark.read.schema(schema).parquet(f"{folder}/level={level - LEVELS}")
        tops = tops.select("tree", F.col("part").alias("rank"), F.element_at("nodes", -1)["digest"].alias("digest"))
        nodes = tops.join(sizes.where(F.col("leaves") > RUN**level), "tree").select("tree", "rank", "leaves", "digest")


def find_siblings(nodes: DataFrame, log: DataFrame, level: int) -> DataFrame:
    """The siblings of each node (``tree``, ``index``, ``leaves``) of one level on the way to its root, as ``above``."""
    steps = nodes.select("*", F.explode(F.expr(f"filter(sequence({level}, {_TOP_LEVEL - 1}), l -> leaves > bigint(pow({RUN}, l)))")).alias("height"))
    steps = steps.withColumn("own", F.expr(f"index div bigint(pow({RUN}, height - {level}))"))
    last = f"least(own div {RUN} * {RUN} + {RUN - 1}, (leaves - 1) div bigint(pow({RUN}, height)))"
    siblings = steps.select("*", F.explode(F.expr(f"sequence(own div {RUN} * {RUN}, {last})")).alias("sibling")).where("sibling <> own")
    wanted = siblings.select("tree", "index", "height", "sibling", F.expr(_POSITION).alias("position"))
    found = wanted.join(log.select("tree", F.inline("nodes")), ["tree", "position"])
    return found.groupBy("tree", "index").agg(F.array_sort(F.collect_list(F.struct("height", "sibling", "digest"))).alias("above"))


def _steps(above: list[dict] | None, level: int, index: int, leaves: int) -> list[str]:
    """What stands before and after a node's own digest in each run from ``level`` up to the root."""
    steps = []
    while leaves > RUN**level:
        row = [node for node in above or () if node["height"] == level]
        steps += ["".join(node["digest"] for node in row if (node["sibling"] < index) == before) for before in (True, False)]
        level, index = level + 1, index // RUN
    return steps


def _prove_part(leaves: pa.Table, part: pa.Table) -> pa.Table:
    """Adds each leaf's proof, given its part of the log and the siblings above that part."""
    (part,) = part.to_pylist()
    count, first, nodes = part["leaves"], part["part"] * PART, part["nodes"]
    above = _steps(part["above"], LEVELS, part["part"], count) + _steps(part["root_above"], 0, part["tree_index"], part["trees"])
    runs = []
    for level in range(LEVELS):
        if count > RUN**level:
            start, end = first // RUN**level, -(-min(first + PART, count) // RUN**level)
            row = [nodes[node_position(level, index, count) - nodes[0]["position"]]["digest"] for index in range(start, end)]
            runs.append(["".join(row[at : at + RUN]) for at in range(0, len(row), RUN)])
    proofs = []
    for place in (leaves.column("rank").to_numpy() - first).tolist():
        proof = []
        for row in runs:
            run, own = row[place // RUN], place % RUN * 64
            proof += (run[:own], run[own + 64 :])
            place //= RUN
        proofs.append(proof + above)
    size = len(leaves)
    columns = pa.array([part["subroot"]] * size), pa.array([part["root"]] * size), pa.array(proofs, pa.list_(pa.string()))
    return pa.table([leaves.column("row"), *columns], names=["row", "subroot", "root", "proof"])


def _roots(log: DataFrame) -> DataFrame:
    last = F.element_at("nodes", -1)
    return log.groupBy("tree").agg(F.max_by(last["digest"], last["position"]).alias("digest"))


def prove_rows(rows: DataFrame, *, leaf_column: str = "leaf", group_column: str = "source", order_column: str = "doc_id") -> DataFrame:
    """``rows`` with the root of their group as ``subroot``, the dataset's ``root``, and their ``proof``.

    ``leaf_column`` holds each row's :func:`digest`. Leaves ascend by
    ``order_column`` within a group, nulls first and ties by digest; groups ascend
    bytewise, the null group first. A proof lists what precedes and what follows
    the row's own digest in each run, from the leaf up to the root, so
    :func:`fold` gets the root from it. Existing columns of the three names are
    replaced, and an empty table stays empty.
    """
    spark, rows = rows.sparkSession, rows.drop("subroot", "root", "proof")
    folder = new_work_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    # Stored first, because sorting into ranges reads its input twice.
    rows.select(tree.alias("tree"), F.col(order_column).alias("place"), F.col(leaf_column).alias("digest"), F.struct(*rows.columns).alias("row")).write.parquet(f"{folder}/rows")
    leaves = _rank_leaves(spark.read.parquet(f"{folder}/rows"), ["place", "digest"], f"{folder}/leaves")
    log = build_log(leaves, f"{folder}/log")
    groups = _rank_leaves(_roots(log).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{folder}/groups")
    top = build_log(groups, f"{folder}/top")

    up = find_siblings(groups.select("tree", F.col("rank").alias("index"), "leaves"), top, 0)
    names = groups.select("name", F.col("rank").alias("tree_index"), F.col("leaves").alias("trees"), F.col("digest").alias("subroot"))
    names = names.join(up.select(F.col("index").alias("tree_index"), F.col("above").alias("root_above")), "tree_index", "left")
    names = names.crossJoin(F.broadcast(_roots(top).select(F.col("digest").alias("root"))))  # one row
    names = names.join(leaves.where("rank = 0").select(F.col("tree").alias("name"), "leaves"), "name").withColumnRenamed("name", "tree")

    parts = log.where("level = 0").select("tree", "part", "nodes").join(names, "tree")
    tops = log.where("level = 0").select("tree", F.slice("nodes", -1, 1).alias("nodes")).unionByName(log.where("level > 0").select("tree", "nodes"))
    above = find_siblings(parts.where(F.col("leaves") > PART).select("tree", F.col("part").alias("index"), "leaves"), tops, LEVELS)
    parts = parts.join(above.withColumnRenamed("index", "part"), ["tree", "part"], "left")
    proven = leaves.select("tree", F.expr(f"rank div {PART}").alias("part"), "rank", "row").groupBy("tree", "part").cogroup(parts.groupBy("tree", "part"))
    schema = StructType([leaves.schema["row"]]).add("subroot", "string").add("root", "string").add("proof", ArrayType(StringType()))
    return proven.applyInArrow(_prove_part, schema).select("row.*", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with its proof; it equals the dataset's root only for the row as it was."""
    step = lambda digest, at: F.sha2(F.concat(F.get(proof, at), digest, F.get(proof, at + 1)).cast("binary"), 256)
    return F.when(F.size(proof) == 0, leaf).otherwise(F.aggregate(F.sequence(F.lit(0), F.size(proof) - 2, F.lit(2)), leaf, step))
