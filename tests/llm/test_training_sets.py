"""Packing, hard negatives and manifests against brute force on made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import hard_negatives, manifest, packing


def test_plans_hold_every_document_once():
    random.seed(5)
    cases = [[], [1] * 3000, [1024] * 5, [300] * 700, [600] * 9 + [424] * 9, [random.randint(1, 1024) for _ in range(4000)], [random.randint(400, 700) for _ in range(900)]]
    for lengths in cases:
        counts = np.bincount(np.array(lengths, int), minlength=1025)
        plan = packing.plan_fillings(counts)
        held = np.zeros(1025, int)
        for own, times in plan:
            assert times > 0 and sum(own) <= 1024
            np.add.at(held, list(own), times)
        assert (held == counts).all()
        best_fit = sum(times for _, times in packing.best_fit(counts))
        assert -(-sum(lengths) // 1024) <= sum(times for _, times in plan) <= best_fit


def test_search_finds_what_best_fit_misses():
    # Best fit puts 50 and 40 together and then needs a third sequence.
    counts = np.bincount([50, 40, 35, 30, 25, 20], minlength=101)
    assert len(packing.best_fit(counts)) == 3 and sum(times for _, times in packing.plan_fillings(counts)) == 2


def test_packed_documents(spark):
    random.seed(3)
    texts = [None, "", "a b", "a b", " " * 150_000 + "x", "日本 <|endoftext|> é", *(" ".join(random.choices(["one", "two", "Zwölf,", "vier"], k=random.randint(1, 4000))) for _ in range(60))]
    rows = spark.createDataFrame([(i % 60, text, 7) for i, text in enumerate(texts)], "doc_id int, text string, length int").repartition(5)
    cut = packing.cut_documents(rows).withColumn("origin", F.monotonically_increasing_id())
    packed = packing.pack(cut).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want = sorted((i % 60, [*library.encode(text or "", add_special_tokens=False).ids, 2]) for i, text in enumerate(texts))
    got, own = [], []
    for row in sorted(packed, key=lambda row: row["origin"]):
        if row["piece"] == 0:
            own = []
            got.append((row["doc_id"], own))
        assert row["start"] == len(own) and row["length"] == len(row["tokens"]) // 4 and (row["piece"] == 0 or row["length"] == 1024)
        own += np.frombuffer(row["tokens"], "<u4").tolist()
    assert sorted(got) == want
    places = {}
    for row in packed:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for sequence in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(sequence)]).tolist()]
        assert [offset for offset, _ in sorted(sequence)] == ends[:-1] and ends[-1] <= 1024
    joined = packing.join_sequences(spark.createDataFrame(packed)).collect()
    assert {row["sequence_id"]: len(row["tokens"]) // 4 for row in joined} == {key: sum(length for _, length in own) for key, own in places.items()}


def test_rows_that_do_not_fit_get_no_sequence(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, 0, "b"), (3, 11, "c"), (4, 10, "d"), (5, 3, "e")], "id int, length int, offset string")
    got = {row["id"]: (row["sequence_id"], row["offset"]) for row in packing.pack(rows, capacity=10).collect()}
    assert [got[i] for i in (1, 2, 3)] == [(None, None)] * 3 and {got[4], got[5]} == {(0, 0), (1, 0)}
    assert packing.pack(rows.where("id > 9")).count() == 0


@pytest.mark.parametrize("low,high", [(-100, 100), (-5000, 9000), (-(10**6), 10**6), (-(2**28), 2**28), (0, 1), (5, 6)])
def test_packed_products_are_exact(low, high):
    rng = np.random.default_rng(1)
    one, two = rng.integers(low, high, (20, 7)), rng.integers(low, high, (33, 7))
    assert (hard_negatives.packed_products(one, two) == one @ two.T).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(0, 1, 6).round(1).tolist() for _ in range(700)]
    vectors[40:300] = [vectors[40]] * 260  # ties
    vectors[5:10] = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    labels = [None if i == 20 else i % 4 for i in range(700)]
    table = spark.createDataFrame(list(zip(range(700), vectors, labels, ["x"] * 700)), "vec_id int, embedding array<double>, label int, id string").repartition(3)
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 20 == 0, block_rows=9).drop("positive_rank")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (5, 6, 7, 8, 9, 20)}
    want = []
    for anchor in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in scores if labels[i] == labels[anchor]][:5]:
            others = [(-s, i) for s, i in scores if labels[i] != labels[anchor] and 30 * score <= -100 * s <= 90 * score][:10]
            want += [(anchor, positive, rank + 1, i, score, s) for rank, (s, i) in enumerate(others)]
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 500
    assert hard_negatives.mine_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [_hash("".join(digests[at : at + 16])) for at in range(0, len(digests), 16)]
    return digests[0]


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 4097, 5000])
def test_positions_are_those_of_an_append_log(leaves):
    log, open_ = [], [0] * 6
    for rank in range(leaves):
        height, index = 0, rank
        while True:
            log.append((height, index))
            width = -(-leaves // 16**height)
            open_[height] += 1
            if width == 1 or (open_[height] < 16 and index < width - 1):
                break
            open_[height], height, index = 0, height + 1, index // 16
    assert all(manifest.node_position(height, index, leaves) == place for place, (height, index) in enumerate(log))


def test_proofs_lead_to_the_root_unless_the_row_changed(spark):
    # One group larger than a part of the log, a null group, single rows, repeated rows and null ids.
    rows = [(i, "big", f"text {i}") for i in range(4200)] + [(7, None, None), (7, None, None), (None, "ä", "x"), (3, "a", ""), (1, "", "z")]
    table = spark.createDataFrame([(*row, 1, "y") for row in rows], "doc_id long, source string, text string, rank int, root string")
    table = table.withColumn("leaf", manifest.digest("doc_id", "source", "text")).repartition(7)
    now = manifest.digest("doc_id", "source", F.when(F.col("doc_id") % 3 == 0, F.lit("changed")).otherwise(F.col("text")))
    proven = manifest.prove_rows(table).withColumn("folded", manifest.fold(now, F.col("proof"))).collect()
    write = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups.setdefault(row[1], []).append(_hash("".join(map(write, row))))
    subroots = {name: _root(own) for name, own in groups.items()}
    root = _root([subroots[name] for name in sorted(groups, key=lambda name: (name is not None, (name or "").encode()))])
    assert len(proven) == len(rows)
    for row in proven:
        assert row["root"] == root and row["subroot"] == subroots[row["source"]] and row["rank"] == 1
        assert (row["folded"] == root) == (row["doc_id"] is None or row["doc_id"] % 3 != 0)
    assert manifest.prove_rows(table.where("rank = 2")).count() == 0


def test_a_single_row_is_its_own_root(spark):
    table = spark.createDataFrame([(1, "a", "leaf")], "doc_id long, source string, leaf string")
    (row,) = manifest.prove_rows(table).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert row["proof"] == [] and row["root"] == row["subroot"] == row["folded"] == "leaf"
