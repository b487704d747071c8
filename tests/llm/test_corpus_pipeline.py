"""The corpus pipeline on a made-up folder whose documents have null and repeated ids."""

from __future__ import annotations

import random

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_ids_do_not_matter(spark, tmp_path):
    # Made-up texts, insults, passages and credentials.
    random.seed(12)
    words = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]
    prose = lambda k=40: " ".join(random.choices(words, k=k))
    labelled = [(i, prose() + (" zzinsult" if i % 3 == 0 else ""), "en", "s", 1) for i in range(300)]
    passage, copied, secret = prose(12), prose(), f"{prose()} password=a1{random.randbytes(12).hex()}"
    odd = [copied, copied, f"{prose()} {passage} {prose()}", secret, prose() + " zzinsult", None, ""]
    rows = labelled + [(None, text, None, None, None) for text in odd] + [(900, prose(), "en", "s", 1), (900, secret + " x", "en", "s", 1)] + [(901, copied + " y", "en", "s", 1)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert kept[0].__fields__ == [*documents.columns, "tokens", "lossless"] and all(row["lossless"] for row in kept)
    texts = [row["text"] for row in kept]
    assert not any(text and ("zzinsult" in text or passage in text or "password=a1" in text) for text in texts)
    assert sum(text is not None and text.startswith(copied) for text in texts) == 1
    assert texts.count(None) == 1 and texts.count("") == 1 and sum("password=" in (text or "") for text in texts) == 1
    assert len(kept) == 200 + 1 + 1 + 1 + 2 and all(len(np.frombuffer(row["tokens"], "<u4")) for row in kept if row["text"])
