"""Hard negatives against scoring all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrate.llm import hard_negatives as search
from millrate.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string, rank int"


def _expected(rows, n_positives=5, n_negatives=3):
    usable = [
        (i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64), label)
        for i, v, label, *_ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for n, (i, q, label) in enumerate(usable):
        if i % 5:
            continue
        scored = [(-int(q @ v), j, other) for m, (j, v, other) in enumerate(usable) if m != n and len(v) == len(q)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits[:n_negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed, block_size", [(1, 1 << 20), (2, 333)])
def test_matches_all_pairs(spark, seed, block_size):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 9))
    rows = []
    for i in range(500):
        c = int(rng.integers(6))
        rows.append((i, (centres[c] + rng.normal(size=9) * rng.choice([0.0, 0.2, 1.0])).tolist(), int(rng.integers(4)) if i % 3 else c, "x", 0))
    rows += rows[:40] + [(1000, [1.0, 2.0], 1, "", 0), (1005, [1.0, 1.0], 1, "", 0), (1006, [0.8, 0.8], 2, "", 0), (1010, [3.0], 1, "", 0)]
    rows += [(1015, None, 1, "", 0), (1020, [float("nan")] * 9, 1, "", 0), (1025, [None] * 9, 1, "", 0), (1030, rows[0][1], None, "", 0), (None, rows[0][1], 1, "", 0), (1035, [], 1, "", 0)]
    random.Random(seed).shuffle(rows)
    got = hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, block_size=block_size)
    got = sorted(tuple(r) for r in got.collect())
    assert got == _expected(rows)
    assert len(got) > 300


def test_large_components_and_empty_table(spark):
    rows = [(i, [float(10**6 * (i + 1)), 3e5], i % 2, "", 0) for i in range(30)]
    got = hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows)
    assert hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def _block(books, ids, labels, vectors, positives, prefix=""):
    columns = {search.ROW: ids, "id": ids, "label": labels, "dims": np.full(len(ids), vectors.shape[1], np.int32)}
    lists = {"vector": vectors, "positives": positives}
    batch = pa.record_batch({n: pa.array(c) for n, c in columns.items()} | {n: pa.array(c.tolist(), pa.list_(pa.int64())) for n, c in lists.items()})
    (block,) = search._blocks(books, 1 << 20)(iter([batch]))
    return {n if n == "dims" else prefix + n: block[n] for n in block.schema.names}


@pytest.mark.parametrize("window", [None, (50, 95)])
def test_near_anchors_are_scored_together(monkeypatch, window):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 9, (3000, 6))
    # One vector is very common, so its cell is visited in parts.
    vectors[rng.random(3000) < 0.3] = 5
    ids, labels = np.arange(3000), rng.integers(0, 3, 3000)
    books = {6: tuple(search._codebook(half, search.WORDS) for half in search._halves(vectors[:1000].astype(float)))}
    anchors = ids[:100]
    positives = np.tile([120, 90, search._NONE], (100, 1))
    pair = _block(books, ids, labels, vectors, np.empty((3000, 0))) | _block(books, anchors, labels[:100], vectors[:100], positives, "q_")
    calls, scores = [], search._Index.scores
    monkeypatch.setattr(search, "STEP", 200)
    monkeypatch.setattr(search._Index, "scores", lambda index, q, rows: calls.append(rows) or scores(index, q, rows))
    (found,) = search._search(books, 4, window)(iter([pa.record_batch(pair)]))
    got = sorted(zip(*(found[n].to_pylist() for n in ("anchor_id", "number", "score", "other_id"))))
    expected = []
    for i in anchors:
        product = vectors @ vectors[i]
        same = labels == labels[i]
        for n, p in enumerate((120, 90) if window else (None,)):
            fits = ~same & (100 * product >= 50 * p) & (100 * product <= 95 * p) if window else same & (ids != i)
            expected += [(i, n, s, j) for s, j in sorted(((product[j], j) for j in ids[fits]), key=lambda x: (-x[0], x[1]))[:4]]
    assert got == sorted(expected)
    assert len(calls) <= 2 * 3000 / 200 and max(map(len, calls)) < 2 * 200
