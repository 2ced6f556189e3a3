"""Removed repeats against a dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

from millrate.llm import queries
from millrate.llm.repeated_passages import _run, front_coded, merge_runs, without_repeats


def _expected(docs):
    seen, out = set(), []
    for i, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_runs_merge_in_order():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40))) for _ in range(7)]
    coded = [_run(*front_coded(r)) for r in runs if r]
    assert [e for e, _ in merge_runs(coded)] == sorted(x for r in runs for x in r)


def test_removed_repeats_of_built_texts(spark):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    passages = [make(n) for n in (90, 95, 100, 130, 400)]
    docs = [None, "", "a" * 350, "ab" * 120, make(99)]
    for _ in range(60):
        docs.append("".join(rng.choice([make(rng.randint(1, 80)), rng.choice(passages)]) for _ in range(rng.randint(1, 7))))
    docs += [docs[7], docs[8] + docs[8], docs[9][:150]]
    rng.shuffle(docs)
    rows = list(enumerate(docs))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    table = spark.createDataFrame(table.collect(), table.schema)
    for crowd in (2, 12, 20_000):
        assert sorted(tuple(r)[:5] for r in without_repeats(spark, table, crowd=crowd).collect()) == _expected(rows)
    assert without_repeats(spark, table.limit(0)).count() == 0


def test_removed_repeats_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.removed_repeats(spark, f"{data_root}/sf0.01").collect())) == _expected(docs)
