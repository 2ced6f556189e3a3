"""Groups of similar texts against all pairs compared directly."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrate.llm import queries, similar_texts
from millrate.operators.components import components
from millrate.llm.shingles import shingle_set, word_hashes
from millrate.llm.rows import BATCH_ROWS, placed
from millrate.llm.similar_texts import _Keys, _unsettled, one_of_each_group, similar_groups


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(docs, width, percent):
    sets = {i: _set(t, width) for i, t in docs}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i in sorted(sets):
        partners = {j for s in sets[i] for j in where.get(s, ())}
        for j in partners:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[max(top(i), top(j))] = min(top(i), top(j))
        for s in sets[i]:
            where.setdefault(s, []).append(i)
    return sorted((i, len(sets[i]), top(i)) for i in sets)


def test_shingles_count_as_tuples_do():
    rng = random.Random(1)
    for text in [None, "", " \t", "One", "a b\x0bC é", "x" * 300_000 + " y z " * 3, " ".join(rng.choices("ab cd E é".split(), k=200_000))]:
        assert len(shingle_set(text, 4)) == len(_set(text, 4))
    assert (word_hashes("Ab aB ab é É")[:3] == word_hashes("ab")[0]).all()
    assert len(set(word_hashes("é É").tolist())) == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    common = [" ".join(rng.choices(words, k=12)) for _ in range(3)]
    docs = [None, "", "one", "one", "one two three", "One  two\nthree", "four five six"]
    for _ in range(40):
        base = rng.choice(common) + " " + " ".join(rng.choices(words, k=rng.randint(3, 90)))
        docs.append(base)
        for _ in range(rng.choice([0, 1, 2, 12])):
            copy = docs[-1].split() if rng.random() < 0.5 else base.split()
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    rows = list(enumerate(docs))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x"))
    got = sorted(map(tuple, similar_groups(spark, table, 4, 85).collect()))
    assert got == _expected(rows, 4, 85)
    kept = one_of_each_group(spark, table, 4, 85)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g[2] for g in got})


@pytest.mark.parametrize("percent", [50, 30])
def test_one_frequent_word_links_small_texts(spark, percent):
    docs = []
    for group in "abc":
        words = [f"{group}{i}" for i in range(12)]
        docs += [f"{x} {y}" for x in words for y in words if x < y] + words[:: 1 + "abc".index(group)]
    docs += [f"{x} {y} {z}" for x, y, z in zip(docs[::5], docs[1::7], docs[2::9])]
    random.Random(3).shuffle(docs)
    rows = list(enumerate(docs))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(spark, table, 1, percent).collect())) == _expected(rows, 1, percent)


@pytest.mark.parametrize("percent", [30, 60, 75, 80, 85, 95, 99])
def test_similar_sets_share_a_key(percent):
    rng, keys = np.random.default_rng(percent), _Keys(percent)
    for size in [*range(1, 60), *rng.integers(60, 900, 150), 40_000]:
        for grow in (0, 0.5, 1):
            # The least similar pair that still links: ``extra`` more tokens on one side, the rest exchanged.
            extra = int(grow * (100 * size // percent - size))
            shared = -(-percent * (2 * size + extra) // (100 + percent))
            tokens = rng.integers(0, 1 << 64, 2 * size + extra - shared, dtype=np.uint64)
            left, right = np.sort(tokens[:size]), np.sort(np.concatenate([tokens[size - shared : size], tokens[size:]]))
            assert len(right) == size + extra
            assert (left == right).all() if len(left) == len(right) == shared else len(np.intersect1d(keys.of(left), keys.of(right)))


def test_pages_with_much_in_common(spark):
    """Pages of shared boilerplate with some text of their own, around the limit of similarity."""
    rng = random.Random(5)
    common = " ".join(f"c{i}" for i in range(120))
    docs = [common + " " + " ".join(f"p{p}x{i}" for i in range(rng.randint(5, 14))) for p in range(150)]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(spark, table, 4, 85).collect()))
    assert got == _expected(list(enumerate(docs)), 4, 85)


def test_texts_with_many_common_keys_meet_once(spark):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(" ".join(words),), (" ".join([*words, "x"]),)], "text string")
    alone = spark.createDataFrame([], "node long, label long")
    rows = _unsettled(spark, placed(docs, text=F.col("text")), alone, 5, 80).collect()
    assert len(rows) == 2 and len({r["key"] for r in rows}) == 1


def test_texts_reach_python_a_few_at_a_time(spark, monkeypatch):
    survey, setting = similar_texts._survey, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def watched(width):
        def few(batches):
            for batch in batches:
                assert batch.num_rows <= BATCH_ROWS
                yield batch

        return lambda batches: survey(width)(few(batches))

    monkeypatch.setattr(similar_texts, "_survey", watched)
    usual = spark.conf.get(setting)
    docs = spark.range(0, 3 * BATCH_ROWS, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert similar_groups(spark, docs).where("doc_id = component_id").count() == 3 * BATCH_ROWS
    assert spark.conf.get(setting) == usual


def test_document_groups(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    got = queries.near_copy_groups(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, got)) == _expected(docs, 4, 85)


def test_groups_of_odd_tables(spark):
    rows = [(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (1, "x y z"), (2, None), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert similar_groups(spark, table).count() == 6
    assert one_of_each_group(spark, table).count() == 4
    assert similar_groups(spark, table.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7)]
    got = components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["label"] for r in got} == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}
