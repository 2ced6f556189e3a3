"""Toxicity scores on held-out documents, source mixes, and packed sequences against direct counts."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrate.llm import queries
from millrate.llm.mixing import entropy, mix_sources, mixed_documents, mixing_exponent, tempered
from millrate.llm.packing import pack_documents, solve_patterns
from millrate.llm.tokens import vocabulary_path
from millrate.llm.toxicity import SpellingAutomaton, Term, features, fit_toxicity


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_words_within_one_edit():
    terms = ["moron", "morons", "pathetic", "scum"]
    automaton = SpellingAutomaton(Term(t, False, 1.0) for t in terms)
    words = {t[:i] + c + t[j:] for t in terms for i in range(len(t) + 1) for j in (i, i + 1, i + 2) for c in ("", "x", "m", "xy")}
    for word in words:
        exact, near = word in terms, any(_edits(word, t) <= 1 for t in terms if len(t) > 4)
        assert automaton.match(word) == ((1.0, True) if exact else (1.0, False) if near else None), word


def test_prefix_terms_and_quotation():
    automaton = SpellingAutomaton([Term("lowe", True, 2.0), Term("idiot", False, 3.0)])
    assert automaton.match("loweschaft") == (2.0, True)
    assert automaton.match("low") is None
    # Invented abuse.
    plain, quoted = (features(t, automaton, {}) for t in ("you are an idiot indeed", 'they wrote "idiot" on it'))
    assert plain[0] and not plain[2] and quoted[2] and not quoted[0]
    assert features(None, automaton, {}) == features("", automaton, {}) == [0.0] * len(plain)


def test_apostrophes_and_stray_marks_quote_nothing():
    automaton = SpellingAutomaton([Term("idiot", False, 3.0)])
    # Invented abuse.
    assert features("you’re a worthless idiot", automaton, {}) == features("you're a worthless idiot", automaton, {})
    for text in (
        "you’re a worthless idiot",
        "’cause you’re nothin’ but an idiot",
        'a 5" screen, you idiot',
        '"go away, you idiot',
        'get out!" you idiot, "she left"',
        '"yes" you idiot "no"',
        '"go away now and never come back here you idiot or else i will come and find you"',
    ):
        got = features(text, automaton, {})
        assert got[0] and not got[2], text
    for text in ("the “idiot” again", "ce « idiot » la", "der „idiot“ da", "a ‘real idiot’ again", "don’t use “idiot” here", 'a 5" "idiot" sign'):
        got = features(text, automaton, {})
        assert got[2] and not got[0], text


def test_held_out_toxicity(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = queries.toxicity_scores(spark, tables)
    judged = got.where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    toxic = [r["predicted"] for r in judged if r["toxic"] == 1]
    clean = [r["predicted"] for r in judged if r["toxic"] == 0]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)
    assert got.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "words", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        model = fit_toxicity(docs, some)
        assert all(r[0] < 0.5 for r in docs.select(model.score(F.col("text"))).collect())


def test_exponents():
    shares = {"a": 0.7, "b": 0.2, "c": 0.1}
    limit = mixing_exponent(shares, most_repeats=2)
    passes = {s: w / shares[s] for s, w in tempered(shares, limit).items()}
    assert max(passes.values()) / min(passes.values()) == pytest.approx(2)
    assert entropy(tempered(shares, mixing_exponent(shares, least_entropy=1.4))) == pytest.approx(1.4)
    assert mixing_exponent(shares, least_entropy=0.5) == pytest.approx(1)
    assert mixing_exponent(shares, least_entropy=5) == pytest.approx(0)
    assert mixing_exponent({"a": 1.0}, most_repeats=2) == 0


def test_mix_reaches_its_weights(spark):
    rows = [(i, "w " * (i % 7), ["big", "big", "big", "big", "mid", "mid", None][i % 7], i) for i in range(3500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")
    got = mix_sources(spark, docs, most_repeats=1.5, block_tokens=500).collect()
    have = Counter()
    for i, text, source, _ in rows:
        have[source or ""] += len(text.split()) + 1
    whole = sum(have.values())
    shares = {s: n / whole for s, n in have.items()}
    target = tempered(shares, mixing_exponent(shares, most_repeats=1.5))
    for part in (got, [r for r in got if r["position"] < 0.5]):
        seen = Counter()
        for r in part:
            seen[r["source"]] += r["n_tokens"]
        assert all(abs(seen[s] / sum(seen.values()) - w) < 0.03 for s, w in target.items())
    assert {r["doc_id"] for r in got} == set(range(3500))
    assert all(0 <= r["position"] < 1 for r in got)
    less = mix_sources(spark, docs, most_repeats=1.5, budget=whole // 4, block_tokens=500).agg(F.sum("n_tokens")).first()[0]
    assert abs(less - whole / 4) < 0.02 * whole
    whole_rows = mixed_documents(spark, docs, most_repeats=1.5)
    assert whole_rows.columns == docs.columns and abs(whole_rows.count() / len(got) - 1) < 0.01
    assert {r["doc_id"] for r in whole_rows.collect()} == set(range(3500))
    assert mix_sources(spark, docs.limit(0), most_repeats=2).count() == 0


def test_mixed_documents_come_in_mixed_order(spark):
    rows = [(i, "w " * (i % 7), "small" if i % 10 == 0 else "big") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(spark, docs, most_repeats=1.5).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large inputs
    try:
        got = [r["doc_id"] for r in mixed_documents(spark, docs, most_repeats=1.5).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [r["doc_id"] for r in sorted(mix, key=lambda r: (r["position"], r["doc_id"]))]
    assert len(got) > len(set(got)) and all(a != b for a, b in zip(got, got[1:]))


@pytest.mark.parametrize("seed", range(4))
def test_patterns_fill_sequences_exactly(seed):
    rng = np.random.default_rng(seed)
    counts = Counter(int(x) for x in (rng.integers(1, 64, 3000) if seed else rng.integers(40, 64, 500)))
    patterns = solve_patterns(counts, 64)
    used = Counter()
    for p in patterns:
        assert sum(length * n for length, n in p.copies.items()) == 64 and p.times > 0
        used.update({length: n * p.times for length, n in p.copies.items()})
    assert all(used[x] <= counts[x] for x in used)
    if seed:
        tokens = sum(x * n for x, n in counts.items())
        assert sum(p.times for p in patterns) * 64 > 0.95 * tokens - 64 * 64
    else:
        assert not patterns
    assert solve_patterns({}, 64) == []


def _check_packing(docs, pieces, size):
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokens.encode(t or "", add_special_tokens=False).ids, 0] for i, t in docs}
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        of_doc[r["doc_id"]].append((r["start"], r["length"]))
        of_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        part = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
    for spans, ends in ((of_doc, {i: len(x) for i, x in ids.items()}), (of_sequence, None)):
        for key, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == ends[key] if ends else at <= size and at & (at - 1) == 0
    assert of_doc.keys() == ids.keys()


def test_packed_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    _check_packing(docs, queries.packed_sequences(spark, f"{data_root}/sf0.01").collect(), 1024)


def test_packed_odd_documents(spark):
    rows = [(i, t) for i, t in enumerate([None, "", "a", "<|endoftext|> b", "x y " * 40, "it's\n\n  12 é\t "] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit(1)).repartition(3)
    _check_packing(rows, pack_documents(spark, docs, vocabulary_path(), size=32).collect(), 32)
    assert pack_documents(spark, docs.limit(0), vocabulary_path()).count() == 0
