"""Formatted conversations read back against the turns they were made from."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from conftest import plan_text
from millrate.llm import chats
from millrate.llm.chats import chat_digests, escaped, format_chats, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, place string"
#: Texts made up to hold parts of the marks that separate turns.
MARKS = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<<|", "<", "|>x", "[\\/INST]", "<<SYS>> a <</SYS>>", "<", "[", "\\", "<\\\\s>", "é\n\n", "", None]


def _conversations(seed):
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(30)]:
        roles = (["system"] if conv and conv % 3 == 0 else []) + ["user", "assistant"] * rng.randint(1, 12)
        for i, role in enumerate(roles):
            text = rng.choice(MARKS) if rng.random() < 0.4 else " ".join(rng.choices(["word", "two", "é", "x7"], k=rng.choice([1, 5, 20, 90])))
            rows.append((conv, i, role if rng.random() < 0.95 else rng.choice([None, "system", "<|text|>"]), text, "extra"))
    rows += rows[3:6] + [(5, None, "assistant", "first of all", None), (6, 2, "user", "same turn", None)]
    rng.shuffle(rows)
    return rows


def _expected(rows):
    found = {}
    for conv, turn, role, text, _ in rows:
        found.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    out = {}
    for conv, turns in found.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), sha(learned))
    return out


@pytest.mark.parametrize("most, budget, history", [(4096, 2048, 256), (4096, 90, 30), (4, 90, 30), (7, 40, 0), (4096, 1, 0)])
def test_windows_read_back_as_the_turns(spark, monkeypatch, most, budget, history):
    monkeypatch.setattr(chats, "LONG_CONVERSATION", most)
    rows = _conversations(budget)
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in chat_digests(spark, table, budget, history).collect()}
    assert got == _expected(rows)


def test_windows_keep_to_the_budget_and_repeat_what_they_may(spark):
    rows = [(1, 0, "system", "be brief", "")] + [(1, i, ["assistant", "user"][i % 2], f"w{i} " * 10, "") for i in range(1, 60)]
    rows.append((1, 60, "assistant", "long " * 300, ""))
    rows.append((1, 61, "user", "after", ""))
    windows = format_chats(spark, spark.createDataFrame(rows, SCHEMA), budget=200, history=40, tokens=F.regexp_count("text", F.lit("[a-z]+"))).collect()
    windows.sort(key=lambda w: (w["part"], w["window"]))
    seen = 0
    for i, w in enumerate(windows):
        turns = w["text"].split("<|end|>")[:-1]
        sizes = [len([x for x in t.split("<|text|>")[1].split() if x]) + chats.MARK_TOKENS for t in turns]
        assert sum(sizes) <= 200 or "long long" in w["text"]
        assert turns[0] == "<|start|>system<|text|>be brief"
        repeated = w["repeated_turns"]
        if i:
            assert sum(sizes[1:repeated]) <= 40
            assert turns[1:repeated] == previous[len(previous) - repeated + 1 :]
            assert repeated > 1 or "long long" in previous[-1]
        learned = [w["text"][s:e] for s, e in w["targets"]]
        assert learned == [t.split("<|text|>")[1] for t in turns[repeated:] if t.startswith("<|start|>assistant")]
        seen += len(turns) - repeated
        previous = turns
    assert seen == len(rows)
    assert len(windows) < 10


def test_marks_in_texts_come_back(spark):
    pieces = ["<", "[", "\\", "|", "/", "s>", "INST]", "SYS>>", "a", "end|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(3000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped(F.col("text")).alias("safe"))
    for r in table.withColumn("back", unescaped(F.col("safe"))).collect():
        assert r["back"] == r["text"]
        assert not any(m in r["safe"] for m in ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"])


def test_empty_table_and_plan(spark, data_root):
    assert format_chats(spark, spark.createDataFrame([], SCHEMA)).collect() == []
    assert chat_digests(spark, spark.createDataFrame([], SCHEMA)).collect() == []
    plan = plan_text(chat_digests(spark, spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")))
    assert plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
