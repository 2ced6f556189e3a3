"""Token counts kept through edits against encoding the whole edited text."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from millrate.llm.token_trees import apply_edit, build_tree, count_tokens, recount_edited
from millrate.llm.tokens import token_ids, vocabulary_path


def test_random_edits_keep_counts_exact():
    path, rng = vocabulary_path(), random.Random(5)
    pieces = ["word", " ", "  ", "\n", "it's", "é", "12", "'ll", ".", "\t", "<|endoftext|>", "don", "\x1f", "_", "ab" * 9]
    for _ in range(60):
        text = "".join(rng.choices(pieces, k=rng.choice([0, 1, 30, 300])))
        chars, tokens = build_tree(path, text, 20)
        for _ in range(15):
            start = rng.randint(0, len(text))
            end, new = start + rng.choice([0, 0, 1, 7, 90]), "".join(rng.choices(pieces, k=rng.choice([0, 1, 4])))
            wanted = text[:start] + new + text[end:]
            text, _ = apply_edit(path, text, chars, tokens, start, end, new)
            assert text == wanted
            assert chars[1] == len(text) and tokens[1] == len(token_ids(path, text))


def test_edited_tables(spark):
    path = vocabulary_path()
    rows = [(1, "some words here " * 200), (2, None), (3, ""), (1, "some"), (None, "x"), (4, "left alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edits = [(1, 2, 0, 0, "Now "), (1, 1, 5, 10, "new"), (2, 1, 0, 9, "more text"), (9, 1, 0, 0, "x"), (3, 1, 4, 2, None)]
    edits = spark.createDataFrame(edits, "doc_id long, step int, start long, end long, new string")
    got = recount_edited(count_tokens(docs, path), edits, path).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["tokens"][1] == len(token_ids(path, r["text"]))
    texts = {r["text"] for r in got}
    assert {"Now some new here " + "some words here " * 199, "more text", "left alone"} <= texts
    assert sum(r["chars_encoded"] for r in got) < 4000
    assert recount_edited(count_tokens(docs.limit(0), path), edits, path).count() == 0


@pytest.mark.parametrize("spaces", [" ", "\n", " \t"])
def test_very_long_white_space(spaces):
    path = vocabulary_path()
    text = "a" + spaces * (2_000_000 // len(spaces)) + " b"
    expected = Tokenizer.from_file(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids
    assert token_ids(path, text).tolist() == expected
    assert build_tree(path, text)[1][1] == len(expected)
