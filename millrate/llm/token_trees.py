"""Keep token counts current while texts are edited, encoding only what an edit touches.

A text is cut into leaves where a letter or digit meets a space or line end.
The tokenizer always splits there, so the leaves' token counts add up to the
text's.  Their characters and tokens are kept as segment trees.  An edit finds
its leaves by the sums of characters, encodes them and as much of their
neighbours as it may have joined to them, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrate.llm.tokens import token_ids

LEAF_CHARACTERS = 512
_CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")


def _count(vocabulary: str, text: str) -> int:
    return len(token_ids(vocabulary, text))


def _leaves(text: str, size: int) -> list[str]:
    leaves, at = [], 0
    while at < len(text):
        cut = _CUT.search(text, min(at + size, len(text)))
        end = cut.start() if cut else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves


def _tree(values: list[int]) -> list[int]:
    """Sums as a heap: the root at 1, the leaves in the last half, filled up with 0."""
    width = 1 << max(0, len(values) - 1).bit_length()
    tree = [0] * width + values + [0] * (width - len(values))
    for i in range(width - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def _set(tree: list[int], node: int, value: int) -> None:
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _find(tree: list[int], position: int) -> tuple[int, int]:
    """The leaf that holds a character, and where that leaf begins."""
    node, begin = 1, 0
    while 2 * node < len(tree):
        node *= 2
        if position >= begin + tree[node]:
            begin += tree[node]
            node += 1
    return node, begin


def build_tree(vocabulary: str, text: str, size: int = LEAF_CHARACTERS) -> tuple[list[int], list[int]]:
    """Trees of characters and tokens."""
    leaves = _leaves(text, size)
    return _tree([len(x) for x in leaves]), _tree([_count(vocabulary, x) for x in leaves])


def apply_edit(vocabulary: str, text: str, chars: list[int], tokens: list[int], start: int, end: int, new: str) -> tuple[str, int]:
    """Replace ``text[start:end]``, update both trees in place, and return the text and the characters encoded."""
    start = max(0, min(start, len(text)))
    end = max(start, min(end, len(text)))
    first, begin = _find(chars, max(0, start - 1)) if text else (len(chars) // 2, 0)
    last, last_begin = _find(chars, min(end, len(text) - 1)) if text else (first, 0)
    part = text[begin:start] + new + text[end : last_begin + chars[last]]
    text = text[:start] + new + text[end:]
    for node in range(first, last + 1):
        _set(chars, node, len(part) if node == first else 0)
        _set(tokens, node, _count(vocabulary, part) if node == first else 0)
    return text, len(part)


def _counted(vocabulary: str, size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [build_tree(vocabulary, t.as_py() or "", size) for t in batch["text"]]
            kind = pa.list_(pa.int64())
            columns = [pa.array([t[i] for t in trees], kind) for i in (0, 1)]
            yield pa.record_batch([batch["doc_id"], batch["text"], *columns], names=["doc_id", "text", "chars", "tokens"])

    return build


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", size: int = LEAF_CHARACTERS) -> DataFrame:
    """doc_id, text and the two trees (``chars``, ``tokens``) for each row; a text's token count is ``tokens[1]``.

    NULL and empty texts have no tokens.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(_counted(vocabulary, size), "doc_id long, text string, chars array<long>, tokens array<long>")


def _edited(vocabulary: str):
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text", "chars", "tokens", "tokens_before", "chars_encoded"]
        kinds = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64()]
        for batch in batches:
            rows = []
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                text, encoded, before = r["text"], 0, r["tokens"][1]
                for e in r["edits"] or ():
                    text, n = apply_edit(vocabulary, text or "", r["chars"], r["tokens"], e["start"], e["end"], e["new"] or "")
                    encoded += n
                rows.append((r["doc_id"], text, r["chars"], r["tokens"], before, encoded))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return edited


def recount_edited(counted: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Apply ``edits`` (doc_id, step, start, end, new) to counted texts, in the order of ``step``.

    Positions count characters of the text as earlier steps left it, and are
    cut to its length.  Returns the columns of ``counted``, brought up to date,
    with ``tokens_before`` and ``chars_encoded``.  Texts without edits stay as
    they are; edits of unknown or NULL ids do nothing.  Rows that repeat an id
    all get its edits.
    """
    steps = F.sort_array(F.collect_list(F.struct("step", "start", "end", "new")))
    rows = counted.join(edits.groupBy("doc_id").agg(steps.alias("edits")), "doc_id", "left")
    schema = "doc_id long, text string, chars array<long>, tokens array<long>, tokens_before long, chars_encoded long"
    return rows.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(_edited(vocabulary), schema)
