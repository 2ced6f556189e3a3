"""Find credentials in text: a trigram index picks the texts that each expression runs on.

From every rule's regular expression follows which three-byte strings a match
must hold.  For each slice of texts, postings list the texts that hold each of
those trigrams.  Intersecting and joining them gives a rule's candidates, and
only those run the expression.  A rule without a sure trigram runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = "\0"
_MOST_EXPANSIONS = 200
_SMALL_SET = 4
_SLICE_BYTES = 1 << 22
SPANS = "array<struct<kind: string, start: int, end: int>>"


class SecretRule(NamedTuple):
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


def _joined(parts: list[set[str]]) -> set[str]:
    whole = {""}
    for part in parts:
        whole = {a + b for a in whole for b in part}
        if len(whole) > _MOST_EXPANSIONS:
            return {_GAP}
    return whole


def _expansions(nodes) -> set[str]:
    """The literal texts a parsed expression can match, with ``_GAP`` where anything may stand."""
    parts: list[set[str]] = []
    for kind, value in nodes:
        if kind is op.LITERAL:
            parts.append({chr(value).lower()})
        elif kind is op.IN and len(value) <= _SMALL_SET and all(k is op.LITERAL for k, _ in value):
            parts.append({chr(c).lower() for _, c in value})
        elif kind is op.SUBPATTERN:
            parts.append(_expansions(value[-1]))
        elif kind is op.BRANCH:
            parts.append(set().union(*map(_expansions, value[1])))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            low, high, inner = value
            once = _expansions(inner)
            parts.append({_GAP} if low == 0 and high > 1 else once | {""} if low == 0 else {x + _GAP for x in once})
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            parts.append({""})
        else:
            parts.append({_GAP})
    return _joined(parts)


def trigram_query(pattern: str) -> list[set[bytes]] | None:
    """Alternatives, each a set of lower-case trigrams that must all occur; None if every text must be scanned."""
    query = []
    for text in _expansions(_parser.parse(pattern)):
        runs = [run.encode() for run in text.split(_GAP)]
        trigrams = {run[i : i + 3] for run in runs for i in range(len(run) - 2)}
        if not trigrams:
            return None
        query.append(trigrams)
    return query


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)


def _postings(data: np.ndarray, ends: np.ndarray, slots: np.ndarray, n: int) -> list[np.ndarray]:
    """For each indexed trigram, the sorted numbers of the texts that hold it."""
    if len(data) < 3:
        return [np.empty(0, np.int64)] * n
    low = _lowered(data)
    slot = slots[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
    at = np.flatnonzero(slot)
    pairs = np.unique((slot[at].astype(np.int64) - 1) * len(ends) + np.searchsorted(ends, at, side="right"))
    return np.split(pairs % len(ends), np.searchsorted(pairs, np.arange(1, n) * len(ends)))


def _finder(rules: Sequence[SecretRule]) -> Callable[[pa.Array], pa.Array]:
    queries = [trigram_query(r.pattern) for r in rules]
    known = sorted({t for q in queries if q for alternative in q for t in alternative})
    number = {t: i for i, t in enumerate(known)}
    query_numbers = [q and [[number[t] for t in sorted(a)] for a in q] for q in queries]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        slots = np.zeros(1 << 24, np.uint8 if len(known) < 255 else np.uint16)
        for trigram, i in number.items():
            slots[int.from_bytes(trigram, "big")] = i + 1
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        found: list[list] = []
        raw = texts.fill_null("").cast(pa.large_binary())
        begin = 0
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
        while begin < len(raw):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + _SLICE_BYTES, side="right")) - 1)
            part = data[offsets[begin] : offsets[end]]
            lists = _postings(part, offsets[begin + 1 : end + 1] - offsets[begin], slots, len(known))
            hits: dict[int, list] = {}
            for order, (rule, regex, query) in enumerate(zip(rules, compiled, query_numbers)):
                rows = range(end - begin)
                if query is not None:
                    rows = set()
                    for trigrams in query:
                        some = lists[trigrams[0]]
                        for t in trigrams[1:]:
                            some = np.intersect1d(some, lists[t], assume_unique=True)
                        rows.update(some.tolist())
                for row in rows:
                    text = raw[begin + row].as_py().decode()
                    spans = [m.span() for m in regex.finditer(text) if len(m[rule.group]) >= rule.least]
                    if spans:
                        hits.setdefault(row, []).extend((a, order, b) for a, b in spans)
            for row in range(end - begin):
                spans = sorted(hits.get(row, ()))
                found.append([{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans])
            begin = end
        return pa.array(found, kind)

    return find


def secret_spans(text: Column, rules: Sequence[SecretRule]) -> Column:
    """All matches in ``text`` as an array of (kind, start, end), by start, then in the order of ``rules``.

    Positions count characters from 0; ``end`` is exclusive.  Matches of one
    rule don't overlap, those of different rules may.  A NULL or empty text
    gives an empty array.
    """
    find = _finder(rules)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return find(texts)

    return spans(text)
