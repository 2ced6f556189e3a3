"""Score texts for abuse: a learned lexicon, matched with typing errors, read in context.

The lexicon holds words and word beginnings that labelled abusive texts use far
more often than others.  A trie of its terms, intersected with a Levenshtein
automaton, accepts every spelling within one edit of a term.  The states of
that intersection are built once for each set of (trie node, edits) and then
followed character by character, so most words are dismissed after a few.

A window of words around each hit tells abuse from quotation.  Hits are summed
by kind (exact or misspelled, quoted or not), and a logistic model turns the
sums into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrate.llm.rows import written

#: Bounds of what one fitted model holds and learns its weights from.
MOST_TERMS = 4096
TRAINING_ROWS = 20_000

STEM_LENGTHS = (4, 5, 6)
LEAST_TEXTS = 5
LEAST_LOG_ODDS = 1.5
FUZZY_LENGTH = 5
CONTEXT_WORDS = 4
#: Words and quote marks; within a word, U+2019 is an apostrophe.
_WORD = re.compile(r"[^\W_]+|[\"“”„«»‘]|’(?:(?<![^\W_]’)|(?![^\W_]))")
_QUOTES = frozenset("\"“”„«»‘’")
#: Marks where a quotation may begin or end, by the characters beside them.  U+2019 begins none: it may stand for left-out letters.
_OPENING = re.compile(r"(?<!\w)[\"“”„«»‘](?=\S)|(?<!\S)[\"“”„«»‘]")
_CLOSING = re.compile(r"(?<=\S)[\"“”«»’](?!\w)|[\"“”«»’](?!\S)")
#: Words by which a text reports what others say.
REPORTING = frozenset("said says wrote called quote quoted quotes word term dit mot sagte wort dijo palabra".split())
N_FEATURES = 6
MOST_KNOWN = 50_000
#: Terms of one half and label that a task counts before it passes the counts on.
MOST_COUNTED = 100_000


class Term(NamedTuple):
    text: str
    prefix: bool
    weight: float


class SpellingAutomaton:
    """Follows words through the trie of ``terms`` with at most one edit; states are made when first reached."""

    def __init__(self, terms: Iterable[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[Term]] = [[]]
        self.fuzzy: list[bool] = [True]
        for term in terms:
            node = 0
            for c in term.text:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.fuzzy.append(False)
                node = self.children[node][c]
            self.ends[node].append(term)
        self._mark_fuzzy(0, 0)
        start = self._closed({(0, 0)})
        self.states = {start: 0}
        self.sets = [start]
        self.steps: list[dict[str, int]] = [{}]
        self.hits: list[tuple[float, bool] | None] = [None]
        self.prefixes: list[float] = [0.0]

    def _mark_fuzzy(self, node: int, depth: int) -> bool:
        """Edits are only allowed on the way to whole words that are long enough for them."""
        own = any(not t.prefix and len(t.text) >= FUZZY_LENGTH for t in self.ends[node])
        below = [self._mark_fuzzy(child, depth + 1) for child in self.children[node].values()]
        self.fuzzy[node] = own or any(below)
        return self.fuzzy[node]

    def _closed(self, positions: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the positions reached by leaving out one character of a term."""
        skipped = {(c, 1) for n, e in positions if e == 0 for c in self.children[n].values() if self.fuzzy[c]}
        return frozenset(positions | skipped)

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if (child := self.children[node].get(char)) is not None:
                after.add((child, edits))
            if edits == 0 and self.fuzzy[node]:
                after.add((node, 1))
                after.update((c, 1) for c in self.children[node].values() if self.fuzzy[c])
        positions = self._closed(after)
        number = self.states.get(positions)
        if number is None:
            number = self.states[positions] = len(self.sets)
            self.sets.append(positions)
            self.steps.append({})
            exact = [t.weight for n, e in positions if e == 0 for t in self.ends[n] if not t.prefix]
            near = [t.weight for n, e in positions if e for t in self.ends[n] if not t.prefix and len(t.text) >= FUZZY_LENGTH]
            self.hits.append((max(exact), True) if exact else (max(near), False) if near else None)
            self.prefixes.append(max([0.0, *(t.weight for n, e in positions if e == 0 for t in self.ends[n] if t.prefix)]))
        self.steps[state][char] = number
        return number

    def match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the best term for ``word``, and whether it is spelled exactly; None without one."""
        state, begun = 0, 0.0
        steps, sets, prefixes = self.steps, self.sets, self.prefixes
        for char in word:
            after = steps[state].get(char)
            state = self._step(state, char) if after is None else after
            if not sets[state]:
                return (begun, True) if begun else None
            if prefixes[state] > begun:
                begun = prefixes[state]
        hit = self.hits[state]
        if begun and (hit is None or not hit[1] or hit[0] < begun):
            return begun, True
        return hit


def _quoted(text: str) -> set[int]:
    """Which words of ``text`` have both marks of a quotation near them, so that a stray mark quotes nothing."""
    quoted, opened = set(), {}
    for at, found in enumerate(_WORD.finditer(text)):
        if found[0] in _QUOTES:
            single = found[0] in "‘’"
            if single in opened and _CLOSING.match(text, found.start()):
                begin = opened.pop(single)
                quoted.update(range(max(begin + 1, at - CONTEXT_WORDS), min(at, begin + CONTEXT_WORDS + 1)))
            elif _OPENING.match(text, found.start()):
                opened[single] = at
    return quoted


def features(text: str | None, automaton: SpellingAutomaton, known: dict) -> list[float]:
    """Sums over the hits of a text, 0 without any; ``known`` remembers words between texts."""
    text = (text or "").lower()
    words = _WORD.findall(text)
    matches = {}
    for word in set(words):
        if word not in known:
            if len(known) > MOST_KNOWN:
                known.clear()
            known[word] = automaton.match(word)
        if known[word]:
            matches[word] = known[word]
    sums = [0.0] * N_FEATURES
    if matches:
        within = set() if _QUOTES.isdisjoint(words) else _quoted(text)
        plain = set()
        for at, word in enumerate(words):
            if word in matches:
                weight, exact = matches[word]
                window = words[max(0, at - CONTEXT_WORDS) : at + CONTEXT_WORDS + 1]
                quoted = at in within or not REPORTING.isdisjoint(window)
                sums[2 * quoted + (not exact)] += weight
                if exact and not quoted:
                    plain.add(word)
        sums[4] = sum(matches[w][0] for w in plain)
        sums[5] = 10 * sums[0] / len(words)
    return [math.log1p(x) for x in sums]


class ToxicityModel(NamedTuple):
    terms: list[Term]
    weights: list[float]

    def score(self, text: Column) -> Column:
        """Between 0 and 1, higher for abuse; texts without hits, NULL and empty ones share one score."""
        terms, weights = self.terms, np.array(self.weights)

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            rows = _rows(texts, terms)
            return pa.array(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))))

        return scores(text)


_MATCHERS: dict[int, tuple] = {}


def _rows(texts: pa.Array, terms: list[Term]) -> np.ndarray:
    """A row of features for each text, with a leading 1; a worker keeps its automaton between batches."""
    key = hash(tuple(terms))
    if key not in _MATCHERS:
        _MATCHERS.clear()
        _MATCHERS[key] = SpellingAutomaton(terms), {}
    automaton, known = _MATCHERS[key]
    return np.array([[1.0, *features(t.as_py(), automaton, known)] for t in texts]).reshape(-1, N_FEATURES + 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each half and label each word and word beginning (marked ``*``) occurs.

    A term may come several times, with counts to be added up: they are passed
    on before a task holds many.
    """
    counts = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        terms = list(set().union(*counts.values()))
        for at in range(0, len(terms), 10_000):
            part = terms[at : at + 10_000]
            groups = {f"n{half}{toxic}": [counts[half, toxic][t] for t in part] for half in (0, 1) for toxic in (0, 1)}
            yield pa.record_batch({"term": part, **groups})
        counts.clear()

    for batch in batches:
        for text, toxic, half in zip(*(batch[c] for c in ("text", "toxic", "half"))):
            words = {w for w in _WORD.findall(text.as_py().lower()) if len(w) >= STEM_LENGTHS[0]}
            held = counts[half.as_py(), toxic.as_py()]
            held.update(words)
            held.update({w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n})
            if len(held) > MOST_COUNTED:
                yield from passed_on()
    yield from passed_on()


def _learn_terms(counted: DataFrame, totals: dict, halves: tuple[int, ...]) -> list[Term]:
    n_toxic, n_clean = (sum(totals.get((h, toxic), 0) for h in halves) for toxic in (1, 0))
    toxic, clean = (sum(F.col(f"n{h}{toxic}") for h in halves) for toxic in (1, 0))
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
    best = (
        counted.select("term", toxic.alias("toxic"), odds.alias("odds"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("odds") >= LEAST_LOG_ODDS))
        .orderBy(F.desc(F.col("odds") * F.col("toxic")), "term")
        .limit(MOST_TERMS)
    )
    return [Term(r["term"].rstrip("*"), r["term"].endswith("*"), r["odds"]) for r in best.collect()]


def _fit_weights(rows: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method, with a small penalty on all weights but the first."""
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([1e-6] + [0.1] * (rows.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - toxic) + penalty @ weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
    return weights.tolist()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", most_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Learn the lexicon and the weights from at most ``most_rows`` labelled texts, chosen by a hash of their ids.

    Labels that are NULL, that have no text, or that belong to a repeated text
    count for nothing.  Without any label of one kind, every text scores below
    0.5.  Weights are learned from hits of terms that the other half of the
    sample gave; the final lexicon comes from both halves.
    """
    chosen = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{toxic}`").cast("int").alias("toxic")).dropna()
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("text is not null")
    spark = docs.sparkSession
    # The sample is bounded, so its ids can go to every task.
    sample = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
    half = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
    sample = written(spark, sample.select("text", (F.col("toxic") > 0).cast("int").alias("toxic"), half), "toxicity-sample")
    totals = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    groups = [f"n{h}{t}" for h in (0, 1) for t in (0, 1)]
    counted = sample.mapInArrow(_count_terms, ", ".join(["term string", *(f"{g} long" for g in groups)]))
    counted = counted.groupBy("term").agg(*(F.sum(g).alias(g) for g in groups))
    counted = written(spark, counted.where(F.col("n01") + F.col("n11") >= LEAST_TEXTS), "toxicity-terms")
    rows = []
    for half, other in ((0, 1), (1, 0)):
        column = _feature_column(_learn_terms(counted, totals, (other,)))
        rows += sample.where(F.col("half") == half).select("toxic", column(F.col("text")).alias("row")).collect()
    terms = _learn_terms(counted, totals, (0, 1))
    if not terms or len({r["toxic"] for r in rows}) < 2:
        return ToxicityModel(terms, [-3.0] + [0.0] * N_FEATURES)
    return ToxicityModel(terms, _fit_weights(np.array([r["row"] for r in rows]), np.array([r["toxic"] for r in rows], float)))


def _feature_column(terms: list[Term]):
    @F.arrow_udf("array<double>")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array(_rows(texts, terms).tolist(), pa.list_(pa.float64()))

    return rows
