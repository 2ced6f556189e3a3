"""Hard negatives for training on triplets: rows of another label that score close below a positive.

An inverted multi-index finds them.  Each vector is cut into halves, and each
half belongs to the nearest word of its codebook.  A pair of words is a cell.
A row's score with an anchor is the sum of its halves' scores, and each of
these is at most the word's score plus the anchor's length times the word's
radius.  A heap visits the cells by the sum of these bounds, highest first, so
all rows that score more than the next cell's bound have been seen.  The search
for an anchor stops when that settles its best positives, or the windows of
scores below them.

Anchors of near cells search together: the heap follows the highest bounds among
them, and one product of matrices scores a step's rows for all anchors that the
step's cells can still give something.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate.llm.pivot_search import scaled
from millrate.llm.rows import ROW, placed, written
from millrate.llm.vector_grid import meet

#: Words of each half's codebook, and the rows that they are fitted on.
WORDS = 16
SAMPLE = 4096
#: Vector components in a block.
BLOCK_SIZE = 1 << 20
#: Anchors that search together, and rows scored between two looks at whether they may stop.
TOGETHER = 64
STEP = 2048
_BLOCK = "dims int, places binary, ids binary, labels binary, vectors binary, cells binary, positives binary"
_NONE, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _codebook(sample: np.ndarray, words: int) -> np.ndarray:
    """Centres of ``sample`` by ten rounds of k-means from far-apart rows."""
    centres = sample[:1]
    nearest = np.full(len(sample), np.inf)
    while len(centres) < min(words, len(sample)):
        nearest = np.minimum(nearest, ((sample - centres[-1]) ** 2).sum(1))
        centres = np.vstack([centres, sample[nearest.argmax()]])
    for _ in range(10):
        word = _nearest(sample, centres)
        centres = np.array([sample[word == i].mean(0) if (word == i).any() else c for i, c in enumerate(centres)])
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((rows - c) ** 2).sum(1) for c in centres], 1).argmin(1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return vectors[:, : vectors.shape[1] // 2], vectors[:, vectors.shape[1] // 2 :]


def _books(books: dict, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Both codebooks for vectors of a length; one word at the origin if the sample had none."""
    return books.get(dims) or (np.zeros((1, dims // 2)), np.zeros((1, dims - dims // 2)))


def _blocks(books: dict, block_size: int):
    """Rows of one length as blocks sorted by cell."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch["dims"])
            for d in np.unique(dims):
                rows = np.flatnonzero(dims == d)
                block_rows = max(1, block_size // int(d))
                for at in range(0, len(rows), block_rows):
                    part = batch.take(pa.array(rows[at : at + block_rows]))
                    vectors = np.asarray(part["vector"].flatten(), np.int64).reshape(-1, d)
                    first, second = (_nearest(h, b) for h, b in zip(_halves(vectors.astype(float)), _books(books, int(d))))
                    cells = first * WORDS + second
                    order = np.argsort(cells, kind="stable")
                    positives = np.asarray(part["positives"].flatten(), np.int64).reshape(len(order), -1)
                    columns = [np.asarray(part[ROW]), np.asarray(part["id"]), np.asarray(part["label"]), vectors, cells, positives]
                    yield pa.record_batch(
                        [pa.array([d], pa.int32()), *(pa.array([c[order].astype(np.int64).tobytes()]) for c in columns)],
                        names=["dims", "places", "ids", "labels", "vectors", "cells", "positives"],
                    )

    return build


class _Index:
    """The cells of a block of candidates, with the radii that its rows need."""

    def __init__(self, vectors: np.ndarray, cells: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.vectors, self.books = vectors, books
        # Whole numbers below 2 ** 53 are exact as floats, and floats are multiplied much faster.
        self.exact = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2.0**52
        self.rows = vectors.astype(float) if self.exact else vectors
        self.places = np.arange(len(vectors))
        self.begin = np.searchsorted(cells, np.arange(WORDS * WORDS + 1)).tolist()
        self.radii = []
        for half, book, word in zip(_halves(vectors.astype(float)), books, divmod(cells, WORDS)):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, word, np.sqrt(((half - book[word]) ** 2).sum(1)))
            self.radii.append(radius)

    def bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each half, each query's highest possible score with a row of each word; -inf for words without rows."""
        found = []
        for half, book, radius in zip(_halves(queries.astype(float)), self.books, self.radii):
            length = np.sqrt((half**2).sum(1))[:, None]
            with np.errstate(invalid="ignore"):
                bound = half @ book.T + length * radius
            # The margin covers rounding.
            bound += 1 + 1e-9 * (length * (np.sqrt((book**2).sum(1)) + np.maximum(radius, 0)))
            found.append(np.where(np.isfinite(radius), bound, -np.inf))
        return found

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each query's score with each of ``rows``: whole numbers, as floats where these are exact."""
        if self.exact and float(np.abs(queries).max(initial=0)) ** 2 * queries.shape[1] < 2.0**52:
            return queries.astype(float) @ self.rows[rows].T
        return queries @ self.vectors[rows].T

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[list[int], np.ndarray, float]]:
        """Cells by falling bound and their rows, in steps, each with the bound on all rows after it."""
        a, b = np.argsort(-first).tolist(), np.argsort(-second).tolist()
        first, second = first.tolist(), second.tolist()
        heap, cells, held, size = [(-(first[a[0]] + second[b[0]]), 0, 0)], [], [], 0
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                break
            cell = a[i] * WORDS + b[j]
            # A cell may hold most of a block, so it is taken in parts.
            for at in range(self.begin[cell], self.begin[cell + 1], STEP):
                if size >= STEP:
                    yield cells, np.concatenate(held), -bound
                    cells, held, size = [], [], 0
                cells.append(cell)
                held.append(self.places[at : min(at + STEP, self.begin[cell + 1])])
                size += len(held[-1])
            # Each pair is pushed once: along the second half, and along the first from its start.
            if j + 1 < len(b):
                heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))
        if held:
            yield cells, np.concatenate(held), -np.inf


def _best(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores are, ties to the smaller id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return enough[np.lexsort((places[enough], ids[enough], -scores[enough]))[:k]]
    return np.lexsort((places, ids, -scores))


class _Found:
    """Scores, ids and places of the ``k`` best rows so far that score from ``low`` to ``high``."""

    def __init__(self, k: int, low: int = _NONE, high: int = _MOST):
        self.k, self.low, self.high = k, low, high
        self.scores = self.ids = self.places = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, places: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            new = ((self.scores, scores[fits]), (self.ids, ids[fits]), (self.places, places[fits]))
            scores, ids, places = (np.concatenate(x) for x in new)
            top = _best(scores, ids, places, self.k)
            self.scores, self.ids, self.places = scores[top], ids[top], places[top]

    def least(self) -> int:
        """The score that a row needs to count: that of the last of ``k``, or ``low`` if there are fewer."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.low


def _search(books: dict, k: int, window: tuple[int, int] | None):
    """The ``k`` best rows of an anchor's label or, with ``window``, of other labels for each of its positives.

    What is found for a block of anchors is kept while blocks of candidates
    follow for the same anchors.
    """

    def wanted(positives: list[int]) -> list[_Found]:
        """What to find for an anchor whose positives have the given scores."""
        if not window:
            return [_Found(k)]
        return [_Found(k, -(-window[0] * p // 100), window[1] * p // 100) for p in positives]

    def needed(each: list[_Found]) -> int:
        """No row with a lower score counts for the anchor any more."""
        return min((f.least() for f in each), default=_MOST)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found, anchors = None, [], None

        def out() -> pa.RecordBatch:
            rows = [(p, i, n, f) for p, i, each in zip(*anchors, found) for n, f in enumerate(each) if len(f.scores)]
            sizes = [len(f.scores) for *_, f in rows]
            columns = [np.repeat(np.array([r[c] for r in rows], np.int64), sizes) for c in range(3)]
            columns += [np.concatenate([getattr(f, c) for *_, f in rows] or [np.empty(0, np.int64)]) for c in ("places", "ids", "scores")]
            return pa.record_batch(columns, names=["place", "anchor_id", "number", "other", "other_id", "score"])

        for batch in batches:
            for pair in range(batch.num_rows):
                get = lambda name: np.frombuffer(batch[name][pair].as_py(), np.int64)
                d = batch["dims"][pair].as_py()
                q_place, q_label, q = get("q_places"), get("q_labels"), get("q_vectors").reshape(-1, d)
                positives = get("q_positives").reshape(len(q), -1)
                if last != (key := batch["q_places"][pair].as_py()):
                    if found:
                        yield out()
                    last, anchors = key, (q_place, get("q_ids"))
                    found = [wanted(p[p != _NONE].tolist()) for p in positives]
                place, ids, label = get("places"), get("ids"), get("labels")
                index = _Index(get("vectors").reshape(-1, d), get("cells"), _books(books, d))
                bounds = index.bounds(q)
                # Anchors are sorted by cell, so neighbours look for rows in much the same cells.
                for at in range(0, len(q), TOGETHER):
                    some = slice(at, at + TOGETHER)
                    first, second = (b[some] for b in bounds)
                    least = np.array([needed(each) for each in found[some]])
                    for cells, rows, bound in index.visit(first.max(0), second.max(0)):
                        a, b = np.divmod(cells, WORDS)
                        still = np.flatnonzero((first[:, a] + second[:, b]).max(1) >= least)
                        scores = index.scores(q[some][still], rows)
                        same_label = label[rows] == q_label[some][still, None]
                        fits = (scores >= least[still, None]) & (~same_label if window else same_label)
                        for n in np.flatnonzero(fits.any(1)):
                            i = still[n]
                            hits = np.flatnonzero(fits[n])
                            hits = hits[place[rows[hits]] != q_place[at + i]]
                            new = scores[n, hits].astype(np.int64), ids[rows[hits]], place[rows[hits]]
                            for f in found[at + i]:
                                f.add(*new)
                            least[i] = needed(found[at + i])
                        if (least > bound).all():
                            break
        if found:
            yield out()

    return search


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    factor: int = 256,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the ``n_positives`` rows of its label that score
    highest with it.  For each, the ``n_negatives`` highest rows of other labels
    follow whose score lies within ``window``, in percent of the positive's
    score.  Ties go to the smaller id.

    Components are scaled to whole numbers, so scores are exact.  Rows without
    an id, a label, a vector or a finite component take no part, and vectors of
    different lengths aren't compared.  Repeated rows are rows of their own.  An
    anchor with fewer positives or negatives has those there are; one without
    any has no row.  An empty table gives an empty result.
    """
    rows = placed(vectors, id=F.col(f"`{vec_id}`").cast("long"), label=F.col(f"`{label}`").cast("long"), vector=scaled(F.col(f"`{vector}`"), factor), anchor=is_anchor)
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").withColumn("dims", F.size("vector"))
    # The codebooks are fitted on a bounded sample; any codebooks give exact results.
    by_dims: dict[int, list] = {}
    for r in rows.orderBy(F.xxhash64("id"), ROW).limit(SAMPLE).select("dims", "vector").collect():
        by_dims.setdefault(r["dims"], []).append(r["vector"])
    books = {d: tuple(_codebook(h, WORDS) for h in _halves(np.array(v, float))) for d, v in by_dims.items()}

    def blocks(table: DataFrame, name: str) -> DataFrame:
        columns = table.select(ROW, "dims", "id", "label", "vector", "positives")
        return written(spark, columns.mapInArrow(_blocks(books, block_size), _BLOCK), name)

    found = "place long, anchor_id long, number long, other long, other_id long, score long"
    no_positives = F.array().cast("array<long>")
    candidates = blocks(rows.withColumn("positives", no_positives), "vector-blocks").drop("positives")
    anchors = rows.where("anchor").withColumn("positives", no_positives)
    near = meet(blocks(anchors, "anchor-blocks"), candidates).mapInArrow(_search(books, n_positives, None), found)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "other_id", "other")
    near = near.withColumn("number", F.row_number().over(order) - 1).where(F.col("number") < n_positives)
    near = written(spark, near.select("place", "number", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = near.groupBy(F.col("place").alias(ROW)).agg(F.sort_array(F.collect_list(F.struct("number", "positive_score"))).alias("positives"))
    padded = F.transform(
        F.sequence(F.lit(1), F.lit(n_positives)), lambda i: F.coalesce(F.get("positives", i - 1)["positive_score"], F.lit(_NONE))
    )
    anchors = rows.where("anchor").join(scores.withColumn("positives", padded), ROW)
    far = meet(blocks(anchors, "scored-anchor-blocks"), candidates).mapInArrow(_search(books, n_negatives, window), found)
    order = Window.partitionBy("place", "number").orderBy(F.desc("score"), "other_id", "other")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return far.join(near, ["place", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
