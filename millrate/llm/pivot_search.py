"""Exact top-k search by inner product, with a pivot table that ends each search early.

Distances from every vector to a few dozen pivots are computed once.  By the
triangle inequality they bound the distance between a query and a candidate
from below, and so their inner product from above.  Candidates are scored in
the order of that bound until no later one can enter the k best.

Vectors travel in blocks.  Every block of queries meets every block of
candidates once, and takes the best found so far from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from millrate.llm.rows import ROW, placed, written
from millrate.llm.vector_grid import meet

PIVOTS = 24
PIVOT_SAMPLE = 2048
BLOCK_ROWS = 4096
_STEP = 512
_BLOCK = "dims int, places binary, ids binary, vectors binary, pivots binary, is_query boolean"


def scaled(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down to a whole number; NULL if any is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Far-apart rows of ``sample``: each next one is the farthest from those taken."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots], 1)


def _blocks(pivots: dict[int, np.ndarray], block_rows: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch["dims"])
            query = np.asarray(batch["is_query"].cast(pa.int8())).astype(bool)
            for d in np.unique(dims):
                for wanted in (False, True):
                    rows = np.flatnonzero((dims == d) & (query if wanted else True))
                    for at in range(0, len(rows), block_rows):
                        part = batch.take(pa.array(rows[at : at + block_rows]))
                        vectors = np.asarray(part["vector"].flatten(), np.int64).reshape(-1, d)
                        yield pa.record_batch(
                            {
                                "dims": pa.array([d], pa.int32()),
                                "places": [np.asarray(part[ROW]).tobytes()],
                                "ids": [np.asarray(part["id"]).tobytes()],
                                "vectors": [vectors.tobytes()],
                                "pivots": [_distances(vectors.astype(float), pivots.get(int(d), np.zeros((1, d)))).tobytes()],
                                "is_query": [wanted],
                            }
                        )

    return build


def _best(query: np.ndarray, bound: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, best: tuple) -> tuple:
    """The k best scores and ids of one query, given the ``best`` so far; ``bound`` is -inf for candidates that don't count."""
    order = np.argsort(-bound, kind="stable")
    best_score, best_id = best
    for at in range(0, len(order), _STEP):
        part = order[at : at + _STEP]
        if len(best_score) == k and bound[part[0]] < best_score[-1]:
            break
        part = part[np.isfinite(bound[part])]
        score = np.concatenate([best_score, vectors[part] @ query])
        found = np.concatenate([best_id, ids[part]])
        top = np.lexsort((found, -score))[:k]
        best_score, best_id = score[top], found[top]
    return best_score, best_id


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, best, queries = None, [], None

        def out() -> pa.RecordBatch:
            sizes = [len(score) for score, _ in best]
            columns = [np.repeat(c, sizes) for c in queries] + [np.concatenate([b[i] for b in best]) for i in (1, 0)]
            return pa.record_batch(columns, names=["place", "query_id", "vec_id", "score"])

        for batch in batches:
            for pair in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch[name][pair].as_py(), kind)
                d = batch["dims"][pair].as_py()
                q_place, q_id, x_place, x_id = (get(n, np.int64) for n in ("q_places", "q_ids", "places", "ids"))
                q, x = get("q_vectors", np.int64).reshape(-1, d), get("vectors", np.int64).reshape(len(x_id), d)
                q_pivot, x_pivot = get("q_pivots", float).reshape(len(q), -1), get("pivots", float).reshape(len(x), -1)
                x_square = (x.astype(float) ** 2).sum(1)
                if last != (key := q_place.tobytes()):
                    if best:
                        yield out()
                    last, queries = key, (q_place, q_id)
                    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(q)
                for i in range(len(q)):
                    apart = np.abs(x_pivot - q_pivot[i]).max(1)
                    square = float((q[i].astype(float) ** 2).sum())
                    # The margin covers rounding in the square roots.
                    bound = (square + x_square - apart**2) / 2 + 1 + 1e-9 * (square + x_square)
                    bound[x_place == q_place[i]] = -np.inf
                    best[i] = _best(q[i], bound, x, x_id, k, best[i])
        if best:
            yield out()

    return search


def top_k(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    factor: int = 256,
    n_pivots: int = PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best other rows, ties to the smaller id.

    Components are scaled to whole numbers, so scores are exact.  Rows without
    an id, a vector or a finite component take no part.  Vectors of different
    lengths aren't compared.  Repeated rows are candidates of each other.
    Fewer than ``k`` candidates are all returned.
    """
    rows = placed(vectors, id=F.col(f"`{vec_id}`").cast("long"), vector=scaled(F.col(f"`{vector}`"), factor), is_query=is_query)
    rows = rows.where("id is not null and size(vector) > 0").withColumn("dims", F.size("vector"))
    rows = rows.withColumn("is_query", F.coalesce("is_query", F.lit(False)))
    # A bounded sample is enough to choose pivots; any pivots give exact results.
    # Vectors of a length that isn't in it are measured from the origin.
    sample = rows.orderBy(F.xxhash64("id"), ROW).limit(PIVOT_SAMPLE).select("dims", "vector").collect()
    by_dims: dict[int, list] = {}
    for r in sample:
        by_dims.setdefault(r["dims"], []).append(r["vector"])
    pivots = {d: _choose_pivots(np.array(v, float), n_pivots) for d, v in by_dims.items()}
    blocks = written(spark, rows.mapInArrow(_blocks(pivots, block_rows), _BLOCK), "vector-blocks")
    found = meet(blocks.where("is_query").drop("is_query"), blocks.where("not is_query").drop("is_query"))
    best = found.mapInArrow(_search(k), "place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
