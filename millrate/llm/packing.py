"""Pack token sequences of one length from documents, as a cutting-stock problem.

A document longer than a sequence fills whole sequences first; what remains is
shorter than one.  Only the histogram of those lengths reaches the driver (at
most one row per length).  A linear program over patterns, each a set of
lengths that fills a sequence exactly, is solved by column generation: a
knapsack recursion finds the next pattern from the current prices.  The
rounded-down pattern counts are then dealt to the documents by their rank
within their length.

What rounding leaves over, and lengths that fit no pattern, are joined end to
end and cut at sequence ends.  The very last part is cut into lengths that are
powers of two, which need no padding.  So nothing is padded, and few documents
are cut more than they must be.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate.llm.rows import ROW, placed, written
from millrate.llm.tokens import token_ids

SEQUENCE_TOKENS = 1024
#: Column generation ends when no solution can use more than this share of further sequences.
GAP = 0.001
MOST_STEPS = 3000
SEPARATOR = 0


class Pattern(NamedTuple):
    """``copies[length]`` remainders of each length fill one sequence; ``times`` such sequences are made."""

    copies: dict[int, int]
    times: int


def _cheapest(prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The least total price of lengths that add up to ``size``, and how often each is taken."""
    best, last = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[0] = 0
    for total in range(1, size + 1):
        n = min(total, len(prices) - 1)
        options = prices[1 : n + 1] + best[total - n : total][::-1]
        last[total] = options.argmin() + 1
        best[total] = options[last[total] - 1]
    taken = np.zeros(len(prices))
    if np.isfinite(best[size]):
        at = size
        while at:
            taken[last[at]] += 1
            at -= last[at]
    return best[size], taken


def solve_patterns(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that fill as many sequences exactly as the lengths in ``counts`` allow, up to rounding."""
    lengths = np.array(sorted(x for x, n in counts.items() if n > 0 and 0 < x < size), int)
    if not len(lengths):
        return []
    have = np.array([counts[x] for x in lengths], float)
    slot = {int(x): i for i, x in enumerate(lengths)}
    m = len(lengths)
    # Start: each length with its complement; what is left of the more frequent one stays unused.
    basis, gains, used = np.eye(m), np.zeros(m), have.copy()
    for x, i in slot.items():
        j = slot.get(size - x)
        if j is not None and (have[i], i) <= (have[j], j):
            basis[i, i] = basis[j, i] = 1 + (i == j)
            gains[i], used[i] = 1, have[i] / (1 + (i == j))
            used[j] -= have[i] if i != j else 0
    for step in range(MOST_STEPS):
        if step % 100 == 0:
            inverse = np.linalg.inv(basis)
            used = np.maximum(inverse @ have, 0)
        price = gains @ inverse
        column, gain = None, 0
        if price.min() < -1e-9:
            column = np.eye(m)[price.argmin()]
        else:
            prices = np.full(size, np.inf)
            prices[lengths] = np.maximum(price, 0)
            cost, taken = _cheapest(prices, size)
            if not cost < 1 - 1e-9 or (cost > 0 and price @ have / cost <= (gains @ used) * (1 + GAP)):
                break
            column, gain = taken[lengths], 1
        change = inverse @ column
        rows = np.flatnonzero(change > 1e-9)
        leave = rows[(used[rows] / change[rows]).argmin()]
        amount = used[leave] / change[leave]
        used = np.maximum(used - amount * change, 0)
        used[leave] = amount
        basis[:, leave], gains[leave] = column, gain
        pivot = inverse[leave] / change[leave]
        inverse -= np.outer(change, pivot)
        inverse[leave] = pivot
    left, patterns = have.astype(int), []
    for i in np.flatnonzero(gains):
        column = np.rint(basis[:, i]).astype(int)
        rows = np.flatnonzero(column)
        times = min(int(used[i] + 1e-6), int((left[rows] // column[rows]).min()))
        if times:
            left[rows] -= times * column[rows]
            patterns.append(Pattern({int(lengths[r]): int(column[r]) for r in rows}, times))
    return patterns


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _tokenized(path: str, size: int):
    """Pieces of every document: whole sequences, then the remainder with its ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [ROW, "doc_id", "doc_tokens", "start", "length", "ids_crc32", "ids"]
        for batch in batches:
            rows = []
            for place, doc_id, text in zip(*(batch[c] for c in (ROW, "doc_id", "text"))):
                ids = np.append(token_ids(path, text.as_py()), np.uint32(SEPARATOR)).astype("<u4")
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    kept = part.tobytes() if len(part) < size else None
                    rows.append((place.as_py(), doc_id.as_py(), len(ids), at, len(part), _crc(part), kept))
                if len(rows) >= 5000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pieces


def _ends(total: int, size: int):
    """Where the sequence at a position of the joined remainders begins, ends, and its number."""
    whole = total - total % size
    tail, at = [], whole
    for bit in reversed(range(size.bit_length())):
        if (total - whole) >> bit & 1:
            tail.append((at, at + (1 << bit), whole // size + len(tail)))
            at += 1 << bit

    def sequence(position: int) -> tuple[int, int, int]:
        if position < whole:
            return position - position % size, position - position % size + size, position // size
        return next(t for t in tail if position < t[1])

    return sequence


def _cut(total: int, size: int, first_sequence: int):
    sequence = _ends(total, size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                ids, done = np.frombuffer(r["ids"], "<u4"), 0
                while done < len(ids):
                    begin, end, number = sequence(r["position"] + done)
                    part = ids[done : done + end - r["position"] - done]
                    offset = r["position"] + done - begin
                    rows.append((r["doc_id"], r["start"] + done, len(part), _crc(part), r["doc_tokens"], first_sequence + number, offset))
                    done += len(part)
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return cut


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    spark: SparkSession, docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row for each piece of a document in its sequence; every token lies in exactly one piece.

    A document is its text's tokens and a separator; NULL or empty texts are
    the separator alone.  Repeated rows are packed each.  ``offset`` counts
    from 0 within the sequence, without gaps.  Ids must be whole numbers or
    NULL.  An empty table gives an empty result.
    """
    rows = placed(docs, doc_id=F.col(f"`{doc_id}`").cast("long"), text=F.col(f"`{text}`"))
    schema = f"{ROW} long, doc_id long, doc_tokens long, start long, length long, ids_crc32 long, ids binary"
    pieces = written(spark, rows.mapInArrow(_tokenized(vocabulary, size), schema), "pieces")
    columns = [c.split()[0] for c in PIECES.split(", ")]
    part = F.shiftright(ROW, 33).alias("part")  # the input partition: bounded, whatever the lengths
    rest = pieces.where(F.col("length") < size).select(*columns[:5], ROW, part)

    # Ranks within a length: counted within input partitions, then moved by the counts of earlier ones.
    counts = written(spark, rest.groupBy("length", "part").count(), "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    patterns = solve_patterns(histogram, size)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(ROW)) - 1 + F.col("before")
    ranked = rest.join(before, ["length", "part"]).withColumn("rank", rank)

    deals, given, sequences = [], dict.fromkeys(histogram, 0), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            upto = given[length] + copies * pattern.times
            deals.append((length, given[length], upto, copies, sequences, offset))
            given[length], offset = upto, offset + copies * length
        sequences += pattern.times
    # At most one row for each length in each pattern, and no more patterns than lengths.
    deal = spark.createDataFrame(deals, "length long, low long, high long, copies long, first long, base long")
    fits = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    nth = F.col("rank") - F.col("low")
    dealt = ranked.join(F.broadcast(deal), "length").where(fits)
    dealt = dealt.withColumn("sequence_id", F.col("first") + F.floor(nth / F.col("copies")))
    dealt = dealt.withColumn("offset", F.col("base") + nth % F.col("copies") * F.col("length"))

    over = F.broadcast(spark.createDataFrame(list(given.items()), "length long, given long"))
    loose = ranked.join(over, "length").where(F.col("rank") >= F.col("given")).select(ROW, "start", "length", "part")
    loose = written(spark, loose, "loose-pieces")
    # One row for each input partition.
    sums = loose.groupBy("part").agg(F.sum("length").alias("n"))
    moved = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("n").over(moved), F.lit(0)).alias("first"))
    within = Window.partitionBy("part").orderBy(ROW).rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("first") + F.coalesce(F.sum("length").over(within), F.lit(0))
    positions = loose.join(starts, "part").select(ROW, "start", position.alias("position"))
    total = loose.agg(F.sum("length")).first()[0] or 0
    joined = pieces.where("ids is not null").join(positions, [ROW, "start"])
    joined = joined.select("doc_id", "start", "doc_tokens", "ids", "position").mapInArrow(_cut(total, size, sequences), PIECES)

    first_whole = sequences + total // size + size.bit_length()
    whole = pieces.where(F.col("length") == size).withColumn("offset", F.lit(0).cast("long"))
    whole = whole.withColumn("sequence_id", F.monotonically_increasing_id() + first_whole)
    return whole.select(columns).union(dealt.select(columns)).union(joined.select(columns))
