"""Find passages that occurred before, by sorting suffixes at sampled positions.

A string of ``LENGTH`` bytes always samples the same of its positions: the
first ``GRAM``-byte string with the least hash in it.  Only positions whose
string repeats somewhere are sorted, with the bytes of all the strings that
sample them.  Each task sorts its
own, writes them front-coded (shared prefix length and the rest), and sends
them to the range of their first bytes.  There a loser tree merges the runs.
It remembers how far each run's next entry agrees with the last one taken, so
no known prefix is compared again.

Entries that agree in their first ``GRAM`` bytes are then compared at every
offset that a repeated string can have, which gives exact ends.

A string of ``GRAM`` bytes that occurs very often has too many entries for one
task.  Its surroundings are compared in small parts where they are read, and
the first holder of each string in a part goes on to be compared by digest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate.llm.rows import ROW, placed, written

LENGTH = 100
GRAM = 32
_REACH = LENGTH - GRAM
#: Size of the filter of repeated strings that goes to every task; a full one lets all through.
FILTER_BITS = 1 << 27
_BUCKET = 1 << 15
#: A string that occurs more often is compared in parts; results are the same for any value.
CROWD = 20_000
_CROWD_ENTRIES = 5000
_RUN_ENTRIES = 150_000
_RANGE_TEXTS = 4000
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = np.random.default_rng(12).integers(1, 1 << 62, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each stretch of ``width`` values."""
    have = 1
    while 2 * have <= width:
        x = pick(x[:-have], x[have:])
        have *= 2
    return pick(x[: len(x) - (width - have)], x[width - have :]) if have < width else x


def sampled(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of a text's bytes, the hashes of the ``GRAM`` bytes from there, and where the
    strings that sample each position begin and end.

    Each ``LENGTH``-byte string samples one position: the first of those with the least hash in it.
    """
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none, np.empty(0, np.uint64), none, none
    hashes, have = _BYTE[data], 1
    for factor in _FACTORS:
        hashes = (hashes[:-have] * factor) ^ (hashes[have:] + (hashes[have:] >> np.uint64(29)))
        have *= 2
    least = _slide(hashes, _REACH + 1, np.minimum)
    padded = np.concatenate([np.zeros(_REACH, np.uint64), least, np.zeros(_REACH, np.uint64)])
    at = np.flatnonzero(_slide(padded, _REACH + 1, np.maximum) == hashes)
    hashes = hashes[at]
    # A string that holds two sampled positions belongs to the smaller hash, or to the first of equal ones.
    begin, last = np.maximum(at - _REACH, 0), np.minimum(at, len(data) - LENGTH)
    earlier = hashes[:-1] <= hashes[1:]
    begin[1:] = np.where(earlier, np.maximum(begin[1:], at[:-1] + 1), begin[1:])
    last[:-1] = np.where(earlier, last[:-1], np.minimum(last[:-1], at[1:] - _REACH - 1))
    own = begin <= last
    return at[own], hashes[own], begin[own], last[own] + LENGTH


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(parts: list) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch({"gram": pa.array(grams.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    parts, held = [], 0
    for batch in batches:
        for text in batch["text"]:
            parts.append(sampled(_bytes(text))[1])
            held += len(parts[-1])
            if held > 2_000_000:
                yield out(parts)
                parts, held = [], 0
    if held:
        yield out(parts)


def _repeated(spark: SparkSession, texts: DataFrame, crowd: int):
    """Filters of fixed size: string hashes that occur more than once, and more than ``crowd`` times."""
    grams = texts.mapInArrow(_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")
    bits = grams.select("n", F.pmod("gram", F.lit(FILTER_BITS)).alias("bit"))
    bitmap = f"bitmap_construct_agg(bit % {_BUCKET})"
    maps = bits.groupBy(F.expr(f"bit div {_BUCKET}").alias("bucket")).agg(
        F.expr(bitmap).alias("repeated"), F.expr(f"{bitmap} filter (where n > {crowd})").alias("crowded")
    )
    filters = np.zeros((2, FILTER_BITS // 8), np.uint8)
    for r in maps.toLocalIterator():
        stretch = slice(r["bucket"] * _BUCKET // 8, (r["bucket"] + 1) * _BUCKET // 8)
        filters[0, stretch] = np.frombuffer(r["repeated"], np.uint8)
        filters[1, stretch] = np.frombuffer(r["crowded"], np.uint8)
    return spark.sparkContext.broadcast(filters)


def front_coded(entries: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths with the entry before, lengths of the rest, and the rests of sorted ``entries``."""
    shared = [0] + [len(commonprefix(pair)) for pair in zip(entries, entries[1:])]
    rests = [e[n:] for e, n in zip(entries, shared)]
    return np.array(shared, np.uint8).tobytes(), np.array([len(r) for r in rests], np.uint8).tobytes(), b"".join(rests)


def _packed(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


def _run(shared: bytes, sizes: bytes, rests: bytes, *columns: np.ndarray) -> Iterator[tuple]:
    entry, at = b"", 0
    for i, (n, size) in enumerate(zip(shared, sizes)):
        entry, at = entry[:n] + rests[at : at + size], at + size
        yield entry, n, tuple(int(c[i]) for c in columns)


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple[bytes, tuple]]:
    """Entries of sorted runs in order, by a loser tree over (entry, prefix shared with the last winner)."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads: list = [next(r, None) for r in runs] + [None] * (width - len(runs))
    shared = [0] * width
    losers = [0] * width

    def wins(a: int, b: int) -> bool:
        """Whether run ``a`` comes first; the other one's shared prefix is updated to the winner's."""
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        x, y, n = heads[a][0], heads[b][0], shared[a]
        most = min(len(x), len(y))
        while n < most and x[n] == y[n]:
            n += 1
        first = n == len(x) or (n < len(y) and x[n] < y[n])
        shared[b if first else a] = n
        return first

    def play(node: int) -> int:
        if node >= width:
            return node - width
        a, b = play(2 * node), play(2 * node + 1)
        first, losers[node] = (a, b) if wins(a, b) else (b, a)
        return first

    winner = play(1)
    while heads[winner] is not None:
        entry, _, row = heads[winner]
        yield entry, row
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][1] if heads[winner] else 0
        node = (winner + width) // 2
        while node:
            if not wins(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


_FOUND = f"{ROW} long, begin long, end long"
_OPEN = "doc_id long, digest binary"
_RUN = "range int, shared binary, sizes binary, rests binary, rights binary, ids binary, places binary, positions binary"


def _sorted_runs(repeated, ranges: int):
    """Front-coded runs, and at once the stretches that are known to have occurred earlier.

    Rows with a digest are strings around crowded ones whose earlier holders may be in other parts.
    """
    names = [x.split()[0] for x in f"{_FOUND}, {_OPEN}, {_RUN}".split(", ")]
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32()] + [pa.binary()] * 7

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def flush(entries: dict) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for (right, left), order in entries.items():
            parts.setdefault(zlib.crc32(right[:GRAM]) % ranges, []).append((right + left[::-1], len(right), order))
        for number, part in parts.items():
            part.sort()
            columns = [np.array([p[1] for p in part], np.uint8), *(np.array([p[2][i] for p in part], np.int64) for i in range(3))]
            shared, sizes, rests = front_coded([p[0] for p in part])
            rights, *orders = (c.tobytes() for c in columns)
            yield out([(*[None] * 5, number, shared, sizes, _packed(rests), rights, *map(_packed, orders))])

    def compare(entries: dict) -> Iterator[pa.RecordBatch]:
        parts: dict[bytes, list] = {}
        for (right, left), order in entries.items():
            parts.setdefault(right[:GRAM], []).append((right + left[::-1], (len(right), *order)))
        for part in parts.values():
            first, repeats = _compared(part)
            rows = [(*r, *[None] * 10) for r in repeats]
            for (offset, text), (doc_id, place, i) in first.items():
                digest = hashlib.blake2b(text, digest_size=16).digest()
                rows.append((place, i - offset, i - offset + LENGTH, doc_id, digest, *[None] * 8))
            if rows:
                yield out(rows)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bits, crowded), entries, crowd, found = repeated.value, {}, {}, []
        for batch in batches:
            for place, doc_id, text in zip(batch[ROW].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                data = _bytes(text)
                raw = data.tobytes()
                at, grams, begins, ends = sampled(data)
                bit = (grams.view(np.int64) % FILTER_BITS).astype(np.int64)
                byte, shift = bit >> 3, (bit & 7).astype(np.uint8)
                known = (bits[byte] >> shift) & 1 == 1
                many = (crowded[byte] >> shift) & 1
                for i, begin, end, often in zip(*(x[known].tolist() for x in (at, begins, ends, many))):
                    key = raw[i:end], raw[begin:i]
                    order = (doc_id, place, i)
                    kept = crowd if often else entries
                    other = kept.get(key)
                    if other is None or order < other:
                        kept[key] = order
                    if other is not None:
                        _, where, j = max(order, other)
                        found.append((where, j - len(key[1]), j + len(key[0]), *[None] * 10))
                    if len(crowd) >= _CROWD_ENTRIES:
                        yield from compare(crowd)
                        crowd = {}
                if len(entries) >= _RUN_ENTRIES:
                    yield from flush(entries)
                    entries = {}
                if len(found) >= 50_000:
                    yield out(found)
                    found = []
        yield from flush(entries)
        yield from compare(crowd)
        if found:
            yield out(found)

    return build


def _compared(group: list[tuple[bytes, tuple]]) -> tuple[dict, list[tuple[int, int, int]]]:
    """For entries around one sampled string: the first holder of each (offset, string), and the
    stretch of each entry that occurred earlier."""
    first: dict[tuple[int, bytes], tuple] = {}
    repeats = []
    for entry, (right, *place) in sorted(group, key=lambda e: e[1][1:]):
        text, left, order = entry[right:][::-1] + entry[:right], len(entry) - right, tuple(place)
        offsets = range(left, left - (len(text) - LENGTH + 1), -1)
        seen = [o for o in offsets if first.setdefault((o, text[left - o : left - o + LENGTH]), order) is not order]
        if seen:
            repeats.append((order[1], order[2] - seen[0], order[2] - seen[-1] + LENGTH))
    return first, repeats


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for batch in batches for r in batch.to_pylist())
    for _, runs in groupby(rows, lambda r: r["range"]):
        found = []
        iterators = []
        for r in runs:
            rests = _unpacked(r["rests"], int(np.frombuffer(r["sizes"], np.uint8).sum(dtype=np.int64)))
            orders = (np.frombuffer(_unpacked(r[c], 8 * len(r["shared"])), np.int64) for c in ("ids", "places", "positions"))
            iterators.append(_run(r["shared"], r["sizes"], rests, np.frombuffer(r["rights"], np.uint8), *orders))
        for _, group in groupby(merge_runs(iterators), lambda e: e[0][:GRAM]):
            group = list(group)
            if len(group) > 1:
                found.extend(_compared(group)[1])
        if found:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=[ROW, "begin", "end"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data, merged = (text or "").encode(), []
            for span in spans or ():
                if merged and span["begin"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["end"])
                else:
                    merged.append([span["begin"], span["end"]])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc_id, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        if rows:
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def without_repeats(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text for each row.

    Removes every byte of a 100-byte string that also starts earlier: in a row
    with a smaller id, or before in the same row.  Texts count as UTF-8; NULL
    is empty.  A NULL id counts as the smallest.  Of rows that repeat an id,
    the one that is read first counts as earlier.
    """
    number = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-(1 << 63)))
    texts = placed(docs, doc_id=number, text=F.col(f"`{text}`"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(partitions, docs.count() // _RANGE_TEXTS)
    build = _sorted_runs(_repeated(spark, texts, crowd), ranges)
    runs = written(spark, texts.mapInArrow(build, f"{_FOUND}, {_OPEN}, {_RUN}"), "suffix-runs")
    exchanged = runs.where("range is not null").select(*(c.split()[0] for c in _RUN.split(", "))).repartition(partitions, "range")
    found = exchanged.sortWithinPartitions("range").mapInArrow(_merged, _FOUND)
    found = found.union(runs.where("range is null and digest is null").select(ROW, "begin", "end"))
    holder = F.struct("doc_id", ROW, "begin")
    held = runs.where("digest is not null").select("digest", "end", holder.alias("holder"))
    later = held.withColumn("first", F.min("holder").over(Window.partitionBy("digest"))).where("holder > first")
    found = found.union(later.select(f"holder.{ROW}", "holder.begin", "end"))
    spans = found.groupBy(ROW).agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    original = placed(docs, doc_id=F.col(f"`{doc_id}`").cast("long"), text=F.col(f"`{text}`"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return original.join(spans, ROW, "left").select("doc_id", "text", "spans").mapInArrow(_removed, schema)
