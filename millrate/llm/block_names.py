"""Exact duplicates by naming: equal texts end with the same integer, different texts never do.

Each text is cut into fixed-size blocks.  All blocks are sorted, and each
distinct block gets an integer name.  Adjacent names are then paired and the
pairs named in the same way, until every document has one name.  Blocks are
compared whole; a digest is only used to recognise a block that goes on from
one sorted partition into the next.

The sort breaks ties by the row, so a block that a third of all documents
share is spread over many partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.llm.rows import ROW, keep_rows, placed, written
from millrate.session import saved_alone

BLOCK_BYTES = 16384
_RUNS_PER_TASK = 1 << 32


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal keys of a sorted partition; its first and last row carry their key's digest."""
    name = TaskContext.get().partitionId() * _RUNS_PER_TASK - 1
    last, held = None, None

    def out(batch: pa.RecordBatch, names: list[int], edges: list[bytes | None]) -> pa.RecordBatch:
        columns = [*(batch[c] for c in (ROW, "at", "left")), pa.array(names, pa.int64()), pa.array(edges, pa.binary())]
        return pa.record_batch(columns, names=[ROW, "at", "left", "name", "edge"])

    for batch in batches:
        names, edges = [], [None] * batch.num_rows
        for key in batch["key"].to_pylist():
            if last is None:
                edges[0] = hashlib.sha256(key).digest()
            if key != last:
                name, last = name + 1, key
            names.append(name)
        if names:
            if held:
                yield out(*held)
            held = (batch.select([ROW, "at", "left"]), names, edges)
    if held:
        held[2][-1] = hashlib.sha256(last).digest()
        yield out(*held)


def _continued(edges: list) -> dict[int, int]:
    """Names whose key is also the last key of the partition before, with the name it has there."""
    same: dict[int, int] = {}
    before = None
    for _, rows in groupby(sorted((e["name"], e["edge"]) for e in edges), lambda e: e[0] // _RUNS_PER_TASK):
        rows = list(rows)
        if before and before[1] == rows[0][1]:
            same[rows[0][0]] = before[0]
        before = (same.get(rows[-1][0], rows[-1][0]), rows[-1][1])
    return same


def _named(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """``keys`` (row, at, left, key) with each distinct binary key replaced by an integer name."""
    ordered = (
        keys.withColumn("hash", F.xxhash64("key"))
        .repartitionByRange("hash", ROW, "at")
        .sortWithinPartitions("hash", "key")
        .select(ROW, "at", "left", "key")
    )
    named = written(
        spark, ordered.mapInArrow(_name_runs, f"{ROW} long, at long, left long, name long, edge binary"), "names"
    )
    # Two rows for each sorted partition at most; of those, one renaming for each partition at most.
    same = _continued(named.where("edge is not null").select("name", "edge").collect())
    named = named.drop("edge")
    if not same:
        return named
    renamed = F.broadcast(spark.createDataFrame(list(same.items()), "name long, first long"))
    return named.join(renamed, "name", "left").select(ROW, "at", "left", F.coalesce("first", "name").alias("name"))


def _identities(spark: SparkSession, texts: DataFrame, block_bytes: int) -> DataFrame:
    """``ROW``, ``level`` and ``name`` for each row of ``texts`` (ROW, text); the last two identify the text."""
    blocks = texts.selectExpr(ROW, "encode(coalesce(text, ''), 'UTF-8') AS bytes").selectExpr(
        ROW,
        f"greatest(1, ceil(octet_length(bytes) / {block_bytes})) AS left",
        f"""explode(transform(sequence(0, greatest(0, ceil(octet_length(bytes) / {block_bytes}) - 1)),
            i -> named_struct('at', i, 'key', substring(bytes, int(i * {block_bytes} + 1), {block_bytes})))) AS block""",
    )
    named = _named(spark, blocks.select(ROW, "block.at", "left", "block.key"))
    longest = named.agg(F.max("left")).first()[0] or 1
    done = []
    for level in range(longest.bit_length() + 1):
        done.append(named.where("left = 1").select(ROW, F.lit(level).alias("level"), "name"))
        if longest == 1:
            break
        longest = (longest + 1) // 2
        pairs = (
            named.where("left > 1")
            .groupBy(ROW, F.expr("at div 2").alias("at"), F.expr("(left + 1) div 2").alias("left"))
            .agg(F.expr("max(name) FILTER (WHERE at % 2 = 0)").alias("a"), F.expr("max(name) FILTER (WHERE at % 2 = 1)").alias("b"))
        )
        key = F.expr("encode(concat_ws(' ', a, b), 'UTF-8')")
        named = _named(spark, pairs.select(ROW, "at", "left", key.alias("key")))
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole


def _copies(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, block_bytes: int) -> DataFrame:
    def named() -> DataFrame:
        names = _identities(spark, placed(docs, text=docs[f"`{text}`"]), block_bytes)
        sha = F.sha2(F.coalesce(docs[f"`{text}`"], F.lit("")).cast("binary"), 256)
        return placed(docs, doc_id=docs[f"`{doc_id}`"], text_sha256=sha).join(names, ROW)

    rows = saved_alone(spark, named, "copies")
    groups = rows.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", ROW)).alias("keep"), F.count("*").alias("group_size")
    )
    # Written, so that the join below is between two plain scans and a very large group can be split.
    groups = written(spark, groups, "copy-groups")
    return rows.join(groups, ["level", "name"]).select(
        ROW,
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col(f"keep.{ROW}")).alias("kept"),
        "text_sha256",
    )


def exact_copies(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For each row, its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the row with the largest id stays.  A NULL text counts as
    empty.  A NULL id is smaller than any other.  Of rows that repeat id and
    text, exactly one stays.  An empty table gives an empty result.
    """
    return _copies(spark, docs, doc_id, text, block_bytes).drop(ROW)


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return keep_rows(docs, _copies(spark, docs, doc_id, text, block_bytes).where("kept"))
