"""Group texts whose shingle sets are similar, by combinations of tokens that they must share.

Tokens are the hashed word shingles of a text.  Two sets with a Jaccard
similarity of at least t differ in at most (1 - t) / (1 + t) of their tokens, both
sets counted together.

1. Texts with equal sets are one node.  For each of its smallest tokens, a node
   is compared with one other: the one with the largest share of tokens that
   repeat nearby, which in a group of edited copies is the original.  Verified
   links form first groups.
2. Tokens fall into a few more classes than similar sets may differ in tokens, so
   such sets agree in all tokens of at least one class.  All that a set has of one
   class is one key.  A class holds several tokens, so unlike single frequent
   tokens, few keys are shared by chance, however large the corpus.  Where sets
   are too small or too different for that, the first tokens of each set, its
   prefix, are the keys.
3. Texts of different groups that meet under a key are verified too, unless their
   sizes or parity bits rule out a link.

The number of classes follows from the size of the sets.  Sizes fall into ranges so
that similar sets are in one range or in two adjacent ones.  Three ranges make a
band, and each band shares one range with the next.  Sets have keys for each band
that their size is in, so similar sets always meet in one.  Each token flips one of a set's 2048
parity bits, so two sets differ in at least as many tokens as bits.  The bits are
compared where two texts meet: a pair that differs in too many is never stored.

Every pair of similar texts meets in one of these steps or is already in one
group, so the groups are exact.  No list of a token's texts is ever gathered.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrate.operators.components import components
from millrate.llm.rows import ROW, keep_rows, placed, small_batches, written
from millrate.llm.shingles import mixed, shingle_set
from millrate.session import saved_alone

SEEDS = 4
#: Places of texts to compare are sent to every task up to this number.
MOST_SENT = 1_000_000
_FACT, _SEED = 0, 1
#: Columns that hold a set's parity bits, 64 in each.
BITS = [f"bits_{i}" for i in range(32)]
_LONGS = ["kind", "a", "b", "c"]


def _node(tokens: np.ndarray) -> int:
    """A set's number: equal for equal sets."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for place, text in zip(batch[ROW].to_pylist(), batch["text"]):
            yield place, shingle_set(text.as_py(), width)


def _among(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which tokens are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens if len(known) else np.zeros(len(tokens), bool)


def _parity(tokens: np.ndarray) -> np.ndarray:
    """The set's parity bits: bit i is set if an odd number of tokens are i modulo their number."""
    size = 64 * len(BITS)
    odd = np.bincount((tokens % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _survey(width: int):
    """Facts and smallest tokens of every text, with the share of its tokens that repeat within a stretch of texts."""

    def table(kind: int, *columns, bits: list | None = None) -> pa.RecordBatch:
        columns = [np.asarray(c).astype(np.int64) for c in columns]
        bits = pa.array(bits or [None] * len(columns[0]), pa.list_(pa.int64()))
        return pa.record_batch([pa.array(np.full(len(columns[0]), kind)), *map(pa.array, columns), bits], names=[*_LONGS, "bits"])

    def flush(facts: list, seeds: list, sets: list) -> Iterator[pa.RecordBatch]:
        *longs, bits = zip(*facts)
        yield table(_FACT, *longs, bits=list(bits))
        if sets:
            tokens = np.sort(np.concatenate(sets))
            often = np.unique(tokens[2:][tokens[2:] == tokens[:-2]])
            del tokens
            share = [1_000_000 * int(_among(s, often).sum()) // len(s) for s in sets]
            yield table(_SEED, *(np.concatenate(c) for c in zip(*seeds)), np.repeat(share, [len(s[0]) for s in seeds]))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts, seeds, sets, seen, held = [], [], [], set(), 0
        for place, tokens in _sets(batches, width):
            node = _node(tokens)
            facts.append((place, node, len(tokens), _parity(tokens)))
            if len(tokens) and node not in seen:
                seen.add(node)
                first = tokens[:SEEDS].view(np.int64)
                seeds.append((np.full(len(first), node), first))
                sets.append(tokens)
                held += len(tokens)
            if held > 2_000_000 or len(facts) > 50_000:
                yield from flush(facts, seeds, sets)
                facts, seeds, sets, seen, held = [], [], [], set(), 0
        if facts:
            yield from flush(facts, seeds, sets)

    return survey


class _Keys:
    """Keys of a token set: two sets with at least ``percent`` similarity share one, unless they are equal."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1, 2]  # where each range of sizes starts
        self.plans: dict[int, tuple[int, int]] = {}

    def _range(self, size: int) -> int:
        while self.starts[-1] <= size:
            last = self.starts[-1]
            self.starts.append(max(last + 1, 100 * (last - 1) // self.percent + 1))
        return bisect_right(self.starts, size) - 1

    def _plan(self, band: int) -> tuple[int, int]:
        """The most tokens that similar sets of a band differ in, and the number of classes (0: use prefixes)."""
        if band not in self.plans:
            while len(self.starts) < 2 * band + 4:
                self._range(self.starts[-1])
            least, most = self.starts[2 * band], self.starts[2 * band + 3] - 1
            differ = (100 - self.percent) * 2 * most // (100 + self.percent)
            classes = differ + 1
            while classes <= most / 1.5:
                # The smallest sets must nearly always have tokens in more classes than they may differ in.
                empty = np.exp(-least / classes)
                spread = np.sqrt(classes * (empty - (1 + least / classes) * empty**2))
                if classes * (1 - empty) - 4 * spread > differ:
                    break
                classes += 1 + classes // 50
            self.plans[band] = differ, classes if classes <= most / 1.5 else 0
        return self.plans[band]

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """The keys of a sorted array of distinct tokens."""
        if self.percent >= 100:
            return tokens[:0]
        own, keys, prefix = self._range(len(tokens)), [tokens[:0]], 0
        for band in range(max(own - 1, 0) // 2, own // 2 + 1):
            differ, classes = self._plan(band)
            if differ and not classes:
                prefix = len(tokens) - (self.percent * len(tokens) + 99) // 100 + 1
            elif differ:
                held = ((tokens >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
                first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]]))
                salt = mixed(np.array([2 * band, 2 * band + 1], np.uint64))
                keys.append(mixed(np.add.reduceat(tokens, first) + salt[0]))
                if len(first) <= differ:
                    # Sets that agree only in classes without tokens are both this sparse.
                    keys.append(mixed(np.setdiff1d(np.arange(classes, dtype=np.uint64), held) + salt[1]))
        return np.concatenate([*keys, tokens[:prefix]])


def _keyed(width: int, percent: int):
    """Each set's keys."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, lists, seen, held = _Keys(percent), [], [], set(), 0

        def out() -> pa.RecordBatch:
            return pa.record_batch({"node": pa.array(nodes, pa.int64()), "keys": pa.array(lists, pa.list_(pa.int64()))})

        for _, tokens in _sets(batches, width):
            node = _node(tokens)
            if not len(tokens) or node in seen:
                continue
            if len(seen) > 100_000:
                seen.clear()
            seen.add(node)
            nodes.append(node)
            lists.append(keys.of(tokens).view(np.int64))
            held += len(lists[-1])
            if held > 200_000 or len(nodes) >= 2000:
                yield out()
                nodes, lists, held = [], [], 0
        if nodes:
            yield out()

    return keyed


def _similar(width: int, percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
                if a != last:
                    last, left = a, shingle_set(text_a.as_py(), width)
                right = shingle_set(text_b.as_py(), width)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return similar


def _may_link(percent: int) -> str:
    """Whether the sizes and parity bits of two sets, in columns ending in _a and _b, leave a link possible."""
    different = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in BITS)
    return f"""100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)
        AND {100 + percent} * ({different}) <= {100 - percent} * (n_a + n_b)"""


def _verified(spark: SparkSession, pairs: DataFrame, texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (nodes a, b) that are similar, by their whole texts.

    Texts are fetched only for pairs that sizes and parity bits leave open.
    """
    a, b = (sets.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in sets.columns if c != "node")) for x in "ab")
    pairs = pairs.distinct().join(a, "a").join(b, "b").where(_may_link(percent))
    pairs = written(spark, pairs.select("a", "b", f"{ROW}_a", f"{ROW}_b"), "text-pairs")
    small = pairs.count() <= MOST_SENT
    for x in "ba":
        side = texts.select(F.col(ROW).alias(f"{ROW}_{x}"), F.col("text").alias(f"text_{x}"))
        if small:
            # Few pairs: they go to the texts, and only matching texts move on.
            wanted = pairs.select(f"{ROW}_{x}").distinct()
            side = written(spark, side.join(F.broadcast(wanted), f"{ROW}_{x}"), "pair-texts")
        pairs = pairs.join(side, f"{ROW}_{x}")
    return written(spark, pairs.select("a", "b", "text_a", "text_b").mapInArrow(_similar(width, percent), "a long, b long"), "links")


def _across(keyed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (a, b) that share a key but no label and may be similar.

    ``sets`` gives each node's size ``n`` and parity bits.
    """
    rows = keyed.select("key", "node", "label").join(sets.drop(ROW), "node")
    a, b = (rows.select("key", *(F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "key")) for x in "ab")
    return a.join(b, "key").where(f"label_a < label_b AND {_may_link(percent)}").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _unsettled(spark: SparkSession, texts: DataFrame, first: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (key, node, label) whose key occurs under several labels.

    Similar texts share many keys.  Of the keys that the same nodes have, one is
    enough for all of them to meet.
    """
    keys = written(spark, texts.mapInArrow(_keyed(width, percent), "node long, keys array<long>"), "set-keys")
    keyed = keys.join(first, "node", "left").select("node", F.coalesce("label", "node").alias("label"), F.explode("keys").alias("key"))
    labels = keyed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    open_keys = written(spark, labels.where("low < high").select("key"), "open-keys")
    # A node may come from several tasks, but counts once among the holders of a key.
    open_sets = keyed.join(open_keys, "key").distinct()
    open_sets = written(spark, open_sets, "open-sets")
    holders = open_sets.groupBy("key").agg(
        F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("x"), F.expr("bit_xor(xxhash64(node, 1))").alias("y")
    )
    needed = written(spark, holders.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key"), "needed-keys")
    return open_sets.join(needed, "key")


def _labelled(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """``ROW``, doc_id, number of shingles ``n`` and the group's ``label`` for each row."""
    texts = placed(docs, text=F.col(f"`{text}`"))
    survey = written(spark, texts.mapInArrow(_survey(width), "kind long, a long, b long, c long, bits array<long>"), "shingle-survey")
    facts = survey.where(f"kind = {_FACT}").select(F.col("a").alias(ROW), F.col("b").alias("node"), F.col("c").alias("n"), "bits")
    bits = [F.get("bits", F.lit(i)).alias(c) for i, c in enumerate(BITS)]
    sets = written(spark, facts.where("n > 0").select("node", ROW, "n", *bits).dropDuplicates(["node"]), "sets")
    facts = facts.drop("bits")
    seeds = survey.where(f"kind = {_SEED}").groupBy(F.col("a").alias("node"), F.col("b").alias("token")).agg(F.max("c").alias("share"))
    hubs = seeds.groupBy("token").agg(F.max(F.struct("share", "node"))["node"].alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = seeds.join(written(spark, hubs, "hubs"), "token").where("node != hub")
    links = _verified(spark, stars.select(F.col("hub").alias("a"), F.col("node").alias("b")), texts, sets, width, percent)
    first = components(spark, links)
    pairs = _across(_unsettled(spark, texts, first, width, percent), sets, percent)
    links = links.union(_verified(spark, pairs, texts, sets, width, percent))

    labels = components(spark, links)
    rows = facts.join(labels, "node", "left").select(ROW, "n", F.coalesce("label", "node").alias("label"))
    return rows.join(placed(docs, doc_id=F.col(f"`{doc_id}`")), ROW)


def _groups(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    with small_batches(spark):
        rows = saved_alone(spark, lambda: _labelled(spark, docs, doc_id, text, width, percent), "similar-rows")
    ids = written(spark, rows.where("n > 0").groupBy("label").agg(F.min(F.struct("doc_id", ROW)).alias("first")), "similar-groups")
    own = F.when(F.col("n") > 0, F.col("first"))
    return rows.join(ids, "label", "left").select(
        ROW,
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce(own["doc_id"], "doc_id").alias("component_id"),
        (F.coalesce(own[ROW], ROW) == F.col(ROW)).alias("first"),
    )


def similar_groups(
    spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id (the group's least id) for each row.

    Texts are linked when 100 * shared shingles >= ``percent`` * all their
    shingles, and groups follow links.  NULL texts and texts without words
    have no shingles and are alone.  Rows that repeat an id stay separate.  An
    empty table gives an empty result.
    """
    return _groups(spark, docs, doc_id, text, width, percent).drop(ROW, "first")


def one_of_each_group(
    spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with the least id of their group, with all their columns."""
    return keep_rows(docs, _groups(spark, docs, doc_id, text, width, percent).where("first"))
