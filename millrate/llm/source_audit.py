"""Compare what words the sources of each language use, and name the words that set a source apart.

Texts are cut into terms once, a short stretch at a time, on whole arrays of
bytes.  Each task counts the terms of every document and adds the counts up by
source, so one row per source and term is shuffled.  A document lies in one
task, so the numbers of documents that hold a term add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate.llm.rows import placed, written

#: Bytes that belong to a term: ASCII letters and all characters beyond ASCII.
IN_TERM = np.ones(256, bool)
IN_TERM[:128] = [chr(i).isalpha() for i in range(128)]
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Added to every count, so that a term a source lacks still has a share.
SMOOTHING = 5
#: Totals of sources are sent to every task up to this number of sources.
MOST_SENT = 100_000
_STRETCH_BYTES = 2 << 20
_HELD_ROWS = 1_000_000
_TILE = 256
_BLOCK_ROWS = 100_000


def _stretches(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded size of text, or one row."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        limit = (ends[at - 1] if at else 0) + size
        end = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def _terms(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """All terms of the texts in order, A-Z in lower case, and the number of the text that each is from."""
    lower = pc.ascii_lower(texts)
    _, ends, data = lower.buffers()
    ends = np.frombuffer(ends, np.int32)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = inside[begins]  # no term goes on from one text into the next
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(inside, dtype=np.int32)])[np.append(starts, len(data))].astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return (np.searchsorted(ends, starts, "right") - 1).astype(np.int32), terms


def _count_chunks(chunk_bytes: int, held_rows: int):
    def added_up(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by(["group", "term"], use_threads=False).aggregate([("docs", "sum"), ("n", "sum")])
        return sums.rename_columns(["group", "term", "docs", "n"])

    def named(sums: pa.Table, groups: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array(c, pa.string()) for c in zip(*groups))
        for rows in sums.to_batches(max_chunksize=50_000):
            columns = [langs.take(rows["group"]), sources.take(rows["group"]), rows["term"], rows["docs"], rows["n"]]
            yield pa.record_batch(columns, names=["lang", "source", "term", "docs", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's terms, counted and then added up by language and source.

        Only a short chunk of the texts is cut up at a time.  Its sums are held
        and added to those of later chunks, up to a number of rows.
        """
        groups: dict[tuple[str, str], int] = {}
        held: list[pa.Table] = []
        for part in (p for b in batches for p in _stretches(b, chunk_bytes)):
            names = zip(part["lang"].to_pylist(), part["source"].to_pylist())
            group = np.array([groups.setdefault(name, len(groups)) for name in names], np.int32)
            rows, terms = _terms(part["text"])
            terms = terms.dictionary_encode()
            size = max(len(terms.dictionary), 1)
            # Pairs as single numbers: row * size + term, then group * size + term.
            pairs, n = np.unique(rows * np.int64(size) + terms.indices.to_numpy(), return_counts=True)
            pairs = group[pairs // size] * np.int64(size) + pairs % size
            sums = pa.table({"pair": pairs, "n": n}).group_by("pair", use_threads=False).aggregate([("n", "count"), ("n", "sum")])
            pairs = sums["pair"].to_numpy()
            columns = [pa.array((pairs // size).astype(np.int32)), terms.dictionary.take(pa.array(pairs % size)), sums["n_count"], sums["n_sum"]]
            held.append(pa.table(columns, names=["group", "term", "docs", "n"]))
            if sum(map(len, held)) > held_rows:
                held = [added_up(held)]
                if len(held[0]) > held_rows // 2:
                    yield from named(held[0], groups)
                    groups, held = {}, []
        if held:
            yield from named(added_up(held), groups)

    return count


def _kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Occurrences ``n`` of each kept term (lang, source, term)."""
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count_chunks(_STRETCH_BYTES, _HELD_ROWS), "lang string, source string, term string, docs long, n long"
    )
    # Rows meet by term, so neither the sums nor the documents of a language need another shuffle.
    sums = counted.repartition("term").groupBy("term", "lang", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    of_lang = F.sum("docs").over(Window.partitionBy("term", "lang"))
    return sums.withColumn("docs", of_lang).where(F.col("docs") >= least_docs).select("lang", "source", "term", "n")


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (n + SMOOTHING) / (total + SMOOTHING * terms)), exactly; NULL if there are no terms."""
    return F.expr(
        f"CASE WHEN {terms} > 0 THEN 1 + (CAST({n} + {SMOOTHING} AS DECIMAL(28, 0)) * {UNIT}) "
        f"div (CAST({total} AS DECIMAL(28, 0)) + {SMOOTHING} * {terms}) END"
    )


def _differences(tile: int):
    def differences(key: tuple, table: pa.Table) -> pa.Table:
        """For each pair of sources, how much the terms of this block change their distance.

        Rows without a term hold the share of a term that the source lacks.  Two
        sources that both lack a term differ by those shares; the caller counts
        that for all terms, so a block holds only what departs from it.
        """
        number, share = table["number"].to_numpy(), table["share"].to_numpy()
        bare = table["term"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
        numbers, column = np.unique(number, return_inverse=True)
        lacking = np.zeros(len(numbers), np.int64)
        lacking[column[bare]] = share[bare]
        code = table["term"].combine_chunks().dictionary_encode().indices
        column, share, code = column[~bare], share[~bare], code.filter(pa.array(~bare)).to_numpy()
        order = np.argsort(code, kind="stable")
        column, share, code = column[order], share[order], code[order]
        apart = np.zeros((len(numbers), len(numbers)), np.int64)
        step = 2048
        for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
            part = slice(*np.searchsorted(code, [first, first + step]))
            matrix = np.tile(lacking, (len(np.unique(code[part])), 1))
            matrix[np.unique(code[part], return_inverse=True)[1], column[part]] = share[part]
            for i in range(len(numbers)):
                apart[i] += np.abs(matrix - matrix[:, i : i + 1]).sum(0) - len(matrix) * np.abs(lacking - lacking[i])
        a, b = np.meshgrid(numbers, numbers, indexing="ij")
        new = (a < b) & ((a // tile == key[1].as_py()) & (b // tile == key[2].as_py()))
        lang = pa.array([key[0].as_py()] * int(new.sum()), pa.string())
        return pa.table({"lang": lang, "a": a[new], "b": b[new], "apart": apart[new]})

    return differences


def _distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of share differences over all kept terms for each ordered pair of a language's sources.

    The sources are compared in tiles of a fixed size, and the terms in blocks,
    so no task holds all of either.
    """
    blocks = 1 + kept.count() // _BLOCK_ROWS
    terms = kept.join(groups, ["lang", "source"]).select(
        "lang", "number", "sources", "term", _share("n", "total", "terms").alias("share"), F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    )
    bare = groups.where("terms > 0").select(
        "lang", "number", "sources", F.lit(None).cast("string").alias("term"), F.col("lacking").alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    own, other = F.floor(F.col("number") / _TILE), F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / _TILE)))
    tiles = terms.union(bare).withColumn("other", other).withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
    parts = tiles.groupBy("lang", "low", "high", "block").applyInArrow(_differences(_TILE), "lang string, a long, b long, apart long")
    apart = parts.groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart"))
    a, b = (
        groups.select("lang", "terms", F.col("source").alias(f"source_{x}"), F.col("number").alias(x), F.col("lacking").alias(f"lacking_{x}"))
        for x in "ab"
    )
    pairs = a.join(b.drop("terms"), "lang").where("a < b").join(apart, ["lang", "a", "b"], "left")
    value = F.expr("coalesce(terms * abs(lacking_a - lacking_b) + coalesce(apart, 0), 0)").alias("value")
    both = F.array(*(F.struct(F.col(f"source_{x}").alias("source"), F.col(f"source_{y}").alias("item")) for x, y in ("ab", "ba")))
    return pairs.select("lang", value, F.inline(both)).select("lang", "source", "item", "value")


def compare_sources(
    spark: SparkSession,
    docs: DataFrame,
    least_docs: int = 30,
    top_terms: int = 50,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source is from the others, and by which terms.

    Each language keeps the terms in at least ``least_docs`` of its documents.
    A source's share of a term is its smoothed count over its count of all kept
    terms, in units of a billionth.

    - part ``pair``: each other source of the language, by the summed difference of shares.
    - part ``term``: the ``top_terms`` terms whose share exceeds the language's most.

    Ranks go by falling value, then by item.  NULL texts are empty, and a NULL
    language or source is ``''``.  Sources without terms are compared all the
    same; in a language without kept terms all distances are 0.  Repeated rows
    count as documents of their own.  An empty table gives no rows.
    """
    rows = placed(docs, **{n: F.coalesce(F.col(f"`{c}`"), F.lit("")) for n, c in (("lang", lang), ("source", source), ("text", text))})
    kept = written(spark, _kept_terms(rows, least_docs), "kept-terms")
    of_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"]).withColumns(
        {
            "number": (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long"),
            "sources": F.count("*").over(Window.partitionBy("lang")),
            "lacking": _share("0", "total", "terms"),
        }
    )
    groups = written(spark, groups, "sources")
    if groups.count() <= MOST_SENT:
        groups = F.broadcast(groups)

    shares = kept.join(groups, ["lang", "source"]).join(of_lang, ["lang", "term"])
    more = (_share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")).alias("value")
    own = shares.select("lang", "source", F.col("term").alias("item"), more).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, values: DataFrame) -> DataFrame:
        return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", _distances(kept, groups)).union(ranked("term", own).where(F.col("rank") <= top_terms))
