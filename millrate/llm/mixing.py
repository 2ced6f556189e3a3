"""Mix sources to target weights: a temperature sets them, and permuted blocks with budgets realise them.

A source's weight is its token share to the power of an exponent between 0
(all sources alike) and 1 (as they are).  Bisection finds the exponent that
reaches a wanted entropy or keeps repetition within a limit.

Each source is dealt into blocks of bounded size.  Every pass over a source
permutes its blocks and the documents in them.  A last, partial pass takes the
same share of each block's tokens.  So no step needs a whole source in one
task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate.llm.rows import ROW, placed, with_places, written

BLOCK_TOKENS = 1 << 20
#: The plan has a row for each source and goes to every task.
MOST_SOURCES = 100_000
#: A prime above any number of blocks, so that multiplying by it permutes them.
_STRIDE = 2_147_483_647


def _bisect(fits: Callable[[float], bool]) -> float:
    """The least exponent that fits, if every larger one fits too; 1 if none below it does."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def tempered(shares: dict, exponent: float) -> dict:
    powers = {s: p**exponent for s, p in shares.items()}
    whole = sum(powers.values())
    return {s: p / whole for s, p in powers.items()}


def entropy(weights: dict) -> float:
    """In bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w)


def mixing_exponent(shares: dict, most_repeats: float | None = None, least_entropy: float | None = None) -> float:
    """The exponent for ``shares``, which are positive and add up to 1.

    ``least_entropy`` asks for the largest exponent that reaches it, or 0 if
    none does.  ``most_repeats`` keeps every source's passes within that many
    times the passes of the largest source, and wins if both are given.
    """
    exponent = 0.0
    if least_entropy is not None:
        # Entropy falls as the exponent grows.
        exponent = _bisect(lambda x: entropy(tempered(shares, x)) < least_entropy)
    if most_repeats is not None:
        spread = max(shares.values()) / min(shares.values())
        exponent = max(exponent, _bisect(lambda x: spread ** (1 - x) <= most_repeats))
    return exponent


def word_count(text: Column) -> Column:
    """Words between white space, as a cheap measure of tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _dealt(
    spark: SparkSession, docs: DataFrame, source: str, tokens: Column, most_repeats, least_entropy, budget, block_tokens: int, seed: int
) -> DataFrame:
    """``ROW``, source, tokens, copy, block and position of every document that the mix takes."""
    name = F.coalesce(F.col(f"`{source}`").cast("string"), F.lit(""))
    rows = written(spark, placed(docs, source=name, n_tokens=tokens + 1), "mix-tokens")
    totals = rows.groupBy("source").agg(F.sum("n_tokens").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    have = {r["source"]: r["n"] for r in totals}
    whole = sum(have.values())
    shares = {s: n / whole for s, n in have.items()}
    weights = tempered(shares, mixing_exponent(shares, most_repeats, least_entropy)) if shares else {}
    # Without a budget, the source that is passed least often is passed once, so every document stays.
    scale = budget / max(whole, 1) if budget is not None else 1 / min((weights[s] / shares[s] for s in shares), default=1)
    plan = [(s, weights[s] / shares[s] * scale, -(-n // block_tokens)) for s, n in have.items()]
    plan = [(s, round(passes, 9), blocks) for s, passes, blocks in plan if round(passes, 9) > 0]
    sources = F.broadcast(spark.createDataFrame(plan, "source string, passes double, blocks long"))
    hashed = F.xxhash64(ROW, F.lit(seed))
    passed = rows.join(sources, "source").withColumns(
        {
            "block": F.pmod(hashed, F.col("blocks")),
            "copy": F.explode(F.sequence(F.lit(0), (F.ceil("passes") - 1).cast("int"))),
        }
    )
    order = F.xxhash64(ROW, "copy", F.lit(seed))
    block = Window.partitionBy("source", "block", "copy")
    before = block.orderBy(order, ROW).rowsBetween(Window.unboundedPreceding, -1)
    passed = passed.withColumns(
        {
            "share": F.least(F.lit(1.0), F.col("passes") - F.col("copy")),
            "at": F.coalesce(F.sum("n_tokens").over(before), F.lit(0)) / F.sum("n_tokens").over(block),
            "size": F.col("n_tokens") / F.sum("n_tokens").over(block),
        }
    )
    # A document across the end of the budget is taken by chance, in proportion to its part within.
    chance = F.pmod(order, F.lit(1 << 20)) / (1 << 20)
    taken = passed.where((F.col("share") >= 1) | (F.col("at") + chance * F.col("size") < F.col("share")))
    turn = F.pmod(F.col("block") * _STRIDE + F.pmod(F.xxhash64("source", "copy", F.lit(seed)), F.lit(_STRIDE)), F.col("blocks"))
    within = (turn + F.least(F.lit(1.0), F.col("at") / F.col("share"))) / F.col("blocks")
    position = (F.col("copy") + F.col("share") * within) / F.col("passes")
    return taken.select(ROW, "source", "n_tokens", "copy", "block", position.alias("position"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    most_repeats: float | None = None,
    least_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """The mix in reading order: doc_id, source, n_tokens, copy, block and position.

    ``position`` runs from 0 to 1.  Any stretch of it that spans a few blocks
    of each source has the target weights.  Without ``budget`` (in tokens)
    every document appears at least once.  A NULL source counts as the empty
    one.  A text's tokens are its words and an end, so empty texts count too.
    """
    rows = _dealt(spark, docs, source, word_count(F.col(f"`{text}`")), most_repeats, least_entropy, budget, block_tokens, seed)
    return placed(docs, doc_id=F.col(f"`{doc_id}`")).join(rows, ROW).drop(ROW)


def mixed_documents(
    spark: SparkSession, docs: DataFrame, source: str = "source", text: str = "text", most_repeats: float | None = None, least_entropy: float | None = None
) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it, in the mixed order."""
    rows = _dealt(spark, docs, source, word_count(F.col(f"`{text}`")), most_repeats, least_entropy, None, BLOCK_TOKENS, 0)
    return with_places(docs).join(rows.select(ROW, "position"), ROW).orderBy("position", ROW).select("row.*")
