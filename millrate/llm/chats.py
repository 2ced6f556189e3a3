"""Format conversations as training texts of a limited number of tokens, with a mask of what to learn.

A conversation is cut between turns into windows.  Prefix sums of its turns'
tokens decide where: a window takes the turns that begin within one stretch of
tokens, and the stretch is short enough for the last of them to fit.  A turn
longer than half a window is a window of its own.  Each window starts with the
conversation's first system turn, if that lies before it, and with the last
turns of the window before.  These repeated turns are never targets, so each
assistant text is learned once.

A turn reads ``<|start|>role<|text|>text<|end|>``.  Where a role or text holds
the beginning of a mark, of this or another common template, a backslash is put
into it, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrate.operators.ordering import with_global_position

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: After ``<`` or ``[``, the rest of: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
#: Tokens that a turn's marks take.
MARK_TOKENS = 4
#: Conversations with more turns than this are formatted in parts, by several tasks.
LONG_CONVERSATION = 4096
#: Ids of long conversations are sent to every task up to this number.
MOST_SENT = 1_000_000
ASSISTANT, SYSTEM = "assistant", "system"
_SYSTEM, _HISTORY, _OWN = 0, 1, 2


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in everything that begins like a mark."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Words, numbers and groups of signs, or a quarter of the bytes if that is more."""
    return F.greatest(F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")), F.ceil(F.octet_length(text) / 4))


def _windows(turns: DataFrame, keys: list[str], budget: int, history: int) -> DataFrame:
    """Formatted windows of ``turns`` (kind, place, role, text, tokens), which are told apart by ``keys``.

    Turns of another kind than ``_OWN`` come from an earlier part of the conversation.
    """
    part = Window.partitionBy(*keys)
    order = part.orderBy("kind", "place")
    is_system = (F.col("role") == SYSTEM).cast("int")
    turns = turns.withColumns(
        {
            "at": F.row_number().over(order),
            "after": F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "kept": (is_system == 1) & (F.sum(is_system).over(order.rowsBetween(Window.unboundedPreceding, 0)) == 1),
        }
    )
    room = F.greatest(budget - history - F.coalesce(F.max(F.when(F.col("kept"), F.col("tokens"))).over(part), F.lit(0)), F.lit(1))
    turns = turns.withColumn("room", room).withColumn("long", (F.col("kind") == _OWN) & (2 * F.col("tokens") > F.col("room")))
    most = F.coalesce(F.max(F.when(~F.col("long"), F.least("tokens", F.floor(F.col("room") / 2)))).over(part), F.lit(0))
    # A long turn has an odd number of borders up to its own place, and the turns around it have even ones.
    borders = 2 * F.sum(F.col("long").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("long").cast("int")
    turns = turns.withColumns({"stretch": F.greatest(F.col("room") - most, F.lit(1)), "borders": borders})
    slot = F.when(F.col("kind") == _OWN, F.struct("borders", F.floor((F.col("after") - F.col("tokens")) / F.col("stretch")).alias("stretch")))
    turns = turns.withColumn("slot", slot).withColumn("window", F.dense_rank().over(part.orderBy("slot")))
    turns = turns.withColumns(
        {
            "last": F.max("window").over(part),
            "rest": F.max("after").over(Window.partitionBy(*keys, "window")) - F.col("after") + F.col("tokens"),
        }
    )
    none = F.array().cast("array<int>")
    own = F.when(F.col("kind") == _OWN, F.array("window")).otherwise(none)
    later = F.when(F.col("window") == F.col("last"), none).when(F.col("kept"), F.sequence(F.col("window") + 1, "last")).when(
        F.col("rest") <= history, F.array(F.col("window") + 1)
    ).otherwise(none)
    uses = F.concat(
        F.transform(own, lambda w: F.struct(w.alias("window"), F.lit(_OWN).alias("kind"))),
        F.transform(later, lambda w: F.struct(w.alias("window"), F.when(F.col("kept"), _SYSTEM).otherwise(_HISTORY).alias("kind"))),
    )
    head = F.concat(F.lit(START), escaped("role"), F.lit(TEXT))
    used = turns.select(*keys, "at", "role", head.alias("head"), escaped(F.col("text")).alias("body"), F.inline(uses))
    turn = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy(*keys, "window").orderBy("kind", "at").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.char_length(turn)).over(before), F.lit(0)) + F.char_length("head")
    used = used.withColumn("begin", begin).select(
        *keys,
        "window",
        "kind",
        "at",
        turn.alias("turn"),
        F.when((F.col("kind") == _OWN) & (F.col("role") == ASSISTANT), F.struct(F.col("begin").alias("start"), (F.col("begin") + F.char_length("body")).alias("end"))).alias("target"),
    )
    found = used.groupBy(*keys, "window").agg(F.sort_array(F.collect_list(F.struct("kind", "at", "turn", "target"))).alias("turns"))
    return found.where(F.element_at("turns", -1)["kind"] == _OWN).select(
        *keys,
        "window",
        F.array_join("turns.turn", "").alias("text"),
        F.filter("turns.target", lambda t: t.isNotNull()).alias("targets"),
        F.size(F.filter("turns", lambda t: t["kind"] != _OWN)).alias("repeated_turns"),
    )


def _in_parts(spark: SparkSession, turns: DataFrame, history: int) -> DataFrame:
    """Turns of long conversations, dealt to parts by their place, with what each part repeats of earlier ones."""
    turns = with_global_position(turns, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "place")
    turns = turns.withColumn("part", F.floor(F.col("place") / LONG_CONVERSATION))
    columns = ["conv_id", "part", "place", "role", "text", "tokens"]
    own = turns.select(*columns, F.lit(_OWN).alias("kind"))
    near = min(LONG_CONVERSATION, history // MARK_TOKENS)
    previous = turns.where(F.col("place") % LONG_CONVERSATION >= LONG_CONVERSATION - near)
    previous = previous.withColumn("part", F.col("part") + 1).select(*columns, F.lit(_HISTORY).alias("kind"))
    first = turns.where(F.col("role") == SYSTEM).groupBy("conv_id").agg(F.min("place").alias("place"))
    last = turns.groupBy(F.col("conv_id").alias("id")).agg(F.max("part").alias("last"))
    system = turns.join(first.withColumnRenamed("conv_id", "id"), "place").drop("id").join(last, F.col("conv_id").eqNullSafe(F.col("id")))
    system = system.where("part < last").withColumn("part", F.explode(F.sequence(F.col("part") + 1, "last")))
    system = system.select(*columns, F.lit(_SYSTEM).alias("kind"))
    # A system turn that each part begins with isn't history as well.
    previous = previous.join(first.select("place"), "place", "left_anti").select(*columns, "kind")
    return own.union(previous).union(system)


def _formatted(spark: SparkSession, chats: DataFrame, budget: int, history: int, tokens: Column | None) -> list[DataFrame]:
    """Windows of the ordinary conversations, and those of the long ones."""
    text = F.coalesce("text", F.lit(""))
    turns = chats.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        ((estimated_tokens(text) if tokens is None else tokens) + MARK_TOKENS).cast("long").alias("tokens"),
    )
    long = chats.groupBy(F.col("conv_id").alias("id")).count().where(F.col("count") > LONG_CONVERSATION).select("id")
    n = long.count()
    ordinary = turns
    parts = []
    if n:
        long = F.broadcast(long) if n <= MOST_SENT else long
        same = F.col("conv_id").eqNullSafe(F.col("id"))
        ordinary = turns.join(long, same, "left_anti")
        parts.append(_windows(_in_parts(spark, turns.join(long, same, "left_semi"), history), ["conv_id", "part"], budget, history))
    place = F.struct("turn", "role", "text").alias("place")
    ordinary = ordinary.select("conv_id", place, "role", "text", "tokens", F.lit(_OWN).alias("kind"))
    return [_windows(ordinary, ["conv_id"], budget, history), *parts]


def format_chats(
    spark: SparkSession, chats: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None
) -> DataFrame:
    """conv_id, part, window, text, targets and repeated_turns for each window of each conversation.

    ``chats`` has a row for each turn: conv_id, turn, role and text.  A window
    holds at most ``budget`` tokens, at most ``history`` of them repeated from
    the window before, unless one turn or the system turn alone is longer.
    ``tokens`` is an expression over ``chats`` for a turn's tokens; they are
    estimated without it.  ``targets`` are spans (start, end) of characters to
    learn, the texts of the assistant's turns.

    Turns go by ``turn``, NULL first; equal ones by role and text, and repeated
    rows all stay.  NULL texts and roles are empty.  Rows without a conv_id
    make one conversation.  Other columns are left out, and an empty table
    gives no windows.  Windows are numbered within a part and parts within the
    table; only conversations of over ``LONG_CONVERSATION`` turns have several.
    """
    first, *parts = _formatted(spark, chats, budget, history, tokens)
    columns = ["conv_id", "part", "window", "text", "targets", "repeated_turns"]
    found = first.withColumn("part", F.lit(0).cast("long")).select(*columns)
    for windows in parts:
        found = found.union(windows.select(*columns))
    return found


def _read(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold: its turns as they were, and the text to learn."""
    pieces = F.split("text", rf"<\|(?:start|text|end)\|>")
    turn = lambda i: F.concat(unescaped(F.get("pieces", 3 * i + 1)), F.lit("\n"), unescaped(F.get("pieces", 3 * i + 2)), F.lit("\n"))
    target = lambda t: unescaped(F.substr(F.col("text"), t["start"] + 1, t["end"] - t["start"]))
    order = [c for c in ("part", "window") if c in windows.columns]
    read = windows.withColumn("pieces", pieces).withColumn("n", F.floor(F.size("pieces") / 3)).select(
        "conv_id",
        (F.col("n") - F.col("repeated_turns")).alias("n"),
        F.char_length("text").alias("chars"),
        F.struct(
            *order,
            F.array_join(F.transform(F.sequence(F.col("repeated_turns").cast("long"), F.col("n") - 1), turn), "").alias("turns"),
            F.array_join(F.transform("targets", target), "").alias("learned"),
        ).alias("read"),
    )
    return read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("read")).alias("read")
    ).select("conv_id", "n_turns", F.array_join("read.turns", "").alias("turns"), F.array_join("read.learned", "").alias("learned"), "formatted_chars")


def chat_digests(spark: SparkSession, chats: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Digests of each conversation's turns and of the text to learn, both read back from its formatted windows.

    conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by
    a line end), loss_chars, loss_sha256 and formatted_chars.  A conversation's
    text is put together in one row for it.
    """
    found = [_read(w) for w in _formatted(spark, chats, budget, history, None)]
    digests = [
        r.select(
            "conv_id",
            "n_turns",
            F.sha2("turns", 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
        for r in found
    ]
    return digests[0] if len(digests) == 1 else digests[0].union(digests[1])
