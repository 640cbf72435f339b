"""Chat formatting in budgeted windows that begin and end at turns.

Prefix sums of turn tokens place every turn, and a turn's place alone decides
its window, so long conversations are cut in parallel.  Each window starts with
the conversation's system turn and repeats a limited history before its own
turns.  The loss mask covers the assistant texts of the own turns only, so a
repeated answer is never trained on twice.

Template: ``[SYS]text[/SYS]``, ``[INST]text[/INST]`` for the user, ``<s>text</s>``
for the assistant and ``[ROLE]role[TURN]text[/TURN]`` for anyone else.  Where a
text itself holds such a control string, a backslash after its first character
parts it; reading back removes one backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
TURN_TOKENS = 4  # what the marks around a turn cost
BLOCK_TURNS = 256
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_CONTROL = r"(/?(?:s>|SYS\]|INST\]|ROLE\]|TURN\]))"
_TURN_STARTS = r"(?=<s>|\[SYS\]|\[INST\]|\[ROLE\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1$2")


def token_estimate(text: Column) -> Column:
    """Tokens of a text: letters in fives, digits in threes, other marks singly."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def _rendered() -> tuple[Column, Column]:
    """A turn in the template, and how many characters stand before its text."""
    role, text = F.col("role"), escaped(F.col("text"))
    whole = F.concat(F.lit("[ROLE]"), escaped(role), F.lit("[TURN]"), text, F.lit("[/TURN]"))
    before = F.length(escaped(role)) + len("[ROLE][TURN]")
    for name, (start, end) in MARKS.items():
        whole = F.when(role == name, F.concat(F.lit(start), text, F.lit(end))).otherwise(whole)
        before = F.when(role == name, len(start)).otherwise(before)
    return whole, before


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``number`` (from 1) and ``start`` (tokens before the turn) within the conversation.

    Sums run inside blocks of turn numbers first and then over the blocks, so
    one long conversation is spread over many tasks.
    """
    order = ("turn", "role", "text")
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    turns = turns.withColumns({"number": F.count(F.lit(1)).over(inside), "end": F.sum("tokens").over(inside)})
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
    blocks = blocks.select(
        F.col("conv_id").alias("c"),
        F.col("block").alias("b"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
    )
    joined = turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
    return joined.withColumns(
        {"number": F.col("number") + F.col("n_before"), "start": F.col("sum_before") + F.col("end") - F.col("tokens")}
    ).drop("c", "b", "n_before", "sum_before", "end", "block")


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of ``conversations(conv_id, turn, role, text)``; other columns are ignored.

    Returns ``conv_id``, ``window`` (rises within the conversation), ``formatted``,
    ``loss_spans`` (start from 0 and length in characters) and ``n_repeated``, the
    number of turns at the front that an earlier window already had.  A window
    has at most ``budget`` tokens unless the system turn or a single turn takes
    more.  Null roles and texts count as empty, null turn numbers come first,
    and equal turn numbers are ordered by role and text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text")
    )
    turns = _placed(turns.withColumn("tokens", token_estimate(F.col("text")) + TURN_TOKENS))
    whole, before = _rendered()
    turns = turns.withColumns({"whole": whole, "before": before})
    turns = turns.withColumn("is_system", (F.col("number") == 1) & (F.col("role") == "system"))
    system = turns.filter("is_system").select(F.col("conv_id").alias("c"), F.col("whole").alias("system"), F.col("tokens").alias("system_tokens"))
    turns = turns.join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c").na.fill({"system": "", "system_tokens": 0})
    # Turns that start in the same stride share a window, one longer than a
    # stride has its own; so no window outgrows two strides.
    stride = F.greatest((budget - history - F.col("system_tokens")) / 2, F.lit(1.0))
    place = F.when(F.col("is_system"), 0).otherwise(F.col("start") - F.col("system_tokens"))
    alone = (F.col("tokens") > stride) & ~F.col("is_system")
    turns = turns.withColumn("place", place).withColumn("window", 2 * F.floor(F.col("place") / stride) + alone.cast("long"))
    turn = F.struct("number", "whole", "before", F.length(escaped(F.col("text"))).alias("chars"), (F.col("role") == "assistant").alias("target"))
    windows = turns.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("own"), F.min("place").alias("first"), F.min("number").alias("first_number"), F.first("system").alias("system")
    )
    # A repeated turn starts at most `history` tokens before the window.
    reach = windows.filter("first_number > 1").select(
        F.col("conv_id").alias("c"), F.col("window").alias("w"), "first", F.explode(F.array(F.floor(F.col("first") / history), F.floor(F.col("first") / history) - 1)).alias("slot")
    )
    repeated = (
        turns.filter("not is_system")
        .join(reach, F.col("conv_id").eqNullSafe(F.col("c")) & (F.floor(F.col("place") / history) == F.col("slot")) & (F.col("place") < F.col("first")) & (F.col("place") >= F.col("first") - history))
        .groupBy("c", "w")
        .agg(F.array_sort(F.collect_list(F.struct("number", "whole"))).alias("history"))
    )
    windows = windows.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("window") == F.col("w")), "left")
    texts = lambda turns: F.array_join(F.transform(turns, lambda t: t["whole"]), "")
    keeps_system = (F.col("first_number") > 1) & (F.col("system") != "")
    windows = windows.withColumn("front", F.concat(F.when(keeps_system, F.col("system")).otherwise(""), F.coalesce(texts("history"), F.lit(""))))
    earlier = lambda i: F.aggregate(F.slice("own", 1, i), F.length("front"), lambda n, t: n + F.length(t["whole"]))
    spans = F.transform("own", lambda t, i: F.struct(t["target"].alias("target"), (earlier(i) + t["before"]).alias("start"), t["chars"].alias("length")))
    return windows.select(
        "conv_id",
        "window",
        F.concat("front", texts("own")).alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["target"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"),
        (keeps_system.cast("int") + F.coalesce(F.size("history"), F.lit(0))).alias("n_repeated"),
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted window as ``array<struct<role, text>>``."""

    def parsed(turn: Column) -> Column:
        inner = lambda start, end: F.substring(turn, F.lit(len(start) + 1), F.length(turn) - len(start) - len(end))
        body = inner("[ROLE]", "[/TURN]")
        role = F.substring_index(body, "[TURN]", 1)
        text = F.substring(body, F.length(role) + len("[TURN]") + 1, F.length(body))
        for name, (start, end) in MARKS.items():
            role = F.when(turn.startswith(start), name).otherwise(role)
            text = F.when(turn.startswith(start), inner(start, end)).otherwise(text)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.split(formatted, _TURN_STARTS), parsed)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the windows back and digest each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256``, ``loss_chars``,
    ``loss_sha256``, ``formatted_chars`` and ``n_windows``.  A digest covers a
    whole conversation, so this last step brings one conversation's text
    together; the formatting before it does not.
    """
    windows = format_windows(conversations)
    own = F.expr("slice(turns, n_repeated + 1, size(turns))")
    read_back = windows.withColumn("turns", read_turns()).withColumn("own", own)
    read_back = read_back.select(
        "conv_id",
        "window",
        F.size("own").cast("long").alias("n"),
        F.length("formatted").cast("long").alias("chars"),
        F.array_join(F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "").alias("loss"),
    )
    whole = read_back.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
        F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    joined = lambda part: F.array_join(F.transform("parts", lambda p: p[part]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
