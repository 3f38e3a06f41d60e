"""Formatting conversations as training windows of limited length.

A conversation is cut into spans of whole turns by prefix sums over its turns'
token counts. Each span becomes a window: the system turn, the last turns
before the span as context, and the span. Only assistant turns of the span are
targets, so every assistant turn is trained on once, however often it is
repeated as context.

A turn is written ``<s>role``, a line end, the text and ``</s>``. The same
strings inside roles and texts get a backslash after ``<``, as do those that
already have some, so formatting loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.textcols import word_count

START, END = "<s>", "</s>"

# Tokens of a window, and how many of them may repeat earlier turns.
BUDGET = 1024
HISTORY = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", r"<$1$2")


def _escape_role(role: Column) -> Column:
    """A role must stay on its line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    role = F.replace(unescape(role), F.lit("%0A"), F.lit("\n"))
    return F.replace(role, F.lit("%25"), F.lit("%"))


def format_chat(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                tokens: Column | None = None) -> DataFrame:
    """(conv_id, window, text, turns) for rows (conv_id, turn, role, text).

    ``turns`` in the result lists the turns of a window in order: ``index``
    within the conversation, ``start`` and ``length`` in characters of
    ``text``, ``repeated`` (seen in an earlier window) and ``target``, and
    where the turn's own text stands (``text_start``, ``text_length``), without
    its role and marks. The loss mask is these spans of all targets.

    Rows are ordered by turn, null first; ties by role and text, so repeated
    rows are turns of their own. Null roles and texts are empty; rows with a
    null conv_id form one conversation. A first turn with the role ``system``
    is in every window. ``tokens`` counts a turn's tokens (default: its words
    plus two). A window exceeds the budget only when the system turn and a
    single other turn do so by themselves. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (word_count(F.col("text")) + 2 if tokens is None else tokens).alias("tokens"))
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = talk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("index", F.row_number().over(talk)) \
        .withColumn("system", (F.col("index") == 1) & (F.col("role") == "system"))
    # What a span may hold. Turns above half of it stand alone, and the others
    # are cut where their prefix sum enters the next half, so no span exceeds it.
    rows = rows.withColumn("fixed", F.first(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(so_far)) \
        .withColumn("room", F.greatest(F.lit(2), F.lit(budget - history) - F.col("fixed")))
    half = F.floor(F.col("room") / 2)
    rows = (rows.withColumn("own", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
            .withColumn("end", F.sum("own").over(so_far))
            .withColumn("long", F.col("own") > half)
            .withColumn("part", F.floor((F.col("end") - 1) / half)))
    cut = (F.col("part") != F.lag("part").over(talk)) | F.col("long") | F.lag("long").over(talk)
    after_system = F.coalesce(F.lag("system").over(talk), F.lit(False))
    rows = rows.withColumn("window", F.sum(
        F.when(cut & ~after_system, 1).otherwise(0)).over(so_far))

    whole = Window.partitionBy("conv_id")
    span = Window.partitionBy("conv_id", "window")
    # The next window repeats the last turns of this one as far as its own turns leave room.
    following = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1)
    rows = rows.withColumn("stop", F.max("end").over(span)).withColumn("next", F.max("end").over(following))
    spare = F.lit(budget) - F.col("fixed") - (F.col("next") - F.col("stop"))
    context = F.col("next").isNotNull() & (
        F.col("stop") - F.col("end") + F.col("own") <= F.least(F.lit(history), spare))
    rows = rows.withColumn("last", F.max("window").over(whole)).withColumn(
        "windows", F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), "last"))
        .when(context, F.array("window", F.col("window") + 1)).otherwise(F.array("window")))
    placed = rows.select(
        "conv_id", "index", F.col("window").alias("first"), F.explode("windows").alias("window"),
        (F.col("role") == "assistant").alias("answer"),
        F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("said"))
    placed = placed.withColumn("piece", F.concat("head", "said", F.lit(END)))
    inside = Window.partitionBy("conv_id", "window").orderBy("index") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = F.col("window") != F.col("first")
    placed = placed.withColumn("start", F.sum(F.length("piece")).over(inside) - F.length("piece")).select(
        "conv_id", "window", F.struct(
            "index", "start", F.length("piece").alias("length"), repeated.alias("repeated"),
            (~repeated & F.col("answer")).alias("target"),
            (F.col("start") + F.length("head")).alias("text_start"),
            F.length("said").alias("text_length"), "piece").alias("turn"))
    return (placed.groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list("turn")).alias("all"))
            .select("conv_id", "window", F.array_join("all.piece", "").alias("text"),
                    F.transform("all", lambda t: t.dropFields("piece")).alias("turns")))


def read_chat(windows: DataFrame) -> DataFrame:
    """The turns (conv_id, index, role, text, target) that formatted windows hold, each once."""
    turns = windows.select("conv_id", "text", F.explode("turns").alias("at")).where("not at.repeated")

    def span(start: Column, length: Column) -> Column:
        return F.substring("text", (start + 1).cast("int"), length.cast("int"))

    at = F.col("at")
    head = at["text_start"] - at["start"] - len(START) - 1
    return turns.select(
        "conv_id", "at.index", _unescape_role(span(at["start"] + len(START), head)).alias("role"),
        unescape(span(at["text_start"], at["text_length"])).alias("text"), "at.target")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted windows hold.

    ``turns_sha256`` covers role, line end, text and line end of every turn, and
    ``loss_sha256`` the text under the loss mask, both as read back from the windows.
    """
    windows = format_chat(turns)
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"),
                                           F.count(F.lit(1)).alias("n_windows"))
    read = read_chat(windows).groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("index", "role", "text", "target"))).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]),
                                    lambda t: t["text"]), "")
    read = read.select("conv_id", "n_turns", F.sha2(told, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"),
                       F.sha2(loss, 256).alias("loss_sha256"))
    return read.alias("r").join(sizes.alias("s"), F.expr("r.conv_id <=> s.conv_id")).select(
        "r.*", "formatted_chars", "n_windows")
