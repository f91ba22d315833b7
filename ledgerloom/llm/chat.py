"""Rebuild conversations from their event logs and format them for training.

A log row is one event of a message: ``message`` begins it, ``delta`` appends
streamed text, ``edit`` replaces its text and ``regenerate`` drops it for a new
answer. Events are sorted by ``seq`` within their conversation and folded into
final messages, which are rendered with turn marks.

Inside texts and roles the control marks are escaped, so every mark in the
output is one that the format put there, and the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role is one line, so line breaks are written as ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``conv_id, seq, message, kind, role, text`` events into ``conv_id, message, role, text``.

    The text is that of the last ``message``, ``edit`` or ``regenerate`` event and all deltas after it. The role is
    the last one that an event names; null roles and texts count as empty. Events of one message with equal ``seq``
    follow each other by kind, role and text.
    """
    log = events.select("conv_id", "seq", "message", "kind", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    each = log.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("log"))
    begin = F.coalesce(F.array_max(F.transform(F.col("log"), lambda e, i: F.when(e["kind"] != "delta", i))), F.lit(0))
    last = each.withColumn("begin", begin)
    text = F.array_join(F.transform(F.expr("slice(log, begin + 1, size(log))"), lambda e: e["text"]), "")
    role = F.element_at(F.filter(F.concat(F.array(F.lit("")), F.transform("log", lambda e: e["role"])), lambda r: (r != "")), -1)
    named = F.exists("log", lambda e: e["role"] != "")
    return last.select("conv_id", "message", F.when(named, role).otherwise("").alias("role"), text.alias("text"))


def format_chats(events: DataFrame, trained: str = "assistant") -> DataFrame:
    """One training text for each conversation: ``conv_id, formatted, loss``.

    ``loss`` has an entry for each turn: the ``start`` of its trained text, counted in characters from the turn's
    first mark, and its ``length``, 0 for turns of other roles than ``trained``.
    """
    turn = F.struct("message", F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(f"{END}\n")).alias("shown"),
                    (F.length("role") + len(START) + 1).alias("start"), F.when(F.col("trains"), F.length("text")).otherwise(0).alias("length"))
    turns = (final_messages(events).withColumn("trains", F.col("role") == trained)
             .withColumns({"role": _escape_role(F.col("role")), "text": escape(F.col("text"))})
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return turns.select("conv_id", F.array_join("turns.shown", "").alias("formatted"),
                        F.transform("turns", lambda t: F.struct(t["start"], t["length"])).alias("loss"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (``role, text``) and ``trained``, the texts under the loss."""
    shown = formatted.select("conv_id", "formatted", "loss", F.split("formatted", r"(?=<\|im_start\|>)").alias("shown"))
    head = F.lit(len(START))

    def turn(shown: Column) -> Column:
        line = F.instr(shown, "\n")
        body = F.substr(shown, line + 1, F.length(shown) - line - len(END) - 1)
        return F.struct(_unescape_role(F.substr(shown, head + 1, line - head - 1)).alias("role"), unescape(body).alias("text"))

    spans = F.filter(F.arrays_zip("shown", "loss"), lambda t: t["loss"]["length"] > 0)
    return shown.select("conv_id", "formatted", "loss", F.transform("shown", turn).alias("turns"),
                        F.transform(spans, lambda t: unescape(F.substr(t["shown"], t["loss"]["start"] + 1, t["loss"]["length"]))).alias("trained"))
