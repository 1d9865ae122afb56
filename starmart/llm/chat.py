"""Chat conversations as training text, one example per assistant turn.

A conversation is written once, with marks around its turns. Each assistant
turn becomes an example of its own: all preceding turns are its context, and only
its reply is trained on. Conversations store contexts as lengths of their text,
which keeps them proportional to the input; :func:`expand_examples` makes a
row of every example, with its context written out.

Users and other roles are written as ``[INST]role``, a line feed, the text and
``[/INST]``; assistants as the text and ``</s>``. Marks inside texts get a
backslash after their first character, which :func:`unescape` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_MARK = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without marks: one more backslash after the first character of whatever looks like one."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", r"$1$2$3")


def _escape_role(role: Column) -> Column:
    one_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    return escape(one_line)


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``examples``, an array in turn order
    of ``context_chars`` and ``reply``: the example's prompt is the first
    ``context_chars`` characters of ``formatted``, and its only trainable text is
    ``reply``, which follows there. Turns are ordered by ``turn``, NULL first, and ties
    by role and text. NULL roles and texts are empty; rows without ``conv_id``
    form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", empty("role").alias("role"), empty("text").alias("text"))
    reply = F.when(F.col("role") == ASSISTANT, escape(F.col("text")))
    other = F.concat(F.lit(OPEN), _escape_role(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(CLOSE))
    pieces = rows.withColumn("reply", reply).withColumn("piece", F.coalesce(F.concat("reply", F.lit(END)), other))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.char_length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = pieces.select(
        "conv_id", "piece", "reply", F.row_number().over(order).alias("at"), (before - F.char_length("piece")).alias("context_chars")
    )
    grouped = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "context_chars", "piece", "reply"))).alias("turns")
    )
    replies = F.filter("turns", lambda t: t["reply"].isNotNull())
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(replies, lambda t: F.struct(t["context_chars"].alias("context_chars"), t["reply"].alias("reply"))).alias("examples"),
    )


def _examples(conversations: DataFrame, *carried: str) -> DataFrame:
    """As :func:`expand_examples`, with further columns; a conversation without replies has one row without an example."""
    rows = conversations.select("conv_id", *carried, "formatted", F.posexplode_outer("examples").alias("example", "e"))
    chars = F.col("e.context_chars") + F.char_length("e.reply") + len(END)
    return rows.select("conv_id", *carried, "example", "e.*", F.substring("formatted", F.lit(1), chars.cast("int")).alias("text"))


def expand_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 0), ``context_chars``, ``reply`` and ``text``.

    ``text`` is what a model is trained on: all turns before the reply, which are
    its first ``context_chars`` characters, then the reply and its end mark.
    """
    return _examples(conversations).where("example IS NOT NULL")


def read_reply(text: Column, context_chars: Column) -> Column:
    """The trainable text of an example: what follows its context, without the end mark."""
    size = F.char_length(text) - context_chars - len(END)
    return unescape(F.substring(text, (context_chars + 1).cast("int"), size.cast("int")))


def _pieces(formatted: Column) -> Column:
    return F.array_remove(F.split(formatted, r"(?<=\[/INST\])|(?<=</s>)"), "")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of."""
    pieces = _pieces(formatted)
    role = lambda p: F.substring_index(F.substring(p, F.lit(len(OPEN) + 1), F.length(p)), "\n", 1)

    def parse(p: Column) -> Column:
        asked = p.startswith(OPEN)
        head = F.when(asked, F.instr(p, "\n")).otherwise(0)
        tail = F.when(asked, len(CLOSE)).otherwise(len(END))
        return F.struct(
            F.when(asked, _unescape_role(role(p))).otherwise(ASSISTANT).alias("role"),
            unescape(F.substring(p, head + 1, F.length(p) - head - tail)).alias("text"),
        )

    return F.transform(pieces, parse)


def digest(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reads turns and trainable text back from the result, as digests per conversation.

    Every assistant turn becomes a row with all turns before it; its reply is read from there.
    """
    made = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = {
        "n_turns": F.size("turns").cast("long"),
        "turns_sha256": F.sha2(F.array_join(lines, ""), 256),
        "formatted_chars": F.char_length("formatted").cast("long"),
    }
    examples = _examples(made.withColumns(whole), *whole)
    reply = F.struct("example", F.coalesce(read_reply(F.col("text"), F.col("context_chars")), F.lit("")).alias("reply"))
    read = examples.select("conv_id", *whole, reply.alias("read")).groupBy("conv_id", *whole).agg(
        F.array_join(F.sort_array(F.collect_list("read"))["reply"], "").alias("loss")
    )
    return read.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
