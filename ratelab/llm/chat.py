"""Chat formatting: conversations as one training string each, with a loss mask.

The rows of a conversation are sorted by turn (ties by role and text), neighbours with
the same role are merged into one block, and the blocks are joined:

    [INST]user[/INST]a question<s>and another</s>[INST]assistant[/INST]an answer</s>

``[INST]`` and ``[/INST]`` enclose the role, ``<s>`` divides the messages of a block and
``</s>`` ends it. Where a text or role holds one of these strings, a backslash goes in
after its first character (``[\\INST]``), and one more where backslashes stand there
already; taking one away again restores the text exactly.

The mask is kept as the parts the string is made of, each with a flag that says whether
the loss counts it: the assistants' messages do, control strings never.

A null text or role counts as empty. A conversation of many rows becomes one long row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, ROLE_END, NEXT, END = "[INST]", "[/INST]", "<s>", "</s>"
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?s>)"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, parts`` from rows ``conv_id, turn, role, text``.

    ``parts`` is an array of ``(text, in_loss)`` whose texts joined are ``formatted``.
    """
    row = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda k: (k == 0) | (F.get("turns", k).role != F.get("turns", k - 1).role),
    )
    begun = sorted_turns.withColumn("begins", begins)

    def part(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def block(begin: Column, k: Column) -> Column:
        size = F.coalesce(F.get("begins", k + 1), F.size("turns")) - begin
        merged = F.slice("turns", begin + 1, size)
        role = F.get("turns", begin).role
        head = part(F.concat(F.lit(ROLE), escape(role), F.lit(ROLE_END)), F.lit(False))
        messages = F.transform(
            merged,
            lambda turn, at: F.array(
                part(F.when(at == 0, "").otherwise(NEXT), F.lit(False)), part(escape(turn.text), role == LEARNT_ROLE)
            ),
        )
        return F.concat(F.array(head), F.flatten(messages), F.array(part(F.lit(END), F.lit(False))))

    parts = begun.select("conv_id", F.flatten(F.transform("begins", block)).alias("parts"))
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The original ``(role, text)`` rows in order, from a formatted string."""
    blocks = F.array_remove(F.split(formatted, END), "")

    def rows(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(ROLE) + 1, 1 << 30), ROLE_END, 1)
        texts = F.split(F.regexp_extract(block, r"(?s)^\[INST\].*?\[/INST\](.*)$", 1), NEXT)
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, rows))


def read_loss(parts: Column) -> Column:
    """All text that the loss counts, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p.in_loss), lambda p: unescape(p.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads the result back into counts and digests that show nothing was lost."""
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("parts")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
