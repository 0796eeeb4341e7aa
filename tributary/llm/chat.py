"""Chat formatting: conversations become one training text with loss flags.

A :class:`Template` states the marks around a turn, the roles whose text is
learned, and which role may follow which.  Marks that occur inside a message
are escaped so that a reader can tell them from real ones and restore the
message exactly.  All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written.

    A turn is ``begin role middle text end``.  ``reserved`` lists further
    strings that tokenizers treat as control tokens.  ``order`` maps each
    state, starting with ``start``, to the roles that may come next; a role
    is the next state.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _marks(self, slash: str) -> str:
        """A mark's first character, backslashes, and the rest of the mark."""
        marks = sorted({self.begin, self.middle, self.end, *self.reserved})
        first = "".join(sorted({re.escape(m[0]) for m in marks}))
        return f"([{first}]){slash}(\\\\*)({'|'.join(re.escape(m[1:]) for m in marks)})"

    def escape(self, text: Column) -> Column:
        """Put one more backslash behind the first character of every mark."""
        return F.regexp_replace(text, self._marks(""), r"$1$2\\$3")

    def unescape(self, text: Column) -> Column:
        """Take one backslash away again."""
        return F.regexp_replace(text, self._marks(r"\\"), "$1$2$3")


def format_chats(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: ``segments``, ``formatted`` and ``valid``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``segments``
    are the pieces of the text in order, each with ``loss``, true for what the
    model shall learn to write; ``formatted`` is all of them in one string.
    ``valid`` tells whether the roles follow the template's order; other
    conversations are formatted all the same.  Turns with equal numbers are
    ordered by role and text; null roles and texts count as empty.
    """
    turns = rows.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.begin), template.escape(t["role"]), F.lit(template.middle)), no),
        piece(template.escape(t["text"]), t["role"].isin(*template.learned)),
        piece(F.lit(template.end), no))))
    steps = [f"{state}>{role}" for state, roles in template.order.items() for role in roles]
    last = F.aggregate("turns", F.lit("start"), lambda state, t: F.when(
        F.concat(state, F.lit(">"), t["role"]).isin(*steps), t["role"]).otherwise(F.lit("")))
    return (chats.select("conv_id", segments.alias("segments"), (last != "").alias("valid"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The ``role`` and ``text`` of every turn, read back from a formatted conversation."""
    def turn(written: Column) -> Column:
        role = F.substring_index(written, template.middle, 1)
        text = F.substring_index(F.substr(written, F.length(role) + len(template.middle) + 1), template.end, 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    parts = F.split(formatted, re.escape(template.begin))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def chat_digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations and fingerprint what can be read back from the result.

    Digests of the turns and of the learned text let a data set be compared
    with its source without keeping either.
    """
    chats = format_chats(rows, template).withColumn("turns", read_turns(F.col("formatted"), template)).withColumn(
        "learned", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                            lambda s: template.unescape(s["text"])), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
