"""Format conversations as training text with a loss mask.

A template states everything about the format as data: the control strings
around a turn, the roles a model learns to write, and the order in which roles
may speak, as a finite-state machine.  The machine runs over the roles of each
conversation and names the first turn out of order; the text comes out in
segments, each with a flag that says whether it counts for the loss.

Texts may hold control strings of their own.  They are escaped reversibly, so a
reader of the output can tell a text from the marks around it and gets every
turn back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.columns import let


@dataclass(frozen=True)
class ChatTemplate:
    """``before_role`` role ``before_text`` text ``after_text`` make a turn.

    ``opening`` (two characters or more) begins every control string, and no
    escaped text contains it.  ``order`` gives for each state the roles that
    may speak and the state that follows; a conversation begins in ``start``
    and is complete in one of the ``final`` states.
    """

    opening: str = "<|"
    before_role: str = "<|im_start|>"
    before_text: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    learned: Collection[str] = ("assistant",)
    start: str = "start"
    final: Collection[str] = ("answered",)
    order: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )

    def __post_init__(self):
        marks = (self.before_role, self.before_text, self.after_text)
        if len(self.opening) < 2 or not all(m.startswith(self.opening) for m in marks) or sum(a in b for a in marks for b in marks) > 3:
            raise ValueError("a template needs three control strings that begin with its opening, none within another")

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash inside each opening (``<|`` becomes ``<\\|``)."""
        first, rest = re.escape(self.opening[0]), re.escape(self.opening[1:])
        return F.regexp_replace(text, F.lit(rf"({first})(\\*{rest})"), F.lit(r"$1\\$2"))

    def unescape(self, text: Column) -> Column:
        first, rest = re.escape(self.opening[0]), re.escape(self.opening[1:])
        return F.regexp_replace(text, F.lit(rf"({first})\\(\\*{rest})"), F.lit("$1$2"))


CHAT = ChatTemplate()


def first_fault(roles: Column, template: ChatTemplate = CHAT) -> Column:
    """Number of the first turn that the template's order forbids, counted
    from 0; the number of turns if the conversation only lacks its end, and
    null if it is in order."""
    moves = F.create_map(*(F.lit(x) for state, after in template.order.items() for role, to in after.items() for x in (f"{state}\n{role}", to)))
    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("turn"), F.lit(None).cast("int").alias("fault"))

    def step(at, role):
        return let(
            F.try_element_at(moves, F.concat(at["state"], F.lit("\n"), role)),
            lambda to: F.struct(
                F.coalesce(to, at["state"]).alias("state"),
                (at["turn"] + 1).alias("turn"),
                F.coalesce(at["fault"], F.when(to.isNull(), at["turn"])).alias("fault"),
            ),
        )

    return F.aggregate(roles, begin, step, lambda at: F.coalesce(at["fault"], F.when(~at["state"].isin(*template.final), at["turn"])))


def segments(turns: Column, template: ChatTemplate = CHAT) -> Column:
    """The text of all ``turns`` (``role, text``) in pieces of ``text, loss``: marks and texts in turn."""

    def pieces(turn):
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        before = F.concat(F.lit(template.before_role), template.escape(turn["role"]), F.lit(template.before_text))
        return F.array(
            piece(before, F.lit(False)),
            piece(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
            piece(F.lit(template.after_text), F.lit(False)),
        )

    return F.flatten(F.transform(turns, pieces))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (``role, text``) of a formatted conversation, unescaped."""

    def turn(part):
        role = F.substring_index(part, template.before_text, 1)
        rest = F.length(role) + len(template.before_text)
        body = F.substring(part, rest + 1, F.length(part) - rest - len(template.after_text))
        return F.struct(template.unescape(role).alias("role"), template.unescape(body).alias("text"))

    parts = F.split(text, re.escape(template.before_role))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def formatted_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role,
    text``): ``conv_id``, ``segments`` and ``first_fault``.

    Conversations out of order are formatted too; drop them by
    ``first_fault``.  Turns stand in order of ``turn``, null first, and equal
    numbers in order of role and text, so repeated rows are repeated turns.  A
    null role or text is empty.  Rows with a null ``conv_id`` form one
    conversation.  A conversation becomes one row, like a document, so it has
    to fit a task; other columns are not read.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(filled)).alias("turns"))
    return chats.select("conv_id", segments(F.col("turns"), template).alias("segments"), first_fault(F.col("turns.role"), template).alias("first_fault"))
