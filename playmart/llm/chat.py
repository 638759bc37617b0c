"""Chat conversations as training text with a loss mask.

A ``Template`` declares how turns are marked, which roles are trained on and
which role may follow which.  A finite-state machine walks a conversation's
roles from ``start``; a step the template does not allow leads to ``error``,
which is never left.  Conversations in a wrong order are formatted like any
other and carry ``valid = false``, so no text is lost and callers decide.

Each turn becomes three segments: its opening marker, its text, its closing
marker.  Only texts of trained roles count for the loss.  Markers start with
``<``.  Inside texts and roles, ``<`` is written ``\\l`` and a backslash ``\\b``,
so no text can imitate a marker and the original comes back exactly.

Defined results: a null text or role is an empty one.  Turns are ordered by
turn number, then role and text; null numbers come last.  Repeated rows are
repeated turns.  Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``open`` and ``close`` surround a turn; ``{role}`` stands for its role.  ``follows`` maps a state to the roles that may come next."""

    open: str = "<|{role}|>"
    close: str = "<|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        before, role, after = self.open.partition("{role}")
        if not role or not after or not before.startswith("<") or not self.close.startswith("<"):
            raise ValueError("markers start with '<', and text follows {role} in the opening one")
        if "<" in before[1:] + after + self.close[1:]:
            raise ValueError("a marker holds one '<', at its start")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("|"), F.lit("\\p"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\p"), F.lit("|")))


def turn_order_state(roles: Column, template: Template) -> Column:
    """The state after the machine has read an array of roles."""
    steps = F.array(*[F.lit(f"{state}\n{role}") for state, roles_ in template.follows.items() for role in roles_])
    step = lambda state, role: F.when(F.array_contains(steps, F.concat(state, F.lit("\n"), role)), role).otherwise(F.lit("error"))
    return F.aggregate(roles, F.lit("start"), step)


def format_conversations(turns: DataFrame, template: Template = Template(), conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` (array of text, loss), ``formatted`` text and ``valid``."""
    empty = F.lit("")
    row = F.struct(
        F.col(turn_col).isNull().alias("late"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), empty).alias("role"), F.coalesce(F.col(text_col), empty).alias("text"),
    )
    grouped = turns.groupBy(F.col(conv_col)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    before, _, after = template.open.partition("{role}")

    def segments(t: Column) -> Column:
        loss = t["role"].isin(*template.trained) if template.trained else F.lit(False)
        segment = lambda text, counts: F.struct(text.alias("text"), counts.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(before), _escape_role(t["role"]), F.lit(after)), F.lit(False)),
            segment(escape(t["text"]), loss),
            segment(F.lit(template.close), F.lit(False)),
        )

    state = turn_order_state(F.col("turns.role"), template)
    made = grouped.select(
        conv_col, state.isin(*template.final).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments")
    )
    return made.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (array of role, text) that a formatted conversation holds."""
    before, _, after = template.open.partition("{role}")
    # Each '<' starts a marker: cut there and keep the pieces that open a turn.
    pieces = F.filter(F.split(formatted, "<"), lambda p: (p != "") & ~p.eqNullSafe(F.lit(template.close[1:])))
    body = lambda p: F.substring(p, len(before), F.length(p))
    return F.transform(
        pieces,
        lambda p: F.struct(
            _unescape_role(F.substring_index(body(p), after, 1)).alias("role"),
            unescape(F.substring(body(p), F.instr(body(p), after) + len(after), F.length(p))).alias("text"),
        ),
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as the conversation had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
