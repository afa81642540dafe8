"""Format chat turns as training text with a loss mask, using only native Spark expressions."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import let, or_empty, prefix_scan


@dataclass(frozen=True)
class ChatTemplate:
    """The message format: ``start``, role, ``separator``, the texts delimited by ``joiner``, and ``end``.

    Roles and texts are escaped so that they cannot inject these markers or the ``reserved`` strings: a backslash is
    inserted after the first character of each occurrence, and literal backslashes are doubled.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    joiner: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters at least, and no backslash."
            )
        for i, control in enumerate(controls):
            others = controls[:i] + controls[i + 1 :]
            if any(control[0] in other[1:] for other in controls) or any(
                o.startswith(control) for o in others
            ):
                raise ValueError(
                    f"{control!r} can overlap a control string, so texts could not be read back."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.joiner, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a complete formatted conversation into ``(role, text)`` turns, splitting any merged turns."""

        def parse_message(parts: Column) -> Column:
            role = self.unescape(parts[0]).alias("role")
            texts = F.split(parts[1], re.escape(self.joiner))
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        messages = F.regexp_extract_all(
            formatted,
            F.lit(f"(?s){re.escape(self.start)}(.*?){re.escape(self.end)}"),
            1,
        )
        return F.flatten(
            F.transform(
                messages,
                lambda body: let(
                    F.split(body, re.escape(self.separator)), parse_message
                ),
            )
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, concatenated and unescaped."""
        masked = F.transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(masked, ""))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, segment, n_messages, text, loss_spans``.

    Consecutive turns with the same role are merged into one message. ``loss_spans`` holds the start and exclusive end,
    in code points, of each text from ``trained_roles``. With ``train_on_end`` it also covers their end markers.

    Each conversation produces one row per ``segment``, a range of ``turns_per_segment`` turn numbers, so a very long
    conversation is never collected in a single task. A message may span several segments and is counted in the one
    where it ends. Concatenating the segments in order gives the full conversation text.

    A null role or text is treated as empty. Turns with the same number, including duplicate rows, are all kept and
    ordered by role and text. Turns with a null number form a final, null segment, and turns with a null ``conv_id``
    form one separate conversation. Other columns are ignored.
    """
    # Struct equality is null-safe for fields, so null ids and segments need no special join condition.
    segment_key = F.struct(
        "conv_id", F.expr(f"turn div {int(turns_per_segment)}").alias("segment")
    ).alias("place")
    keyed_turns = turns.select(
        segment_key,
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    segments = (
        keyed_turns.groupBy("place")
        .agg(sorted_turns)
        .join(_find_segment_continuations(keyed_turns).hint("merge"), "place", "left")
    )
    merged = segments.fillna(False, ["runs_in", "runs_on"]).withColumn(
        "messages", _merge_turns(F.col("turns"))
    )

    def render_message(message: Column, i: Column) -> Column:
        has_start = (i > 0) | ~F.col("runs_in")
        has_end = (i < F.size("messages") - 1) | ~F.col("runs_on")
        return _render_message_parts(
            message, has_start, has_end, template, trained_roles, train_on_end
        )

    return merged.withColumn(
        "pieces", F.flatten(F.transform("messages", render_message))
    ).select(
        "place.conv_id",
        "place.segment",
        (F.size("messages") - F.col("runs_on").cast("long")).alias("n_messages"),
        F.array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def _find_segment_continuations(keyed_turns: DataFrame) -> DataFrame:
    """Find segments sharing a message with the previous (``runs_in``) or next (``runs_on``) one. Reads no text."""
    turn_role = F.struct("turn", "role")
    boundary_roles = keyed_turns.groupBy("place").agg(
        F.min(turn_role)["role"].alias("first"), F.max(turn_role)["role"].alias("last")
    )
    conversation_window = Window.partitionBy("place.conv_id").orderBy(
        F.col("place.segment").asc_nulls_last()
    )
    return boundary_roles.select(
        "place",
        (F.lag("last").over(conversation_window) == F.col("first")).alias("runs_in"),
        (F.lead("first").over(conversation_window) == F.col("last")).alias("runs_on"),
    ).filter("runs_in OR runs_on")


def _merge_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.get(messages, F.size(messages) - 1)
        extended = last.withField("texts", F.array_append(last["texts"], turn["text"]))
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        return F.when(
            last["role"] == turn["role"],
            F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(extended)),
        ).otherwise(F.concat(messages, F.array(new_message)))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_message_parts(
    message: Column,
    has_start: Column,
    has_end: Column,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    train_on_end: bool,
) -> Column:
    """Render the portion of a message within one segment as consecutive ``(text, trained)`` output parts."""
    trained = message["role"].isin(list(trained_roles))
    untrained = F.lit(False)
    header = F.concat(
        F.lit(template.start),
        template.escape(message["role"]),
        F.lit(template.separator),
    )

    def make_part(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def render_turn(text: Column, i: Column) -> Column:
        prefix = F.when((i == 0) & has_start, header).otherwise(template.joiner)
        return F.array(
            make_part(prefix, untrained), make_part(template.escape(text), trained)
        )

    end_marker = make_part(F.lit(template.end), trained if train_on_end else untrained)
    body = F.flatten(F.transform(message["texts"], render_turn))
    return F.concat(body, F.when(has_end, F.array(end_marker)).otherwise(F.array()))


def _compute_loss_spans(parts: Column) -> Column:
    def make_span(part: Column, end: Column) -> Column:
        return F.when(
            part["trained"],
            F.struct((end - F.length(part["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        F.transform(parts, lambda part: F.length(part["text"])), operator.add
    )
    return F.array_compact(F.zip_with(parts, end_offsets, make_span))
