"""Format preference pairs as a prompt and two masked completions, using only Spark built-ins.

Preference data usually contains two full conversations, one chosen and one rejected. For training,
their common prefix becomes a single prompt that is excluded from the loss. The loss is computed
only on assistant turns after the conversations diverge.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.texts import sanitize_text
from orderlake.operators.ordered import row_number, with_window_measures
from orderlake.operators.skew import salted_join
from orderlake.scratch import store

_SIDES = ("chosen", "rejected")
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered_turns = F.transform(
            turns, lambda turn: F.concat(self._header(turn), self._body(turn))
        )
        return F.array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: character spans of rendered ``trained_role`` texts and closings."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start:int,end:int>>")
        initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
        return F.aggregate(
            turns, initial_value, accumulate_spans, lambda acc: acc["spans"]
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation.

    ``fork_turn`` is the first turn number at which the roles or texts differ. Earlier turns form
    the ``prompt``; the rest form the ``chosen`` and ``rejected`` completions, even if later turns
    match again. ``chosen_mask`` and ``rejected_mask`` list the spans included in the loss, as
    zero-based, end-exclusive character offsets. A pair is ``usable`` if both masks are non-empty.

    Returns one row per ``conv_id`` and zero-based ``part``. A pair with at most ``turns_per_part``
    rows per side produces one row, regardless of turn numbering. Longer pairs are split into parts
    so that no task holds the whole conversation; concatenating the parts in order gives the full
    strings. Individual texts are never split.

    Identical conversations produce only a prompt, with a null ``fork_turn``. If one side is
    missing, the other becomes a completion with no prompt. Duplicate rows are removed. Distinct
    rows with the same turn number are all kept, ordered by role and text within a part. Null text
    is treated as empty, a null role becomes the template's ``missing_role``, and null turn numbers
    sort last. Rows with a null ``conv_id`` cannot be paired and are dropped. Other columns are
    ignored. Empty input produces no rows.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL))
    side_dfs = (
        turns.filter(F.col("conv_id").isNotNull()).select(
            "conv_id",
            turn_number.alias("turn"),
            F.coalesce("role", F.lit(template.missing_role)).alias("role"),
            sanitize_text().alias("text"),
            F.lit(side).alias("side"),
        )
        for side, turns in zip(_SIDES, (chosen, rejected))
    )
    turns = _with_part_key(DataFrame.union(*side_dfs), turns_per_part)
    long_summaries = _summarize_conversations(
        _aggregate_parts(turns.filter("is_long"), template)
    )
    parts = _aggregate_parts(turns, template).join(
        long_summaries, ["conv_id", "place"], "left"
    )
    summary = F.coalesce("whole", "facts")
    fork_turn = summary["fork_turn"]

    def is_prompt_turn(message: Column) -> Column:
        return fork_turn.isNull() | (message["turn"] < fork_turn)

    completions = {
        side: F.filter(side, lambda message: ~is_prompt_turn(message))
        for side in _SIDES
    }
    both_have_reply = operator.and_(
        *(summary[f"last_{side}"] >= fork_turn for side in _SIDES)
    )
    return parts.select(
        "conv_id",
        F.coalesce("part", F.lit(0)).alias("part"),
        fork_turn.alias("fork_turn"),
        F.coalesce(both_have_reply, F.lit(False)).alias("usable"),
        template.render(F.filter("chosen", is_prompt_turn)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in _SIDES),
    )


def _with_part_key(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the part key ``place``, whose fields are null unless the conversation is long.

    Long conversations are split into blocks by turn number. Blocks that are oversized because of
    duplicate turn numbers are split further by turn and hash bucket.
    """
    max_rows = 2 * turns_per_part
    long_convs = turns.groupBy("conv_id").count().filter(F.col("count") > max_rows)
    long_convs = store(
        long_convs.select("conv_id", F.lit(True).alias("is_long")), "long-conversations"
    )
    block = F.when(
        F.col("is_long"), F.call_function("div", "turn", F.lit(turns_per_part))
    )
    with_blocks = salted_join(turns, long_convs, ["conv_id"], "left").withColumn(
        "block", block
    )
    turn_counts = (
        with_blocks.filter("is_long").groupBy("conv_id", "block", "turn").count()
    )
    block_row_count = F.sum("count").over(Window.partitionBy("conv_id", "block"))
    n_slices = F.when(block_row_count > max_rows, F.ceil(F.col("count") / max_rows))
    skewed_turns = turn_counts.select(
        "conv_id", "turn", n_slices.alias("slices")
    ).dropna()
    with_slices = salted_join(
        with_blocks, store(skewed_turns, "crowded-turns"), ["conv_id", "turn"], "left"
    )
    part_key = F.struct(
        "block",
        F.when(F.col("slices").isNotNull(), F.col("turn")).alias("turn"),
        F.pmod(F.xxhash64("role", "text"), F.col("slices")).alias("slice"),
    )
    return with_slices.select(*turns.columns, "is_long", part_key.alias("place"))


def _aggregate_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each side's sorted, deduplicated turns per part.

    ``facts`` holds the part's fork turn and each side's last ``trained_role`` turn number.
    """
    message = F.struct("turn", "role", "text")
    is_trained_role = F.col("role") == template.trained_role
    agg_exprs = []
    for side in _SIDES:
        matches_side = F.col("side") == side
        agg_exprs.append(
            F.sort_array(F.collect_set(F.when(matches_side, message))).alias(side)
        )
        agg_exprs.append(
            F.max(F.when(matches_side & is_trained_role, F.col("turn"))).alias(
                f"last_{side}"
            )
        )

    def get_mismatched_turn(left: Column, right: Column) -> Column:
        return F.when(~left.eqNullSafe(right), F.least(left["turn"], right["turn"]))

    fork_turn = F.array_min(F.zip_with(*_SIDES, get_mismatched_turn)).alias("fork_turn")
    summary = F.struct(fork_turn, *(f"last_{side}" for side in _SIDES)).alias("facts")
    parts = turns.groupBy("conv_id", "place").agg(*agg_exprs)
    return parts.select("conv_id", "place", *_SIDES, summary)


def _summarize_conversations(parts: DataFrame) -> DataFrame:
    """Return each part's zero-based index and its conversation-level summary, ``whole``."""
    parts = store(parts.drop(*_SIDES), "conversation-parts")
    last_replies = (
        F.max(f"facts.last_{side}").alias(f"last_{side}") for side in _SIDES
    )
    summary = F.struct(
        F.min("facts.fork_turn").alias("fork_turn"), *last_replies
    ).alias("whole")
    conv_summaries = parts.groupBy("conv_id").agg(summary)
    joined = salted_join(parts.drop("facts"), conv_summaries, ["conv_id"])
    numbered = with_window_measures(joined, ["conv_id"], ["place"], part=row_number())
    return store(numbered.withColumn("part", F.col("part") - 1), "numbered-parts")
