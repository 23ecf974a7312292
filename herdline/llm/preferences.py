"""Format chosen and rejected conversations as preference training examples using only native Spark SQL."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from herdline.llm.columns import column
from herdline.operators.ranking import rank_distinct_values
from herdline.runtime.hints import materialize_for_join

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``after_role``, text, ``end`` and ``separator``.

    The loss mask covers the text and the ``end`` marker of turns whose role is ``trained_role``.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.end + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn.text, suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Build the loss mask for the rendered turns: ``1`` for each code point to train on, ``0`` otherwise."""

        def mask_turn(turn: Column) -> Column:
            mask_bit = when(turn.role == self.trained_role, "1").otherwise("0")
            body = repeat(mask_bit, length(turn.text) + len(self.end))
            return concat(
                repeat(lit("0"), length(self._header(turn))),
                body,
                lit("0" * len(self.separator)),
            )

        return array_join(transform(turns, mask_turn), "")

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.start), turn.role, lit(self.after_role))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    part_turns: int = 2048,
) -> DataFrame:
    """Build one preference example per id from two DataFrames with ``turn``, ``role`` and ``text`` columns.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``, and its length is
    ``n_prompt_turns``. The remaining turns are rendered as ``chosen`` and ``rejected``, each with a ``_mask`` column
    of the same length. Masks are built from the turns, so template markers inside a text cannot misalign them.

    No pair is dropped. ``status`` is ``unpaired`` if a side has no turns, ``identical`` if both sides match,
    ``no_reply`` if a side has no trainable turn after the prompt, and ``ok`` otherwise.

    Turns are sorted by ``turn`` (nulls last), then by role and text, and are deduplicated. Null text is treated as
    empty, and a null role defaults to the template's ``unknown_role``. Rows with a null id belong to no conversation
    and are dropped. Text is never truncated, other columns are ignored, and empty inputs produce an empty result.

    An example is a single row with ``part`` 0 unless a side has more than ``part_turns`` turns, in which case it is
    split across several rows and tasks. Concatenate their texts and masks in ``part`` order to get the full example.
    Pairs are not keyed by content, so a prompt shared by many pairs does not cause data skew.
    """
    chosen_df, rejected_df = (
        df.select(
            column(id_column).alias("id"),
            lit(side).alias("side"),
            "turn",
            "role",
            "text",
        )
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    return format_combined_preferences(
        chosen_df.union(rejected_df), template, "id", part_turns
    ).withColumnRenamed("id", id_column)


def format_combined_preferences(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    part_turns: int = 2048,
) -> DataFrame:
    """Like ``format_preferences``, but for one DataFrame whose ``side`` column is ``chosen`` or ``rejected``.

    Turns with a null or unrecognized side are dropped. When both sides of a pair are co-located, they are aggregated
    into one row before the shuffle, so shuffle compression removes most of the duplicated prompt.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = df.select(column(id_column).alias("id"), "side", turn.alias("turn"))
    turns = turns.filter(col("id").isNotNull() & col("side").isin(*_SIDES))
    long_ids = materialize_for_join(
        turns.groupBy("id").count().filter(col("count") > part_turns)
    )
    examples = _render_examples(
        turns.join(long_ids, "id", "left_anti").withColumn("part", lit(0)),
        template,
        _add_single_part_stats,
    )
    if not long_ids.isEmpty():
        long_turns = _partition_turns(
            turns.join(long_ids, "id", "left_semi"), part_turns
        )
        examples = examples.union(
            _render_examples(long_turns, template, _add_cross_part_stats)
        )
    return examples.withColumnRenamed("id", id_column)


def _partition_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Deduplicate turns and assign each a ``part`` from its position in its side, using a distributed ranking."""
    ranked_desc = rank_distinct_values(turns.distinct(), ["id", "side"], "turn")
    turn_counts = materialize_for_join(
        ranked_desc.groupBy("id", "side").agg(F.max("rank").alias("turns"))
    )
    part = floor((col("turns") - col("rank")) / part_turns).cast("int")
    return ranked_desc.join(turn_counts, ["id", "side"]).withColumn("part", part)


def _add_single_part_stats(parts: DataFrame, **facts: Column) -> DataFrame:
    return parts.withColumns(facts)


def _add_cross_part_stats(parts: DataFrame, **facts: Column) -> DataFrame:
    min_stats = parts.groupBy("id").agg(
        *(F.min(expr).alias(name) for name, expr in facts.items())
    )
    return parts.join(materialize_for_join(min_stats), "id")


def _render_examples(
    turns: DataFrame, template: ChatTemplate, add_stats: Callable[..., DataFrame]
) -> DataFrame:
    """Aggregate and render each part. ``add_stats`` adds the per-example minimum of each expression to every part."""
    side_aggs = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in _SIDES
    )
    turns_match = zip_with(
        *_SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & left.text.eqNullSafe(right.text),
    )
    parts = (
        turns.groupBy("id", "part")
        .agg(*side_aggs)
        .withColumn("differs_at", array_position(turns_match, False))
    )
    has_mismatch = col("differs_at") > 0
    part = col("part")
    parts = add_stats(parts, parting=when(has_mismatch, part))

    prompt_length = (
        when(part > col("parting"), 0)
        .when(has_mismatch, col("differs_at") - 1)
        .otherwise(size("chosen"))
    )
    completions = {
        side: F.slice(side, col("n_prompt_turns") + 1, size(side)) for side in _SIDES
    }
    parts = add_stats(
        parts.withColumn("n_prompt_turns", prompt_length.cast("int")),
        **{f"no_{side}": size(side) == 0 for side in _SIDES},
        **{
            f"mute_{side}": ~array_contains(
                completions[side].role, template.trained_role
            )
            for side in _SIDES
        },
    )
    status = (
        when(col("no_chosen") | col("no_rejected"), "unpaired")
        .when(col("parting").isNull(), "identical")
        .when(col("mute_chosen") | col("mute_rejected"), "no_reply")
        .otherwise("ok")
    )
    return parts.select(
        "id",
        "part",
        status.alias("status"),
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, col("n_prompt_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in _SIDES),
    )
