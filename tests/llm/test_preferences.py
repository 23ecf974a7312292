"""Tests for preference pair formatting. All chat turns here are synthetic test data."""

import random
import re
from itertools import groupby

import pytest

from herdline.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_combined_preferences,
)
from herdline.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

SHORT_TEMPLATE = ChatTemplate(
    start="<",
    after_role=":",
    end=">",
    separator=" ",
    trained_role="a",
    unknown_role="?",
)


def turns(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


def brute_force_preference_row(conv_id, chosen, rejected):
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    parts = [chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]]
    texts = ["".join(f"<{role}:{text}> " for role, text in part) for part in parts]
    masks = [
        "".join(
            "000" + "01"[role == "a"] * (len(text) + 1) + "0" for role, text in part
        )
        for part in parts[1:]
    ]
    if not chosen or not rejected:
        status = "unpaired"
    else:
        status = (
            "identical"
            if chosen == rejected
            else "ok" if all("1" in mask for mask in masks) else "no_reply"
        )
    return conv_id, 0, status, prefix_len, *texts, *masks


def test_formats_pair_with_default_template(spark):
    prompt = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    side_dfs = [
        turns(spark, [*prompt, (1, 2, "assistant", answer)]) for answer in ("4", "22")
    ]
    (row,) = format_preferences(*side_dfs).collect()
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.chosen == "<|im_start|>assistant\n4<|im_end|>\n"
    assert row.rejected == "<|im_start|>assistant\n22<|im_end|>\n"
    assert (row.chosen_mask, row.rejected_mask) == (
        "0" * 22 + "1" * 11 + "0",
        "0" * 22 + "1" * 12 + "0",
    )


def reassemble_parts(parts):
    for conv_id, rows in groupby(sorted(parts), key=lambda row: row.conv_id):
        _, part_numbers, statuses, prompt_turn_counts, *texts = zip(*rows)
        assert (
            part_numbers == tuple(range(len(part_numbers))) and len(set(statuses)) == 1
        )
        yield conv_id, 0, statuses[0], sum(prompt_turn_counts), *map("".join, texts)


@pytest.mark.parametrize("part_turns", [2048, 2])
def test_matches_brute_force(spark, many_partitions, part_turns):
    rng = random.Random(1)

    def generate_turns():
        return [
            (rng.choice("ua"), rng.choice(["yes", "né😀", "", "> <a:forged"]))
            for _ in range(rng.randint(0, 3))
        ]

    prefixes = {conv_id: generate_turns() for conv_id in range(400)}
    pairs = {
        conv_id: (prefix + generate_turns(), prefix + generate_turns())
        for conv_id, prefix in prefixes.items()
    }
    pairs[400] = tuple(
        [("u", "hi")] * 5000 + [("a", letter * 10**6)] for letter in "xy"
    )
    side_dfs = []
    for side, step in enumerate([1, 10]):
        rows = [
            (conv_id, step * i, *turn)
            for conv_id, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        side_dfs.append(
            with_conflicting_columns(
                turns(spark, rng.sample(rows + rows[:50], len(rows) + 50))
            )
        )
    expected = [
        brute_force_preference_row(conv_id, *pair)
        for conv_id, pair in pairs.items()
        if any(pair)
    ]
    assert {row[2] for row in expected} == {"ok", "identical", "no_reply", "unpaired"}
    parts = format_preferences(
        *side_dfs, SHORT_TEMPLATE, part_turns=part_turns
    ).collect()
    assert max(row.n_prompt_turns for row in parts) == part_turns
    assert_same_rows(reassemble_parts(parts), expected)


def test_nulls_and_ties(spark):
    chosen = [
        (1, None, "a", "last"),
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
        (1, 1, None, None),
        (None, 0, "u", "stray"),
    ]
    rejected = [(1, 0, "u", "a"), (1, 1, "u", "b"), (1, 2, "?", ""), (1, 3, "a", None)]
    prompt = [("u", "a"), ("u", "b"), ("?", "")]
    expected = brute_force_preference_row(
        1, [*prompt, ("a", "last")], [*prompt, ("a", "")]
    )
    assert_same_rows(
        format_preferences(
            turns(spark, chosen), turns(spark, rejected), SHORT_TEMPLATE
        ),
        [expected],
    )


def test_formats_combined_chosen_and_rejected_table(spark):
    rows = [(1, side, 0, "u", "hi") for side in ("chosen", "rejected", "rejected")]
    rows += [(1, "chosen", 1, "a", "yes"), (1, "rejected", 1, "a", "no")]
    rows += [(1, None, 2, "a", "stray"), (2, "tie", 0, "u", "stray")]
    combined_df = table(
        spark,
        rows,
        "conv_id bigint, side string, turn bigint, role string, text string",
    )
    expected = brute_force_preference_row(
        1, [("u", "hi"), ("a", "yes")], [("u", "hi"), ("a", "no")]
    )
    assert_same_rows(
        format_combined_preferences(combined_df, SHORT_TEMPLATE), [expected]
    )


def test_empty_tables(spark):
    assert format_preferences(turns(spark, []), turns(spark, [])).count() == 0


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    conversations_df = read_table(spark, data_dir, "conversations")
    plan = physical_plan(format_preferences(conversations_df, conversations_df))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
