"""Test preference pair formatting against a reference renderer. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from orderlake.llm.preferences import ChatTemplate, format_preferences
from tests.building import frame
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import LONG_TEXT, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MAX_LONG = 2**63 - 1


def build_preference_pairs(
    spark, chosen: list[tuple], rejected: list[tuple], **options
):
    input_dfs = (
        with_clashing_columns(frame(spark, TURN_SCHEMA, rows))
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, **options)


def test_shared_prefix_is_rendered_once_as_prompt(spark):
    shared = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *shared,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Ok"),
        (1, 5, "assistant", "Bye"),
    ]
    rejected = [*shared, (1, 3, "assistant", "5"), (1, 4, "user", "Ok")]
    pairs = build_preference_pairs(
        spark, chosen, rejected, template=ChatTemplate("<", ">", "|")
    )
    assert rows_of(pairs) == [
        {
            "conv_id": 1,
            "part": 0,
            "fork_turn": 3,
            "usable": True,
            "prompt": "<user>Hi|<assistant>Hello|<user>2+2?|",
            "chosen": "<assistant>4 😀|<user>Ok|<assistant>Bye|",
            "rejected": "<assistant>5|<user>Ok|",
            "chosen_mask": [{"start": 11, "end": 15}, {"start": 35, "end": 39}],
            "rejected_mask": [{"start": 11, "end": 13}],
        }
    ]
    assert not any(
        keyword in get_physical_plan(pairs)
        for keyword in ("Python", "InArrow", "Pandas")
    )


def test_concatenated_parts_match_reference_for_edge_case_turns(spark):
    rng, chosen, rejected = Random(4), [], []

    def generate_message() -> tuple:
        return rng.choice(["user", "assistant", None]), rng.choice(
            ["a", "é b", "", None]
        )

    lengths = {None: 3, 0: 300} | {i: rng.randint(1, 9) for i in range(1, 60)}
    for conv_id, length in lengths.items():
        for turn in [*range(length), *rng.choices([None, 0, -1], k=conv_id == 7)]:
            row = (conv_id, turn, *generate_message())
            chosen += [row] * rng.choice([1, 1, 2])
            mutations = [
                [],
                [(conv_id, turn, *generate_message())],
                [row, (conv_id, turn, *generate_message())],
            ]
            rejected += rng.choice(mutations) if rng.random() < 1 / length else [row]
    chosen += [
        (70, 0, "assistant", LONG_TEXT),
        (71, None, "user", "x"),
        (71, 5, "user", "y"),
    ]
    rejected += [(72, 0, "assistant", "alone"), (71, 5, "user", "y")]

    def get_turns(rows: list[tuple], conv_id: int) -> set[tuple]:
        conv_turns = (row[1:] for row in rows if row[0] == conv_id)
        return {
            (MAX_LONG if n is None else n, role or "unknown", text or "")
            for n, role, text in conv_turns
        }

    def render_turns(turns) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in sorted(turns)
        )

    parts = defaultdict(list)
    for row in rows_of(
        build_preference_pairs(spark, chosen, rejected, turns_per_part=4).orderBy(
            "part"
        )
    ):
        parts[row["conv_id"]].append(row)
    assert (
        set(parts) == {row[0] for row in chosen + rejected} - {None}
        and len(parts[0]) >= 75
    )
    for conv_id, rows in parts.items():
        turns_by_side = {
            "chosen": get_turns(chosen, conv_id),
            "rejected": get_turns(rejected, conv_id),
        }
        fork_turn = min(
            turns_by_side["chosen"] ^ turns_by_side["rejected"], default=[None]
        )[0]
        prompt = {
            turn
            for turn in turns_by_side["chosen"]
            if fork_turn is None or turn[0] < fork_turn
        }
        assert [row["part"] for row in rows] == list(range(len(rows)))
        assert all(
            (row["prompt"] + row["chosen"]).count("<|im_end|>") <= 8 for row in rows
        )
        assert "".join(row["prompt"] for row in rows) == render_turns(prompt)
        usable = True
        for side, turns in turns_by_side.items():
            assert "".join(row[side] for row in rows) == render_turns(turns - prompt)
            masked = [
                row[side][slice(*span.values())]
                for row in rows
                for span in row[f"{side}_mask"]
            ]
            replies = [
                text for _, role, text in sorted(turns - prompt) if role == "assistant"
            ]
            assert masked == [f"{text}<|im_end|>\n" for text in replies]
            usable &= bool(replies)
        assert {(row["fork_turn"], row["usable"]) for row in rows} == {
            (fork_turn, usable)
        }


@pytest.mark.usefixtures("as_if_large")
def test_splits_skewed_turn_number_without_dropping_rows(spark):
    tied_turns = [(1, 0, "user", f"{number} ") for number in range(1_000)]
    pairs = build_preference_pairs(
        spark,
        tied_turns,
        tied_turns,
        template=ChatTemplate("", " ", ""),
        turns_per_part=50,
    )
    numbers = [row["prompt"].split()[1::2] for row in rows_of(pairs)]
    assert max(map(len, numbers)) < 100
    assert sorted(int(number) for part in numbers for number in part) == list(
        range(1_000)
    )


def test_short_conversation_with_sparse_turn_numbers_returns_one_row(spark):
    shared = [
        (1, -5_000, "user", "a"),
        (1, 1_023, "assistant", "b"),
        (1, 2**40, "user", "c"),
    ]
    chosen, rejected = ([*shared, (1, None, "assistant", text)] for text in "de")
    (pair,) = rows_of(
        build_preference_pairs(
            spark, chosen, rejected, template=ChatTemplate("", ":", ";")
        )
    )
    assert (pair["part"], pair["usable"], pair["prompt"]) == (
        0,
        True,
        "user:a;assistant:b;user:c;",
    )
    assert (pair["chosen"], pair["rejected"]) == ("assistant:d;", "assistant:e;")


@pytest.mark.usefixtures("as_if_large")
def test_long_conversation_has_single_fork_turn_and_ordered_parts(spark):
    chosen = [(1, 1_000 * number, "assistant", str(number)) for number in range(400)]
    rejected = [*chosen[:250], (1, 250_000, "assistant", "wrong"), *chosen[251:]]
    pairs = build_preference_pairs(
        spark, chosen, rejected, template=ChatTemplate("", " ", ""), turns_per_part=8
    )
    parts = rows_of(pairs.orderBy("part"))
    assert [row["part"] for row in parts] == list(range(400))
    assert {(row["fork_turn"], row["usable"]) for row in parts} == {(250_000, True)}
    rendered = [f"assistant {number}" for number in range(400)]
    assert [row["prompt"] for row in parts] == rendered[:250] + [""] * 150
    assert [row["chosen"] for row in parts] == [""] * 250 + rendered[250:]


def test_empty_input_returns_no_pairs(spark):
    assert build_preference_pairs(spark, [], []).collect() == []
