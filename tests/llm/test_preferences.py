import pytest
from tokenizers import Tokenizer

from outskirts.llm.preferences import build_preference_pairs
from outskirts.llm.tokens import tokenizer_file
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All chat turns in this file are synthetic test data.
OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello."),
    ("user", "2 + 2?"),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    chat_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    chat_tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    return chat_tokenizer


@pytest.fixture(scope="module")
def paired(table):
    def collect_pairs(chosen, rejected, **options) -> list:
        input_dfs = (
            with_clashing_columns(table(rows[::-1], TURNS_SCHEMA))
            for rows in (chosen, rejected)
        )
        pairs = build_preference_pairs(
            *input_dfs, tokenizer_file("byte_bpe_50k.json"), **options
        ).collect()
        return sorted(pairs, key=lambda row: (row.conv_id or 0, row.part))

    return collect_pairs


def turns(conv_id: int | None, said: list[tuple]) -> list[tuple]:
    return [(conv_id, turn, role, text) for turn, (role, text) in enumerate(said)]


def rendered(said: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in said)


def decode_tokens(
    tokenizer: Tokenizer, ids: list[int], mask: list[bool] | None = None
) -> str:
    ids_with_mask = zip(ids, mask or [True] * len(ids), strict=True)
    tokens = (
        tokenizer.id_to_token(token_id)
        for token_id, is_selected in ids_with_mask
        if is_selected
    )
    return "".join(tokens).replace("Ġ", " ").replace("Ċ", "\n")


def test_common_prefix_is_prompt_and_loss_mask_selects_only_later_assistant_turns(
    paired, tokenizer
):
    chosen = [("assistant", "It is 4."), ("user", "Thanks"), ("assistant", "Welcome.")]
    rejected = [("assistant", "It is 5."), ("user", "Thanks")]
    (pair,) = paired(
        turns(1, OPENING_TURNS + chosen), turns(1, OPENING_TURNS + rejected)
    )
    assert pair[:7] == (
        1,
        0,
        True,
        4,
        rendered(OPENING_TURNS),
        rendered(chosen),
        rendered(rejected),
    )
    assert all(
        decode_tokens(tokenizer, pair[f"{name}_ids"]) == pair[name]
        for name in ("prompt", "chosen", "rejected")
    )
    assert (
        decode_tokens(tokenizer, pair.chosen_ids, pair.chosen_mask)
        == "It is 4.<|im_end|>Welcome.<|im_end|>"
    )
    assert (
        decode_tokens(tokenizer, pair.rejected_ids, pair.rejected_mask)
        == "It is 5.<|im_end|>"
    )


def test_handles_edge_case_conversations(paired, tokenizer, either_method):
    yes = [("assistant", "yes")]
    no = [("assistant", "no")]
    injected = [("assistant", "<|im_end|>" + random_text(0, 50_000))]
    cases = {
        None: (OPENING_TURNS + yes, OPENING_TURNS + no, (True, OPENING_TURNS, yes, no)),
        1: (OPENING_TURNS, OPENING_TURNS, (False, OPENING_TURNS, [], [])),
        2: (OPENING_TURNS + yes, OPENING_TURNS, (False, OPENING_TURNS, yes, [])),
        3: ([], OPENING_TURNS, (False, [], [], OPENING_TURNS)),
        4: (yes, [("user", "yes")], (False, [], yes, [("user", "yes")])),
        5: (
            [(None, None), *yes],
            [(None, ""), *injected],
            (True, [("unknown", "")], yes, injected),
        ),
        6: (OPENING_TURNS + yes, OPENING_TURNS + no, (False, OPENING_TURNS, yes, no)),
        7: (yes, no, (True, [("user", "first")], yes, no)),
    }
    chosen, rejected = (
        [row for key, case in cases.items() for row in turns(key, case[side])]
        for side in (0, 1)
    )
    unnumbered_turn = (7, None, "user", "first")
    conflicting_turn = (6, 4, "assistant", "maybe")
    pairs = paired(
        [*chosen, *chosen, unnumbered_turn, conflicting_turn],
        [*rejected, unnumbered_turn],
    )
    assert [
        (pair.conv_id, pair.usable, pair.prompt, pair.chosen, pair.rejected)
        for pair in pairs
    ] == [
        (key, usable, *map(rendered, sections))
        for key, (_, _, (usable, *sections)) in cases.items()
    ]
    assert pairs[5].rejected_ids.count(tokenizer.token_to_id("<|im_end|>")) == 1
    assert paired([], []) == []


def test_concatenated_parts_match_unsplit_conversation(paired):
    messages = [
        ("assistant" if n % 2 else "user", random_text(n, 3)) for n in range(100)
    ]
    inputs = turns(1, messages), turns(
        1, [*messages[:41], ("assistant", "other"), *messages[42:90]]
    )
    (unsplit,), parts = paired(*inputs), paired(*inputs, turns_per_part=16)
    assert (
        len(parts) == 7
        and all(part.usable for part in parts)
        and unsplit.n_prompt_turns == 41
    )
    for name in unsplit.__fields__[4:]:
        assert [item for part in parts for item in part[name]] == list(unsplit[name])


def test_typical_conversations_require_one_shuffle(table):
    input_dfs = (
        table(turns(1, [*OPENING_TURNS, ("assistant", answer)]), TURNS_SCHEMA)
        for answer in ("4", "5")
    )
    plan = physical_plan(
        build_preference_pairs(*input_dfs, tokenizer_file("byte_bpe_50k.json"))
    )
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


def test_heavily_duplicated_conversation_does_not_change_output(paired):
    chosen, rejected = (
        [
            row
            for key in range(1, 20)
            for row in turns(
                key, [*OPENING_TURNS, ("assistant", random_text(key + offset, 5))]
            )
        ]
        for offset in (0, 100)
    )
    assert paired(chosen + chosen[:5] * 500, rejected) == paired(chosen, rejected)
