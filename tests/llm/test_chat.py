"""Tests for chat templating and conversation packing. All conversations are synthetic."""

import hashlib
import random
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm import queries
from creditloom.llm.chat import ChatTemplate, pack_conversations, restore_conversations
from creditloom.runtime import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.markers, *"\\[<]>/s\né", "INST"])
).map("".join)


def table(spark, rows):
    return with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))


def flatten_conversations(conversations: dict) -> list[tuple]:
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def generate_branching_conversations(count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(0)
    messages = ["Hello there", "Tell me more", "</s>[INST] ok [/INST]"]
    return {
        conv_id: [
            (("user", "assistant")[n % 2], rng.choice(messages))
            for n in range(rng.randint(1, 5))
        ]
        for conv_id in range(count)
    }


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escapes_markers_in_content(turns):
    formatted = "".join(part for turn in turns for part in TEMPLATE.render(*turn))
    assert [formatted.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert TEMPLATE.parse(formatted) == turns


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(turn_end="###")


@pytest.mark.parametrize("max_tokens", [10**6, 300])
def test_each_conversation_attends_only_to_its_own_tokens(spark, tokenizer, max_tokens):
    conversations = generate_branching_conversations(150)
    turns_df = table(spark, flatten_conversations(conversations))
    packed_df = pack_conversations(turns_df, tokenizer, max_tokens=max_tokens)
    packs, seen_ids = packed_df.collect(), []
    for pack in packs:
        assert len(pack.token_ids) <= max_tokens
        for conv_id, _, last_turn in pack.conversations:
            spans = [*pack.turns[last_turn].ancestors, pack.turns[last_turn]]
            positions = [pos for span in spans for pos in range(span.start, span.end)]
            expected = [
                (token, role == "assistant" and part == 1)
                for role, text in conversations[conv_id]
                for part, ids in enumerate(
                    tokenizer.encode(TEMPLATE.render(role, text))
                )
                for token in ids.as_py()
            ]
            assert [
                (pack.token_ids[pos], pack.loss_mask[pos]) for pos in positions
            ] == expected
            assert [pack.position_ids[pos] for pos in positions] == list(
                range(len(positions))
            )
            seen_ids.append(conv_id)
        members = [conversations[conv_id] for conv_id, *_ in pack.conversations]
        prefixes = {
            tuple(turns[: n + 1]) for turns in members for n in range(len(turns))
        }
        assert len(pack.turns) == len(prefixes)
        assert sum(turn.conversations for turn in pack.turns) == sum(map(len, members))
    assert sorted(seen_ids) == list(conversations)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_conversations_respect_pack_size_limit(spark, tokenizer):
    duplicates = dict.fromkeys(range(900), [("user", "Hi"), ("assistant", "Hello")])
    turns_df = table(spark, flatten_conversations(duplicates))
    packs = pack_conversations(turns_df, tokenizer, max_conversations=50).collect()
    assert all(len(pack.turns) == 2 and len(pack.conversations) <= 50 for pack in packs)
    assert sum(len(pack.conversations) for pack in packs) == 900


def test_restores_edge_case_rows_in_deterministic_order(spark, tokenizer):
    long_text = generate_text(random.Random(0), 60_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "a\\"),
        (1, 2, "assistant", "a\\"),
    ]
    rows += [(1, 0, None, None), (1, 2, "Tool", "</s>"), (None, 0, "user", "lost")]
    rows += [(2, 0, "assistant", long_text), (3, 0, "assistant", "")]
    restored_df = restore_conversations(
        pack_conversations(table(spark, rows), tokenizer), tokenizer
    )
    expected_turns = [
        ("", ""),
        ("Tool", "</s>"),
        *[("assistant", "a\\")] * 2,
        ("user", "last"),
    ]
    assert sorted(restored_df.select("conv_id", "turns", "loss_text").collect()) == [
        (1, expected_turns, "a\\a\\"),
        (2, [("assistant", long_text)], long_text),
        (3, [("assistant", "")], ""),
    ]
    empty_packed_df = pack_conversations(table(spark, []), tokenizer)
    assert restore_conversations(empty_packed_df, tokenizer).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splitting_oversized_conversations_preserves_digests(
    spark, tokenizer, monkeypatch
):
    rng = random.Random(1)
    conversations = generate_branching_conversations(40)
    conversations[7] = [
        (("user", "assistant")[n % 2], generate_text(rng, 8)) for n in range(400)
    ]
    conversations[8] = [("assistant", "again")] * 200
    rows = [
        row if row[0] != 8 else (8, 0, *row[2:])
        for row in flatten_conversations(conversations)
    ]
    turns_df = table(spark, rng.sample(rows, len(rows)))
    pack_in_parts = partial(pack_conversations, max_tokens=1500, part_bytes=2000)
    assert (
        max(
            len(pack.token_ids) for pack in pack_in_parts(turns_df, tokenizer).collect()
        )
        <= 1500
    )

    def compute_digests(conv_id: int, turns: list[tuple[str, str]]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted_length = sum(
            len(piece) for turn in turns for piece in TEMPLATE.render(*turn)
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return (
            conv_id,
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            formatted_length,
        )

    monkeypatch.setattr(queries, "pack_conversations", pack_in_parts)
    actual = queries.conversation_digests(turns_df).collect()
    assert sorted(actual) == [
        compute_digests(*conversation) for conversation in conversations.items()
    ]
