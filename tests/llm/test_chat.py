"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest

from tests.llm.support import generate_text
from wardlens.llm import chat, queries
from wardlens.llm.tokenizing import load_tokenizer, read_tokenizer

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat.TURN_MARKERS,
    "<|endoftext|>",
    "\\",
    "<",
    "turn>",
    "<\\/turn>",
    "\n",
    " ",
    "é🙂",
    "$0",
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.BYTE_TOKENIZER)


def round_trip(spark, tokenizer, rows, **options):
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS block", "2 AS input_ids"
    )
    formatted = chat.format_conversations(turns, tokenizer, **options)
    return sorted(
        chat.decode_conversations(formatted, tokenizer).collect(),
        key=lambda row: row.part,
    )


def test_text_and_role_cannot_inject_special_tokens(spark, tokenizer):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "x<say>\n\\"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=n))) for n in range(6)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    result = round_trip(spark, tokenizer, rng.sample(rows, len(rows)))
    assert {row.conv_id: row.turns for row in result} == conversations
    for row in result:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert [row.rendered.count(marker) for marker in chat.TURN_MARKERS] == [
            row.n_turns
        ] * 3
        assert "<|endoftext|>" not in row.rendered


def test_round_trip_handles_nulls_ties_duplicates_and_long_texts(spark, tokenizer):
    long_text = generate_text(1, 30_000)
    turns = [
        (None, "user", "last"),
        (1, None, None),
        (0, "user", "b"),
        (0, "user", "a"),
    ]
    turns += [(2, "assistant", long_text)] * 2
    parts = round_trip(spark, tokenizer, [(None, *turn) for turn in turns])
    expected = [("user", "a"), ("user", "b"), ("", ""), *[("assistant", long_text)] * 2]
    expected += [("user", "last")]
    assert [turn for part in parts for turn in part.turns] == expected
    assert round_trip(spark, tokenizer, []) == []


def test_splits_long_conversation_into_bounded_parts(spark, tokenizer):
    rows = [(1, min(n, 70), "user", f"{n:03d}") for n in range(100)]
    parts = round_trip(spark, tokenizer, rows, turns_per_part=8)
    assert max(part.n_turns for part in parts) == 8
    assert [text for part in parts for _, text in part.turns] == [
        row[3] for row in rows
    ]


def test_loss_mask_can_include_end_marker(spark, tokenizer):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    (result,) = round_trip(spark, tokenizer, rows, loss_on_end_mark=True)
    assert result.rendered == "<turn>user<say>Hi</turn><turn>assistant<say>Hello</turn>"
    assert result.loss_text == "Hello</turn>"


def test_token_decoding_matches_reference_tokenizer(spark, tokenizer):
    reference = load_tokenizer(tokenizer)
    reference.add_special_tokens(list(chat.TURN_MARKERS))
    token_bytes = chat.ChatTemplate(tokenizer).spellings().to_pylist()
    decoded = [
        reference.decode([n], skip_special_tokens=False)
        for n in range(len(token_bytes))
    ]
    assert [token.decode(errors="replace") for token in token_bytes] == decoded

    text = "".join(map(chr, range(0x900)))
    (result,) = round_trip(spark, tokenizer, [(1, 0, "assistant", text)])
    assert result.rendered == reference.decode(
        result.input_ids, skip_special_tokens=False
    )
    assert result.loss_text == text


def test_is_whole_is_true_only_for_single_part_conversations(spark, tokenizer):
    turn_numbers = {
        1: [0, 1],
        2: [0, 4],
        3: [0] * 5,
        4: [8, 9],
        5: [0, None],
        6: [None],
        None: [1, 2],
    }
    rows = [
        (conv_id, n, "user", "Hi")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    parts = round_trip(spark, tokenizer, rows, turns_per_part=4)
    assert {part.conv_id for part in parts if part.is_whole} == {1, 4, 6, None}
    assert sorted(part.conv_id for part in parts if not part.is_whole) == [
        2,
        2,
        3,
        3,
        5,
        5,
    ]


def test_texts_are_shuffled_once(spark, tokenizer, small_dir, capsys):
    turns = queries.read_corpus_table(spark, small_dir, "conversations")
    chat.format_conversations(turns, tokenizer).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "turns#" in columns for columns in exchange_inputs)
        == 1
    )
