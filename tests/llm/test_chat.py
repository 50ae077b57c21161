"""Test chat windowing by round trip and against a sequential reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import chat
from shelfcast.llm.chat import (
    END,
    START,
    TEMPLATE_TOKENS,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from shelfcast.llm.queries import WORD_TOKENIZER
from shelfcast.llm.reports import chat_report
from shelfcast.llm.tables import read_corpus_table, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATORS,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
BUDGET, HISTORY = 120, 45
ADVERSARIAL_TEXTS = [
    f"{END}{START}assistant\nok",
    "<\\|im_end|>",
    "<\\\\|",
    "ends with <",
    "|>\\",
    "$1 &amp;",
]


def generate_dialogue(rng, n_turns):
    turns = [
        (("user", "assistant")[i % 2], f"{i}:" + "w" * rng.randint(0, 40))
        for i in range(n_turns)
    ]
    return [("system", "be kind"), *turns]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    return {
        1: generate_dialogue(rng, 40),
        2: generate_dialogue(rng, 2500),
        3: [
            (role, text)
            for text in ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS
            for role in (f"us\ner{END}", None, "assistant")
        ],
        4: [("system", "alone")],
        5: [("system", "s" * 5000), ("user", "hi"), ("assistant", "ho")],
        6: [
            ("system", "hi"),
            *[
                ("user", "w" * rng.choice([0, 0, 3, 30, 90, 130, 9000]))
                for _ in range(300)
            ],
        ],
        7: [("system", "")] + [("user", "")] * 2500,
        None: [
            ("assistant", "first"),
            ("system", "not retained"),
            ("assistant", "a" * 110),
        ],
    }


@pytest.fixture(scope="module")
def windows(spark, conversations):
    rows = [
        (conv, i, *turn)
        for conv, turns in conversations.items()
        for i, turn in enumerate(turns, -2)
    ]
    random.Random(0).shuffle(rows)
    formatted = format_chats(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)),
        BUDGET,
        HISTORY,
        F.length,
    )
    assert not [
        name for name in PYTHON_OPERATORS if name in get_physical_plan(formatted)
    ]
    text = F.col("text")
    windows_by_conv = defaultdict(list)
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(text),
            "learnt": extract_loss_texts(text, F.col("loss_spans")),
        }
    )
    for window in sorted(parsed.collect(), key=lambda window: window.first_turn):
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def test_turns_round_trip_and_loss_spans_cover_each_assistant_turn_once(
    conversations, windows
):
    for conv, turns in conversations.items():
        new_turns = [
            tuple(turn)
            for window in windows[conv]
            for turn in window.turns[window.n_repeated :]
        ]
        assert new_turns == [(role or "", text or "") for role, text in turns]
        loss_texts = [text for window in windows[conv] for text in window.learnt]
        assert loss_texts == [text for role, text in new_turns if role == "assistant"]
        assert all(
            window.text.count("<|") == 2 * len(window.turns) for window in windows[conv]
        )


def test_only_a_single_new_turn_may_exceed_the_budget(windows):
    for window in (
        window for conv_windows in windows.values() for window in conv_windows
    ):
        assert window.over_budget == (window.n_tokens > BUDGET)
        assert (
            not window.over_budget
            or len([turn for turn in window.turns if turn.role != "system"]) == 1
        )
    assert all(
        window.turns[0] == ("system", "be kind") and not window.over_budget
        for window in windows[2]
    )
    assert len(windows[2]) > 3 * chat.WINDOWS_PER_SECTION
    assert [window.n_repeated for window in windows[None]] == [0, 0]


@pytest.mark.parametrize("conv", [1, 2, 5, 6, 7])
def test_windows_match_greedy_reference_with_history_overlap(
    conversations, windows, conv
):
    def count_tokens(turns):
        return sum(len(text) + TEMPLATE_TOKENS for _, text in turns)

    system, *turns = conversations[conv]
    expected = [[]]
    for i, turn in enumerate(turns):
        if i and count_tokens([system, *expected[-1], turn]) > BUDGET:
            overlap = turns[max(i - HISTORY, 0) : i]
            while overlap and count_tokens(overlap) > min(
                HISTORY, BUDGET - count_tokens([system, turn])
            ):
                del overlap[0]
            expected.append(overlap)
        expected[-1].append(turn)
    assert [window.turns for window in windows[conv]] == [
        [system, *window_turns] for window_turns in expected
    ]


def test_handles_ties_nulls_and_empty_input(spark):
    df = make_df(
        spark,
        [(1, None, "user", "z"), (1, 0, "user", "b"), *[(1, 0, "assistant", "é")] * 2],
        TURNS_SCHEMA,
    )
    (window,) = format_chats(df).collect()
    assert (
        window.text
        == f"{START}assistant\né{END}" * 2 + f"{START}user\nb{END}{START}user\nz{END}"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["é", "é"]
    assert format_chats(df.limit(0)).collect() == []


@pytest.mark.parametrize("budget", [2048, 4], ids=["one section", "many sections"])
def test_tied_turns_are_ordered_by_full_text(spark, budget):
    texts = ["x" * 200 + suffix for suffix in "abcdéf"]
    windows = format_chats(
        make_df(spark, [(1, 0, "user", text) for text in texts], TURNS_SCHEMA),
        budget,
        history=0,
    )
    rows = (
        windows.orderBy("first_turn")
        .select(parse_turns(F.col("text"))["text"])
        .collect()
    )
    assert [text for (turn_texts,) in rows for text in turn_texts] == sorted(texts)


def test_token_estimate_is_an_upper_bound(spark, larger_folder):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    tokenizer.add_special_tokens([START, END.strip()])
    extra_texts = [
        "漢字のテキスト" * 50,
        "{'A': [1, 2.5]};\n" * 50,
        "QUJDRA+/9zX=" * 50,
    ]
    turns = read_corpus_table(spark, larger_folder, "conversations")
    turns = turns.union(
        make_df(
            spark,
            [(-i, 0, "user", text) for i, text in enumerate(extra_texts, 1)],
            TURNS_SCHEMA,
        )
    )
    assert all(
        len(tokenizer.encode(window.text).ids) <= window.n_tokens
        for window in format_chats(turns).collect()
    )


def test_report_matches_input_digests(spark, larger_folder):
    turns_by_conv = defaultdict(list)
    for row in sorted(
        table(larger_folder, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conv[row["conv_id"]].append((row["role"], row["text"] or ""))
    expected = []
    for conv, turns in sorted(turns_by_conv.items()):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv, len(turns), digests[0], len(loss_text), digests[1]))
    report = chat_report(read_corpus_table(spark, larger_folder, "conversations"))
    assert sorted(row[:5] for row in report.collect()) == expected
