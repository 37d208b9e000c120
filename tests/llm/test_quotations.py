"""Tests for quote-based reply threading. All messages are synthetic."""

import random
import re
import textwrap
from collections import Counter, defaultdict
from itertools import pairwise

from pagetrail.llm import jobs
from pagetrail.llm.quotations import format_chats, link_replies, extract_passages
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import generate_text, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LINK_COLUMNS = ("conv_id", "own", "answers", "linked_by", "text")


def collect_reply_links(messages_df) -> list[tuple]:
    linked_df = link_replies(messages_df)
    return collect_sorted_tuples(
        linked_df.selectExpr("*", "message.turn own", "parent.turn answers"),
        *LINK_COLUMNS,
    )


def quote(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.splitlines())


def test_quote_level_counts_markers_regardless_of_spacing(spark):
    text = "Top.\n>> Same  WORDS,\n>> here.\n > > > Deep\n> Same words here!\n>\n> Two\na > b"
    passages_df = extract_passages(
        spark.createDataFrame([(1, 1, text)], "conv_id int, message int, text string")
    )
    rows = collect_sorted_tuples(passages_df, "level", "letters", "passage")
    assert [row[:2] for row in rows] == [
        (0, 2),
        (0, 3),
        (1, 3),
        (1, 13),
        (2, 13),
        (3, 4),
    ]
    assert rows[3][2] == rows[4][2]


def test_parent_selection_rules(spark):
    thread = [
        ("Is it red? Or is it blue?", None, None, "Is it red? Or is it blue?"),
        (
            "Kim wrote:\r\n> or is\r\n> it BLUE?\r\n\r\nGreen. Yes.",
            0,
            "quote",
            "Green. Yes.",
        ),
        ("> Is it red? [...]\nNo. Yes.", 0, "quote", "No. Yes."),
        ("Why?\n> Kim wrote:\n> > Or is it blue?\n> Green. Yes.", 1, "quote", "Why?"),
        ("> Yes.\nGood.\n> unknown\nFine.", 2, "quote", "Good.\nFine."),
        ("> A lost message.\n>> Is it red?\nLate.", 0, "quote", "Late."),
        ("> Myself. Tomorrow.\nMyself.", 5, "order", "Myself."),
        (
            "Tomorrow. As Kim wrote:\nno quote",
            6,
            "order",
            "Tomorrow. As Kim wrote:\nno quote",
        ),
    ]
    rows = [(1, turn, "user", message[0]) for turn, message in enumerate(thread)]
    other_thread = (2, 9, "user", "> Is it red?\nElsewhere.")
    assert collect_reply_links(
        spark.createDataFrame([*rows, other_thread], SCHEMA)
    ) == [
        *((1, turn, *message[1:]) for turn, message in enumerate(thread)),
        (2, 9, None, None, "Elsewhere."),
    ]


def test_strips_attribution_headers_but_preserves_code_and_body_text(spark):
    body_texts = [
        "That fails on my machine and it is not what you wrote:",
        "On my machine, it is not what I wrote:",
        "Try:\n>>> 1 + 1\n2\nor",
        "```sh\ncat a \\\n> b\n```",
    ]
    headers = [
        "On Mon, 3 Feb 2025 at 09:15, Kim van Dijk <kim@example.org> wrote:",
        f"On 3 Feb 2025, {'Longname ' * 40}<kim@example.org> wrote:",
        "kim_99 writes:",
    ]
    rows = [
        (n, 0, "user", f"{prefix}\n> quoted\nEnd.")
        for n, prefix in enumerate(body_texts + headers)
    ]
    texts = [
        row[-1] for row in collect_reply_links(spark.createDataFrame(rows, SCHEMA))
    ]
    assert texts == [
        *(f"{prefix}\nEnd." for prefix in body_texts),
        *["End."] * len(headers),
    ]


def test_parents_match_reference_implementation(spark):
    rng, rows, expected = random.Random(2), [], []
    sentence_pool = [generate_text(rng, 1) for _ in range(25)]
    for conv_id in range(12):
        turn_by_sentence = {}
        for turn in range(15):
            lines = [
                (rng.choice([0, 0, 1, 2]), rng.choice(sentence_pool)) for _ in range(4)
            ]
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    "\n".join("> " * depth + s for depth, s in lines),
                )
            )
            letter_counts = Counter()
            for level, sentence in lines:
                if level and sentence in turn_by_sentence:
                    letter_counts[level, turn_by_sentence[sentence]] += len(
                        re.sub(r"\W", "", sentence)
                    )
            candidates = [
                (-level, count, source_turn)
                for (level, source_turn), count in letter_counts.items()
            ]
            previous_turn = turn - 1 if turn else None
            expected.append(
                (conv_id, turn, max(candidates)[2] if candidates else previous_turn)
            )
            turn_by_sentence |= {
                sentence: turn for level, sentence in lines if not level
            }
    assert [
        row[:3] for row in collect_reply_links(spark.createDataFrame(rows, SCHEMA))
    ] == expected


def test_conversations_without_quotes_are_unchanged(spark, sample_dir):
    expected = defaultdict(list)
    conversations_df = jobs.read(spark, sample_dir, "conversations")
    for conv_id, _, role, text in collect_sorted_tuples(
        conversations_df, "conv_id", "turn", "role", "text"
    ):
        expected[conv_id].append((role, text))
    chats = jobs.threaded_chats(spark, sample_dir).collect()
    assert sorted((chat.conv_id, chat.messages) for chat in chats) == list(
        expected.items()
    )


def test_threading_handles_edge_cases(spark):
    long_text = "\n".join(generate_text(random.Random(seed), 2) for seed in range(5000))
    rows = [
        (None, None, None, None),
        (None, 1, "a", long_text),
        (None, 1, "a", long_text),
    ]
    rows += [
        (None, 2, "b", ""),
        (None, 3, None, ">" * 20_000 + "\n" + quote(long_text)),
    ]
    rows += [(5, 0, "a", "tie"), (5, 0, "b", "tie")]
    messages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_reply_links(messages_df) == [
        (5, 0, 0, "order", "tie"),
        (5, 0, None, None, "tie"),
        (None, 1, None, "order", long_text),
        (None, 2, 1, "order", ""),
        (None, 3, 1, "quote", ""),
        (None, None, None, None, ""),
    ]
    chats = {tuple(row.turns) for row in format_chats(messages_df).collect()}
    assert chats == {(0, 0), (None, 1, 2), (1, 3)}


def test_reconstructs_reply_tree_from_quotes(spark, as_if_huge):
    rng = random.Random(1)
    # A long reply chain, then a message with high fan-out, then random replies.
    parents = {turn: turn - 1 for turn in range(1, 20)} | dict.fromkeys(
        range(20, 70), 3
    )
    parents |= {turn: rng.randrange(turn) for turn in range(70, 120)}
    body_texts = [generate_text(rng, 2) for _ in range(120)]
    raw_messages = {0: body_texts[0]}
    for turn, parent in parents.items():
        rewrapped = raw_messages[parent].replace(
            body_texts[parent], textwrap.fill(body_texts[parent], 30)
        )
        raw_messages[turn] = f"Someone wrote:\n{quote(rewrapped)}\n\n{body_texts[turn]}"
    rows = [(1, turn, f"role {turn % 2}", text) for turn, text in raw_messages.items()]

    dialogues = {}
    chats = (
        format_chats(spark.createDataFrame(rows, SCHEMA), max_turns=8)
        .orderBy("part")
        .collect()
    )
    for chat in chats:
        assert len(chat.turns) <= 8
        assert chat.messages == [
            (f"role {turn % 2}", body_texts[turn]) for turn in chat.turns
        ]
        dialogues.setdefault(chat.dialogue_id, []).extend(chat.turns)
    edges = [edge[::-1] for turns in dialogues.values() for edge in pairwise(turns)]
    assert sorted(edges) == sorted(parents.items())
    assert sum(chat.quote_links for chat in chats) == len(parents)
