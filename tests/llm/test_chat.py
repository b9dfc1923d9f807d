"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from loadbay.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    replay_events,
    format_conversations,
)
from tests.llm.corpus import create_df, find_plan_nodes
from tests.support import assert_rows, group_by, sha256

COLUMNS = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TEXT_FRAGMENTS = [
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "</s>",
    "[INST]",
    "<",
    "|im_end|>",
    "\\",
    "\n",
    "é🪁",
    "$1",
    "ok ",
]


def generate_event_log(num_conversations):
    """Return shuffled events, including duplicates, and the messages expected after replaying them."""
    rng, events, expected = random.Random(5), [], {}

    def generate_random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))

    for conv_id in range(num_conversations):
        messages = expected[conv_id] = []
        for seq in range(rng.randint(1, 25)):
            kind = (
                rng.choice(["message", "delta", "delta", "edit", "regenerate"])
                if messages
                else "message"
            )
            text, role = generate_random_text(), None
            if kind == "message":
                messages.append(
                    [
                        role := rng.choice(
                            ["user", "assistant", "assistant", generate_random_text()]
                        ),
                        "",
                    ]
                )
            turn = (
                len(messages) - 1 if kind == "message" else rng.randrange(len(messages))
            )
            messages[turn][1] = messages[turn][1] + text if kind == "delta" else text
            events += [(conv_id, turn, seq, kind, role, text)] * rng.choice([1, 1, 2])
    return rng.sample(events, len(events)), expected


@pytest.mark.parametrize("turns_per_part", [2, 512])
@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ())]
)
def test_formatted_event_log_round_trips_to_final_messages(
    spark, template, turns_per_part
):
    events, conversations = generate_event_log(150)
    events_df = create_df(spark, events, COLUMNS).withColumns(
        dict.fromkeys(["part", "step", "message", "end"], F.lit("clash"))
    )
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    formatted_df = format_conversations(events_df, template, turns_per_part)
    assert_rows(
        compute_conversation_digests(formatted_df, template).drop("formatted_chars"),
        expected,
    )
    for row in formatted_df.collect():
        assert (
            row.n_turns
            == row.formatted.count(template.start)
            == row.formatted.count(template.end)
        )
        assert row.n_turns <= turns_per_part
        assert not any(reserved in row.formatted for reserved in template.reserved)


def test_formats_conversation_with_loss_mask(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", "Wrong"),
        (1, 0, 3, "edit", None, "Hi </s>"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "Hel"),
        (1, 1, 6, "delta", None, "lo"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(events, COLUMNS))
    assert not find_plan_nodes(formatted_df, "EvalPython|InPandas|InArrow")
    shuffle_inputs = find_plan_nodes(formatted_df, r"Exchange hashpartitioning.*\n(.*)")
    assert (
        sum("text#" in child or "collect_list" in child for child in shuffle_inputs)
        == 1
    )
    (row,) = formatted_df.collect()
    turns = "user<|im_sep|>Hi <\\/s>", "assistant<|im_sep|>Hello"
    assert row.formatted == "".join(f"<|im_start|>{turn}<|im_end|>" for turn in turns)
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "Hello"
    ]


def test_hashes_long_conversation_without_collect_list(spark):
    template, num_parts = ChatTemplate(), 25_000
    header = f"{template.start}assistant{template.separator}"
    bodies = [f"answer {part} é" for part in range(num_parts)]
    spans = [[{"start": len(header), "length": len(body)}] for body in bodies]
    rows = [
        (7, part, header + body + template.end, spans[part], False)
        for part, body in enumerate(bodies)
    ]
    schema_ddl = "conv_id int, part bigint, formatted string, loss_spans array<struct<start int, length int>>"
    digests_df = compute_conversation_digests(
        create_df(spark, rows[::-1], f"{schema_ddl}, is_whole boolean")
    )
    assert not find_plan_nodes(digests_df, "collect_list")
    transcript = "".join(f"assistant\n{body}\n" for body in bodies)
    loss_text = "".join(bodies)
    assert_rows(
        digests_df,
        [
            (
                7,
                num_parts,
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                sum(len(row[2]) for row in rows),
            )
        ],
    )


def test_formatting_and_digests_use_no_python_udfs(spark, monkeypatch):
    turns = [(1, 0), (2, 0), (2, 600), (None, 0), (None, 600)]
    events_df = create_df(
        spark,
        [
            (conv_id, turn, 0, "message", "assistant", f"é{turn}")
            for conv_id, turn in turns
        ],
        COLUMNS,
    )
    checkpointed_dfs = []
    original_checkpoint = type(events_df).checkpoint
    monkeypatch.setattr(
        type(events_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    digests_df = compute_conversation_digests(format_conversations(events_df))
    assert not [
        node
        for df in (*checkpointed_dfs, digests_df)
        for node in find_plan_nodes(df, "EvalPython|InPandas|InArrow")
    ]
    expected = [(1, sha256("é0")), (2, sha256("é0é600")), (None, sha256("é0é600"))]
    assert_rows(digests_df.select("conv_id", "loss_sha256"), expected)


def test_digests_match_for_multi_segment_conversations(spark):
    events, conversations = generate_event_log(40)
    formatted_df = format_conversations(
        create_df(spark, events, COLUMNS), turns_per_part=2
    )
    transcripts = {
        conv_id: "".join(f"{role}\n{text}\n" for role, text in turns)
        for conv_id, turns in conversations.items()
    }
    assert max(map(len, transcripts.values())) > 128
    digests_df = compute_conversation_digests(formatted_df, segment_bytes=64).select(
        "conv_id", "turns_sha256"
    )
    assert_rows(
        digests_df, [(conv_id, sha256(text)) for conv_id, text in transcripts.items()]
    )


def test_handles_edge_case_events(spark):
    long_text = "word " * 400_000
    events = [
        (None, None, None, None, None, None),
        *[(1, 0, None, "message", "user", "sent twice")] * 2,
        (2, 0, 1, "delta", None, "no "),
        (2, 0, None, "delta", "assistant", "opening"),
        (3, 0, 1, "delta", None, "b"),
        (3, 0, 1, "message", "user", "a"),
        (3, 0, 2, "typing", None, "ignored"),
        (4, -7, 1, "message", "user", long_text),
    ]
    events_df = create_df(spark, events, COLUMNS)
    messages = group_by(replay_events(events_df).collect(), lambda row: row.conv_id)
    assert {
        conv_id: [(row.role, row.text) for row in rows]
        for conv_id, rows in messages.items()
    } == {
        None: [("", "")],
        1: [("user", "sent twice")] * 2,
        2: [("assistant", "no opening")],
        3: [("user", "ab")],
        4: [("user", long_text)],
    }
    assert (
        compute_conversation_digests(format_conversations(events_df))
        .agg(F.sum("n_turns"))
        .first()[0]
        == 6
    )
    assert (
        compute_conversation_digests(format_conversations(events_df.limit(0))).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<", "[b]", "[c]"), ("[a]", "\\n", "[c]"), ("##", "[b]", "[c]")]
)
def test_rejects_templates_vulnerable_to_marker_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
