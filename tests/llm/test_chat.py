"""Tests for resolving event logs and parsing rendered conversations. All chats are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import executed_plan, uses_python_udf, with_conflicting_columns
from tonewatch.llm import chat

EVENT_SCHEMA = "conv_id bigint, turn int, message_id int, seq int, kind string, role string, text string"


def test_resolves_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "helo"),
        (1, 0, 0, 9, "edit", None, "hello"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "wrong"),
        (1, 1, 0, 10, "regenerate", None, None),
        (1, 1, 0, 11, "delta", None, "ha"),
        (1, 1, 0, 12, "delta", None, "ha"),
        (1, 1, 0, 12, "delta", None, "ha"),
        (1, 1, 0, 13, "typing", None, "ignored"),
        (1, 1, 0, 14, None, None, "ignored"),
        (1, 2, 0, 15, "message", "user", "oops"),
        (1, 2, 0, 16, "delete", None, None),
        (1, 2, 0, 17, "delta", None, "late"),
        (1, None, 0, None, "delta", None, "orphan"),
        (None, 0, 1, 0, "message", "user", "b"),
        (None, 0, None, 0, "message", "user", "a"),
    ]
    random.Random(4).shuffle(events)
    messages = chat.resolve_messages(
        with_conflicting_columns(spark.createDataFrame(events, EVENT_SCHEMA))
    )
    rendered = chat.render(messages, loss_on_turn_end=True)
    assert not uses_python_udf(rendered)
    assert executed_plan(rendered).count("Exchange") == 1
    assert [row[2:] for row in rendered.orderBy("conv_id", "segment").collect()] == [
        (2, "<s>user<sep>a</s><s>user<sep>b</s>", []),
        (2, "<s>user<sep>hello</s><s>assistant<sep>haha</s>", [(38, 8)]),
        (1, "<s><sep>orphan</s>", []),
    ]


@pytest.mark.parametrize(
    "template", [chat.Template(), chat.Template("<|a|>", "<|b|>", "<|c|>\n")]
)
def test_adversarial_text_round_trips_in_long_conversation(spark, template):
    rng = random.Random(5)
    fragments = [
        *template.controls,
        "<",
        "s>",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "🙂",
        "é",
        " ",
        "[",
        "/",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(300)
    ]
    turns.append(("assistant", "</s>\\" * 50_000))
    events = [
        (7, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    rendered = chat.render(
        chat.resolve_messages(spark.createDataFrame(events, EVENT_SCHEMA), 100),
        template,
    )
    formatted = F.col("formatted")
    parsed = rendered.withColumns(
        {
            "turns": template.parse(formatted),
            "loss": template.masked_text(formatted, F.col("loss_spans")),
        }
    )
    segments = parsed.orderBy("segment").collect()
    assert [segment.n_turns for segment in segments] == [100, 100, 100, 1]
    assert [turn for segment in segments for turn in segment.turns] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(segment.loss for segment in segments) == assistant_text
    full_text = "".join(segment.formatted for segment in segments)
    assert [full_text.count(control) for control in template.controls] == [
        301,
        301,
        301,
        0,
        0,
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert chat.render(
        chat.resolve_messages(spark.createDataFrame([], EVENT_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("marker", ["\n", "##", "<\\>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        chat.Template(turn_end=marker)
