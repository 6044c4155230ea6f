"""Round-trip tests for chat formatting. All turns and templates are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.chat import format_conversations, locate_turns
from farehouse.llm.chat_audit import audit_examples
from farehouse.llm.chat_template import escape, parse, render, unescape
from tests.building import values
from tests.llm.corpora import table, with_conflicting_columns

CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

MARKUP_FRAGMENTS = (
    r"<s> </s> [INST] [/INST] [ROLE] [TEXT] [/TEXT] < [ \ / s> INST] a b 😀".split()
)
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " ", "\n"])).map(
    "".join
)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
    ),
    max_size=5,
)

SAMPLE_CONVERSATION = [
    ("user", "hi"),
    ("assistant", "(hm) a"),
    ("user", ""),
    ("assistant", "(so) b"),
]


def numbered(turns) -> str:
    return "BEGIN\n" + "".join(
        f"{n}. {role}: {text}\n" for n, (role, text) in enumerate(turns)
    )


def answers_only(turns) -> str:
    return render([(role, text) for role, text in turns if role == "assistant"])


def forgetful(turns) -> str:
    """Render turns, stripping the parenthesized reasoning from all but the last."""
    *history, last_turn = turns
    return render(
        [*((role, text.rpartition(") ")[2]) for role, text in history), last_turn]
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(TURNS)
def test_turns_round_trip_and_spans_cover_output(turns):
    output, spans, rewrites_history = locate_turns(render, turns)
    assert parse(output) == turns
    assert not rewrites_history
    assert [output[start:end] for start, end, *_ in spans] == [
        render([turn]) for turn in turns
    ]
    assert [unescape(output[start:end]) for *_, start, end in spans] == [
        text for _, text in turns
    ]


def test_escapes_only_control_tokens():
    assert escape(r"a[0] < \b </s> <\s>") == r"a[0] < \b <\/s> <\\s>"
    with pytest.raises(ValueError, match="character 8"):
        parse("<s>a</s>b")


@pytest.mark.parametrize(
    ("template", "texts", "rewrites_history"),
    [
        (numbered, ["hi", "(hm) a", "", "(so) b"], False),
        (answers_only, ["", "(hm) a", "", "(so) b"], False),
        (lambda turns: numbered(turns) + "END", ["hi", "(hm) a", "", "(so) b"], True),
        (forgetful, ["hi", "a", "", "(so) b"], True),
        (lambda turns: render(turns[-1:]), ["", "", "", "(so) b"], True),
    ],
    ids=["numbering", "skipping", "closing", "forgetting", "truncating"],
)
def test_infers_spans_from_custom_template_output(template, texts, rewrites_history):
    output, spans, rewrite_detected = locate_turns(template, SAMPLE_CONVERSATION)
    assert (output, rewrite_detected) == (
        template(SAMPLE_CONVERSATION),
        rewrites_history,
    )
    assert [output[start:end] for *_, start, end in spans] == texts


def test_splits_long_conversation_into_bounded_examples_without_data_loss(
    spark, either_size
):
    turns = [(("user", "assistant")[n % 2], f"text {n}") for n in range(200)]
    turn_numbers = [*range(-50, 100), *range(10**15, 10**15 + 50)]
    rows = [(7, number, *turn) for number, turn in zip(turn_numbers, turns)]
    examples = format_conversations(
        table(spark, CONVERSATIONS_SCHEMA, rows[::-1]), max_turns=16
    )
    sorted_examples = examples.orderBy("part", "piece").collect()
    assert "".join(example.text for example in sorted_examples) == render(turns)
    assert max(len(example.turns) for example in sorted_examples) == 16
    assert len({example.part for example in sorted_examples}) > 1
    assistant_text = "".join(text for _, text in turns[1::2])
    assert values(audit_examples(examples), "n_turns", "loss_sha256") == [
        (200, sha256_hex(assistant_text))
    ]


def test_handles_edge_case_rows(spark):
    long_text = "é</s>" * 200_000
    rows = [
        (None, None, "assistant", long_text),
        *[(None, 2, "assistant", "b")] * 2,
        (None, 2, "assistant", "a"),
        (None, 1, None, None),
    ]
    conversations = with_conflicting_columns(
        table(spark, CONVERSATIONS_SCHEMA, rows), "turns"
    )
    (audit_row,) = audit_examples(format_conversations(conversations)).collect()
    expected = "\n\n" + "".join(
        f"assistant\n{text}\n" for text in ("a", "b", "b", long_text)
    )
    assert audit_row[:5] == (
        None,
        5,
        sha256_hex(expected),
        3 + len(long_text),
        sha256_hex(f"abb{long_text}"),
    )


def test_flags_history_rewrites_and_handles_empty_input(spark):
    df = table(
        spark,
        CONVERSATIONS_SCHEMA,
        [(1, n, *turn) for n, turn in enumerate(SAMPLE_CONVERSATION)],
    )
    examples = format_conversations(
        df, lambda turns: f"{len(turns)} turns: {render(turns)}"
    )
    assert values(examples, "rewrites_history") == [True]
    assert audit_examples(format_conversations(df.limit(0))).collect() == []
