"""Test chat formatting against a reference Python state machine. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from dataclasses import replace
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col

from dealsift.llm.chat_format import (
    format_conversations,
    loss_spans,
    parse_training_examples,
    build_training_examples,
)
from dealsift.llm.chat_template import (
    CHAT_ML,
    HEADER_IDS,
    ChatTemplate,
    TurnStateMachine,
)
from tests.llm.corpus import (
    EDGE_CASE_TURNS,
    make_conversations_df,
    group_turns_by_conversation,
)
from tests.support import assert_same_rows, evaluate_column_function, plan_of

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<\\|im_end|>",
    "<\\\\|im_end|>",
    "<|eot_id|>",
]
FRAGMENTS += ["<", "\\", "\n", "é🚀", "$0", " a"]
# The state depends on more than the last role: it also tracks whether a system prompt has enabled tools.
SYSTEM_BEFORE_TOOLS_ORDER = TurnStateMachine(
    {
        "plain": {"user": "plain", "assistant": "plain", "system": "equipped"},
        "equipped": {"user": "equipped", "assistant": "calling"},
        "calling": {"user": "equipped", "tool": "equipped"},
    },
    accepting=("plain", "calling"),
)
STRICT_TEMPLATE = replace(
    HEADER_IDS, order=SYSTEM_BEFORE_TOOLS_ORDER, train_out_of_order=False
)


def generate_turns(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "odd <|im_end|>\nrole", None]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))),
        )
        for conv_id, length in enumerate(lengths)
        for turn in rng.sample(range(1000), length)
    ]


def reference_format_conversation(turns, template):
    transitions = template.order.transitions
    state, segments, faults = next(iter(transitions)), [], []
    for position, (role, text) in enumerate(turns, 1):
        is_valid = role in transitions[state]
        faults += [] if is_valid else [position]
        state = next(
            (
                edges[role]
                for edges in (transitions[state], *transitions.values())
                if role in edges
            ),
            state,
        )
        for control in template.controls:
            pattern = re.escape(control[0]) + r"(\\*)" + re.escape(control[1:])
            text = re.sub(
                pattern, lambda match: match[0][0] + "\\" + match[0][1:], text
            )
        loss = role in template.trained_roles and (
            is_valid or template.train_out_of_order
        )
        header = template.opening * (position == 1) + template.header.replace(
            "{role}", quote_plus(role)
        )
        segments += [
            (header, False),
            (text, loss),
            (template.footer, loss and template.train_on_footer),
        ]
        segments += [(template.separator, False)] * bool(template.separator)
    status = (
        "out_of_order"
        if faults
        else "ok" if state in template.order.accepting else "unfinished"
    )
    return "".join(text for text, _ in segments), segments, faults, status


def examples(spark, rows, template=CHAT_ML, **options):
    return build_training_examples(
        format_conversations(make_conversations_df(spark, rows), template, **options),
        template,
    )


def test_formats_conversation_as_chatml(spark):
    rows = [
        (7, 2, "assistant", "No <|im_end|>"),
        (7, 0, "system", None),
        (7, 1, "user", "C:\\ ok?"),
    ]
    (example,) = examples(spark, rows).collect()
    assert example.text == (
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\nC:\\ ok?<|im_end|>\n"
        "<|im_start|>assistant\nNo <\\|im_end|><|im_end|>\n"
    )
    assert [text for text, loss in example.segments if loss] == ["No <\\|im_end|>"]
    assert (example.status, example.faults) == ("ok", [])


def test_state_machine_reports_each_invalid_transition_once(spark):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
    }
    expected = {
        "suattaua": ("ok", []),
        "uau": ("unfinished", []),
        "aua": ("out_of_order", [1]),
        "uuaua": ("out_of_order", [2]),
        "uasua": ("out_of_order", [3]),
        "uxauta": ("out_of_order", [2, 5]),
    }
    rows = [
        (n, turn, role_names[role], "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = {
        list(expected)[row.conv_id]: (row.status, row.faults)
        for row in examples(spark, rows).collect()
    }
    assert actual == expected


@pytest.mark.parametrize(
    "template, part_turns",
    [(CHAT_ML, 256), (STRICT_TEMPLATE, 256), (STRICT_TEMPLATE, 3)],
)
def test_formatting_matches_reference_and_round_trips_for_any_part_size(
    spark, template, part_turns
):
    rows = generate_turns(1, [1, 2, 3, 4, 9, 10, 70]) + EDGE_CASE_TURNS
    formatted_df = examples(spark, rows, template, part_turns=part_turns)
    actual = {
        row.conv_id: row
        for row in formatted_df.withColumn(
            "turns", template.parse(col("text"))
        ).collect()
    }
    assert actual.keys() == group_turns_by_conversation(rows).keys()
    for conv_id, turns in group_turns_by_conversation(rows).items():
        row = actual[conv_id]
        assert (
            row.text,
            list(map(tuple, row.segments)),
            row.faults,
            row.status,
        ) == reference_format_conversation(turns, template)
        assert list(map(tuple, row.turns)) == turns


@pytest.mark.parametrize("template, part_turns", [(CHAT_ML, 256), (STRICT_TEMPLATE, 9)])
def test_loss_spans_match_reference_mask(spark, as_on_a_cluster, template, part_turns):
    rows = (
        generate_turns(6, [1, 2, 9, 10, 70])
        + EDGE_CASE_TURNS
        + [(None, 1, "assistant", "é🚀")] * 12
    )
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        mask = "".join(
            str(int(loss)) * len(text)
            for text, loss in reference_format_conversation(turns, template)[1]
        )
        expected += [(conv_id, *match.span()) for match in re.finditer("1+", mask)]
    assert_same_rows(
        loss_spans(
            format_conversations(
                make_conversations_df(spark, rows), template, part_turns
            )
        ),
        expected,
    )


def test_skewed_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, None, "user", "again")] * 1000 + generate_turns(2, [4])
    part_sizes = defaultdict(list)
    for part in (
        format_conversations(make_conversations_df(spark, rows), part_turns=64)
        .orderBy("part")
        .collect()
    ):
        part_sizes[part.conv_id].append(len(part.segments) // 4)
    assert part_sizes == {0: [4], 1: [64] * 15 + [40]}


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "|im_end|>", "<|im_"], k=8))
        for _ in range(300)
    ]
    escaped = evaluate_column_function(spark, CHAT_ML.escape, texts)
    assert not any(control in text for text in escaped for control in CHAT_ML.controls)
    assert evaluate_column_function(spark, CHAT_ML.unescape, escaped) == texts


def test_digests_match_original_texts(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = generate_turns(4, [1, 5, 8]) + EDGE_CASE_TURNS
    actual = {
        row.conv_id: row[1:5]
        for row in parse_training_examples(examples(spark, rows)).collect()
    }
    for conv_id, turns in group_turns_by_conversation(rows).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert actual[conv_id] == (
            len(turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark):
    plan = plan_of(
        parse_training_examples(
            examples(spark, generate_turns(5, [2, 9]), part_turns=4)
        )
    )
    assert not re.search("Python|InArrow|InPandas", plan)
    assert parse_training_examples(examples(spark, [])).collect() == []
    assert (
        loss_spans(format_conversations(make_conversations_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"header": "<s>{role}"},
        {"footer": "\n"},
        {"controls": ("</s>", "<<s>")},
        {"controls": ("</s>", "#")},
    ],
)
def test_rejects_unparseable_template(changes):
    valid_kwargs = {
        "header": "<s>{role}: ",
        "footer": "</s>",
        "controls": ("<s>", "</s>"),
    }
    ChatTemplate(**valid_kwargs)
    with pytest.raises(ValueError):
        ChatTemplate(**valid_kwargs | changes)


def test_state_machine_rejects_undeclared_state():
    with pytest.raises(ValueError):
        TurnStateMachine({"start": {"user": "asked"}}, accepting=("start",))
