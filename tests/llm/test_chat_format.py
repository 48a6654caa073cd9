"""Test chat formatting against string concatenation and by round trip. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from poolflow.errors import InvalidInputError
from poolflow.llm import chat_format
from poolflow.llm.chat_digests import compute_conversation_digests
from poolflow.llm.chat_format import LossMask, format_chats, interleave
from poolflow.llm.chat_template import CHATML, INSTRUCT, ChatTemplate, TurnDelimiters
from poolflow.sources.tables import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.made_up_corpus import id_sort_key, generate_text

TURNS = [
    (1, 2, "assistant", "Grüß dich 𝒳"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "C:\\new\\<b> [1]"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "<\\/s> <\\\\/s> <|im_end|> </s"),
    (3, 0, "assistant", None),
    (3, 1, "assistant", ""),
    (3, None, None, "no role, no number"),
    (3, 5, "tool[TEXT]\n", "\x00\n"),
    (4, 0, "user", "b"),
    (4, 0, "user", "a"),
    (4, 0, "user", "a"),
    (4, 0, "assistant", "z"),
    (0, 0, "user", "beside the null id"),
    (None, 0, "user", "no conversation"),
    (None, 1, "assistant", "none either"),
    (2**63 - 1, 0, "assistant", generate_text(1, 400_000, "dd")),
    *(
        (5, n, ["user", "assistant"][n % 2], generate_text(n, n % 7, "cc"))
        for n in range(300)
    ),
]
FRAGMENTS = st.sampled_from(
    ["<", "[", "\\", "/", "s>", "INST]", "TEXT]", "é", *INSTRUCT.controls]
)


def table(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    colliding_columns = dict.fromkeys(
        ["part", "size", "conversation", "position", "is_whole"], lit("x")
    )
    return turns_df.repartition(3).withColumns(colliding_columns)


def group_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    normalized_rows = [
        (conv, id_sort_key(turn), role or "", text or "")
        for conv, turn, role, text in rows
    ]
    turns_by_id = defaultdict(list)
    for conv_id, _, role, text in sorted(normalized_rows, key=lambda row: row[1:]):
        turns_by_id[conv_id].append((role, text))
    return turns_by_id


def reference_render(
    turns, template: ChatTemplate, loss: LossMask
) -> tuple[str, list[dict]]:
    text, spans = template.begin, []
    for role, content in turns:
        delimiters = template.roles.get(role, template.any_role)
        escaped_role, escaped_content = template.escape(
            pa.array([role, content])
        ).to_pylist()
        text += delimiters.opening + (
            delimiters.after_role and escaped_role + delimiters.after_role
        )
        if role in loss.roles:
            length = len(escaped_content) + loss.with_closing * len(delimiters.closing)
            spans.append({"start": len(text), "stop": len(text) + length})
        text += escaped_content + delimiters.closing
    return text, spans


def reference_digests(rows):
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        length = len(reference_render(turns, INSTRUCT, LossMask())[0])
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash, length


def test_delimits_turns_and_escapes_injected_delimiters(spark):
    texts = dict(
        format_chats(table(spark, TURNS[:4])).select("conv_id", "text").collect()
    )
    assert texts == {
        1: "<s>[SYSTEM]Be brief.[/SYSTEM][INST]C:\\new\\<b> [1][/INST][ANSWER]Grüß dich 𝒳</s>",
        2: "<s>[INST]<\\/s>[\\INST] ok [\\/INST][/INST]",
    }


@pytest.mark.parametrize(
    ("template", "loss"),
    [(INSTRUCT, LossMask()), (CHATML, LossMask(["assistant", ""], True))],
)
def test_texts_and_loss_masks_match_reference_across_arrow_batches(
    spark, set_conf, template, loss
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    expected = [
        (conv_id, 0, len(turns), *reference_render(turns, template, loss), True)
        for conv_id, turns in group_conversations(TURNS).items()
    ]
    assert_rows_equal(format_chats(table(spark, TURNS), template, loss), expected)
    assert [template.read_turns(row[3]) for row in expected] == [
        *group_conversations(TURNS).values()
    ]


def test_digests_match_input_turns(spark):
    assert_rows_equal(
        compute_conversation_digests(format_chats(table(spark, TURNS))),
        reference_digests(TURNS),
    )


def test_splits_large_conversations_into_bounded_parts(
    spark, nothing_is_broadcast, many_partitions
):
    rows = TURNS + [(None, 1, "assistant", "none either")] * 200
    formatted_df = format_chats(table(spark, rows), part_bytes=2000)
    parts = defaultdict(list)
    for row in sorted(formatted_df.collect(), key=lambda row: row.part):
        parts[row.conv_id].append(row)
        assert row.n_turns <= 2000 // chat_format.TURN_BYTES + 1
    assert len(parts[5]) > 10 and len(parts[None]) > 10 and parts[1][0].is_whole
    for conv_id, turns in group_conversations(rows).items():
        assert (
            "".join(row.text for row in parts[conv_id])
            == reference_render(turns, INSTRUCT, LossMask())[0]
        )
    assert_rows_equal(
        compute_conversation_digests(formatted_df), reference_digests(rows)
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows_equal(compute_conversation_digests(format_chats(table(spark, []))), [])


@given(st.lists(FRAGMENTS, max_size=12).map("".join))
def test_escaping_removes_control_strings_and_round_trips(text):
    escaped = INSTRUCT.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in INSTRUCT.controls)
    assert INSTRUCT.unescape(escaped) == text


@given(st.lists(st.tuples(st.text(), st.text(), st.booleans()), min_size=2, max_size=9))
def test_interleave_matches_concatenation_with_small_copy_size(monkeypatch, rows):
    monkeypatch.setattr(chat_format, "COPY_BYTES", 5)
    *columns, _ = (pa.array(column)[1:] for column in zip(*rows, strict=True))
    rows = rows[1:]
    bounds = np.array([0, *(n for n, row in enumerate(rows) if row[2]), len(rows)])
    expected = [
        "".join(a + b for a, b, _ in rows[start:stop])
        for start, stop in pairwise(bounds)
    ]
    assert interleave(columns, bounds).to_pylist() == expected


@pytest.mark.parametrize(
    "template",
    [
        {"any_role": TurnDelimiters("<<SYS>>", "<end>", "<sep>")},
        {"any_role": TurnDelimiters("<a>", "<end>")},
        {
            "any_role": TurnDelimiters("<a>", "<end>", "<sep>"),
            "roles": {"user": TurnDelimiters("<a>u", "<end>")},
        },
    ],
)
def test_rejects_templates_that_cannot_round_trip(template):
    with pytest.raises(InvalidInputError):
        ChatTemplate(**template)


@pytest.mark.parametrize("text", ["<s>stray", "<s>[INST]cut off"])
def test_read_turns_rejects_malformed_text(text):
    with pytest.raises(InvalidInputError):
        INSTRUCT.read_turns(text)
