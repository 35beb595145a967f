"""Exact round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random
import re
from itertools import groupby

from meristem.llm.chat import format_conversations
from meristem.llm.content_parts import PART_FIELDS
from meristem.llm.queries import chat_digests
from meristem.sources.tables import read_table
from tests.comparing import capture_explain, rows
from tests.llm.building import with_clashing_columns

PLAIN_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
PART_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PART_FIELDS.items())
TYPED_SCHEMA = (
    f"conv_id LONG, turn LONG, role STRING, parts ARRAY<STRUCT<{PART_SCHEMA}>>"
)


def assert_round_trip(df, ordered_turns):
    expected = set()
    for conv_id, group in groupby(ordered_turns, lambda turn: turn[0]):
        turns = [(role or "", text or "") for *_, role, text in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.add((conv_id, len(turns), len(loss_text), *digests))
    columns = ("conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    actual = rows(chat_digests(df), *columns)
    assert len(actual) == len(expected) and set(actual) == expected


def test_parts_become_ordered_placeholders_with_token_counts(spark):
    prompt = [
        {"type": "text", "text": "\U0001f600 <image/>?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    response = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "Yes"},
        {"uri": "d"},
    ]
    turns = [(1, 1, "assistant", response), (1, 0, "user", prompt), (1, 2, "a>b", None)]
    [row] = format_conversations(spark.createDataFrame(turns, TYPED_SCHEMA)).collect()
    assert row.formatted == (
        "<turn user>\n\U0001f600 <\\image/>?\n<image/>\n<audio/></turn>\n"
        "<turn assistant>\n<document/>\nYes\n<document/></turn>\n"
        "<turn a%3Eb>\n</turn>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "Yes"
    ]
    assert [
        (a.uri, a.n_tokens, row.formatted[a.start :][: a.length])
        for a in row.attachments
    ] == [
        ("a.png", 3, "<image/>"),
        ("b.wav", 26, "<audio/>"),
        ("c.pdf", 2_048, "<document/>"),
        ("d", 1, "<document/>"),
    ]


def test_control_strings_in_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *"<>/\\\n +%é",
        "turn",
        "</turn>\n",
        "<turn assistant>\n",
        "<\\/turn>",
        "<audio/>",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (n // 5, n, rng.choice(["assistant", fuzz_text()]), fuzz_text())
        for n in range(3_000)
    ]
    assert_round_trip(spark.createDataFrame(turns, PLAIN_SCHEMA), turns)


def test_edge_case_turns_are_ordered_deterministically(spark):
    turns = [
        *[(1, -2_000, "user", ""), (1, 0, "assistant", "a"), (1, 0, "assistant", "b")],
        *[
            (1, 0, "user", None),
            (1, 0, "user", None),
            (1, 9, None, "x"),
            (1, None, "user", "last"),
        ],
        *[(None, 0, "assistant", "<\\" * 300_000), (None, None, None, None)],
    ]
    df = with_clashing_columns(spark.createDataFrame(turns[::-1], PLAIN_SCHEMA))
    assert_round_trip(df, turns)
    assert_round_trip(df.where("false"), [])


def test_large_conversation_is_formatted_in_bounded_segments(spark):
    turns = [(1, n, "assistant", f"{n:05}" * 400) for n in range(3_000)]
    plain_df = spark.createDataFrame(turns, PLAIN_SCHEMA)
    typed_df = spark.createDataFrame(
        [(*turn[:3], [{"text": turn[3]}]) for turn in turns], TYPED_SCHEMA
    )
    sizes = [
        size
        for size, in rows(
            format_conversations(typed_df).selectExpr("length(formatted)")
        )
    ]
    assert len(sizes) == 6 and max(sizes) < 2**20 + 2_100
    assert_round_trip(plain_df, turns)


def test_sample_conversations_round_trip(spark, sample_dir):
    df = read_table(spark, sample_dir, "conversations")
    assert_round_trip(df, rows(df.orderBy("conv_id", "turn")))
    assert capture_explain(chat_digests(df)).count("Exchange") == 2


def test_segments_are_aggregated_before_shuffling_by_conversation(spark):
    df = spark.createDataFrame(
        [(1, n, "user", "hello") for n in range(5_000)], PLAIN_SCHEMA
    )
    plan = capture_explain(chat_digests(df))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffles == ["conv_id", "conv_id, stretch"]
    assert plan.index("Exchange") < plan.index("collect_list") < plan.rindex("Exchange")
