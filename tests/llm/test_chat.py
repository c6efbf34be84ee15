from __future__ import annotations

import hashlib
from itertools import groupby
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.llm.samples import sort_rows
from tests.settings import temporary_settings
from wattshed.llm.chat import (
    INSTRUCT_CONTROL_STRINGS,
    format_chats,
    instruct_template,
    compute_round_trip_digests,
    parse_turns,
)
from wattshed.llm.corpus import read_table
from wattshed.llm.template_syntax import (
    Block,
    Constant,
    Name,
    Output,
    TemplateError,
    parse_template,
)
from wattshed.llm.templates import ChatTemplate, fold_constants, unescape

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

# All chat turns here are synthetic test data.
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*INSTRUCT_CONTROL_STRINGS, "\\", "[", "<", "/s>", " ", "\n", "é🙂"]
    )
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def expected_digests(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(transcript).hexdigest(),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_any_conversation_round_trips(turns):
    text, spans = instruct_template().render(turns)
    assert list(parse_turns(text)) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def test_instruct_template_options():
    template = instruct_template(add_generation_prompt=True, train_on_eos=True)
    text, [(start, end)] = template.render([("user", "Hi</s>"), ("assistant", "Yes")])
    assert (
        text
        == r"<s>[INST] Hi<\/s> [/INST][ROLE]assistant[/ROLE]Yes</s>[ROLE]assistant[/ROLE]"
    )
    assert text[start:end] == "Yes</s>"


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            r"{{ '<' + m['role'] | upper + '>\n' ~ m.content | trim }}",
            "<USER>\nq<BOT>\na",
        ),
        ("{{ loop.index ~ '/' ~ loop.length }}{{ ', ' if not loop.last }}", "1/2, 2/2"),
        (
            "{% if loop.index0 % 2 == 1 and m.role not in ['user', 'x'] %}odd{% else %}-{% endif %}",
            "-odd",
        ),
        (" {#- note -#} {{ '}}' }} {{- none or m.content | length - 1 }}", "}}2}}0"),
    ],
)
def test_renders_supported_template_syntax(body, text):
    assert ChatTemplate(wrap_in_message_loop(body), m="hidden").render(
        [("user", " q "), ("bot", "a")]
    ) == (text, [])


def test_constants_are_folded():
    tree = parse_template(
        "a{{ x ~ (1 + 2) }}{% if off %}{{ gone }}{% elif x == 'b' %}c{% endif %}{{ y }}"
    )
    assert fold_constants(tree, {"x": "b", "off": False}) == Block(
        (Output(Constant("ab3c")), Output(Name("y")))
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.content.__class__ }}"),
        wrap_in_message_loop("{{ m.items }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m.content | eval }}"),
        wrap_in_message_loop("{{ __builtins__ }}"),
        wrap_in_message_loop("{% import os %}"),
        wrap_in_message_loop("{{ raise_exception('no') }}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{{ m.role"),
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source).render([("user", "q")])


def test_handles_edge_case_rows_and_multipart_conversations(spark, either_join):
    long_conversation = [
        (9, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(-5, 900)
    ]
    rows = [
        (1, 0, "user", None),
        (1, None, None, "[INST]"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows += [
        (None, 0, "assistant", "é" * 1_100_000),
        (None, 1, "user", ""),
        *[(2, 7, "user", "again")] * 600,
        *long_conversation,
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("part", "first", "count")}
    )
    formatted_df = format_chats(turns_df)
    assert collect_sorted(
        compute_round_trip_digests(formatted_df), *DIGEST_COLUMNS
    ) == sort_rows(expected_digests(rows))
    parts = collect_sorted(formatted_df.where("conv_id = 9"), "first_turn", "text")
    assert len(parts) == 5
    assert (
        "".join(text for _, text in parts)
        == instruct_template().render([row[2:] for row in long_conversation])[0]
    )
    assert compute_round_trip_digests(format_chats(turns_df.limit(0))).collect() == []


def test_skewed_null_turn_numbers_are_split_across_tasks(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr("wattshed.llm.chat.CROWDED_PART", 500)
    rows = [
        (None, None, "user", f"said {n % 7 * n}" if n % 2 else "again")
        for n in range(3000)
    ]
    rows += [(None, turn, "assistant", "numbered") for turn in range(300)] + [
        (1, None, "user", "alone")
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
        turns_per_task_df = (
            formatted_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .sum("n_turns")
        )
        assert max(num_turns for _, num_turns in turns_per_task_df.collect()) < 3000
        assert collect_sorted(
            compute_round_trip_digests(formatted_df), *DIGEST_COLUMNS
        ) == sort_rows(expected_digests(rows))


def test_round_trip_renders_each_turn_once(spark):
    render_count = spark.sparkContext.accumulator(0)
    template = instruct_template()
    spy_template = SimpleNamespace(
        render=lambda turns, *args: render_count.add(len(turns))
        or template.render(turns, *args)
    )
    rows = [
        (conv_id, turn, "user", "hello")
        for conv_id, num_turns in enumerate([3, 600])
        for turn in range(num_turns)
    ]
    digests_df = compute_round_trip_digests(
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), spy_template)
    )
    assert collect_sorted(digests_df, "n_turns") == [(3,), (600,)]
    assert render_count.value == len(rows)


def test_sample_round_trips(spark, sample_folder):
    turns_df = read_table(spark, sample_folder, "conversations")
    assert collect_sorted(
        compute_round_trip_digests(format_chats(turns_df)), *DIGEST_COLUMNS
    ) == sort_rows(expected_digests(turns_df.collect()))
