"""Render chat turns as training text, with the spans that the loss is computed on.

Long conversations are rendered in parts across tasks, so no single task has to hold or receive a whole one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.corpus import sanitize_text
from wattshed.llm.templates import ChatTemplate, unescape
from wattshed.llm.workers import map_rows
from wattshed.session import materialize, materialize_for_join

TURNS_PER_PART = 256
CHARS_PER_PART = 1 << 20

# Null or duplicate turn numbers can make a part arbitrarily large. Skewed parts are split at this row count.
CROWDED_PART = 10_000

INSTRUCT_CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
INSTRUCT_TEMPLATE = """
{{- bos_token -}}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST] {{ message.content | escape }} [/INST]
    {%- elif message.role == 'assistant' -%}
        [ROLE]assistant[/ROLE]
        {%- generation -%}
            {{ message.content | escape }}{{ eos_token if train_on_eos }}
        {%- endgeneration -%}
        {{ eos_token if not train_on_eos }}
    {%- else -%}
        [ROLE]{{ message.role | escape }}[/ROLE]{{ message.content | escape }}{{ eos_token }}
    {%- endif -%}
{%- endfor -%}
{{- '[ROLE]assistant[/ROLE]' if add_generation_prompt -}}
"""

_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL
)
_RENDERED_SCHEMA = "text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_DIGESTS_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)


def instruct_template(
    add_generation_prompt: bool = False, train_on_eos: bool = False
) -> ChatTemplate:
    """Return the built-in template, optionally appending a generation prompt or including EOS in the loss."""
    return ChatTemplate(
        INSTRUCT_TEMPLATE,
        INSTRUCT_CONTROL_STRINGS,
        bos_token="<s>",
        eos_token="</s>",
        add_generation_prompt=add_generation_prompt,
        train_on_eos=train_on_eos,
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered by `instruct_template` back into (role, content) pairs."""
    for match in _INSTRUCT_TURN_PATTERN.finditer(text):
        user_content, role, content = match.groups()
        yield (
            ("user", unescape(user_content))
            if role is None
            else (unescape(role), unescape(content))
        )


def _chunk_turns(turns: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    chunk, n_chars = [], 0
    for turn in turns:
        chunk.append(turn)
        n_chars += len(turn[0]) + len(turn[1])
        if n_chars >= CHARS_PER_PART or len(chunk) == TURNS_PER_PART:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _assign_parts(df: DataFrame) -> DataFrame:
    """Add ``part`` and ``piece`` keys, which increase in turn order and split a conversation into bounded groups."""
    long_convs = (
        df.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .where(F.col("count") > TURNS_PER_PART)
    )
    long_convs = materialize_for_join(long_convs, "long-conversations")
    part = F.when(
        F.col("count").isNotNull(), F.floor(F.col("turn") / TURNS_PER_PART)
    ).alias("part")
    df = df.join(
        long_convs, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
    ).select(*df.columns, part)
    df = df.withColumn("piece", F.lit(0))
    if long_convs.where(F.col("count") >= CROWDED_PART).isEmpty():
        return df
    part_key = F.struct("conv_id", "part")
    skewed_parts = (
        df.groupBy(part_key.alias("place"))
        .count()
        .where(F.col("count") >= CROWDED_PART)
    )
    skewed_parts = materialize_for_join(skewed_parts, "crowded-parts")
    if skewed_parts.isEmpty():
        return df
    # Range boundaries are sampled and may change on recomputation, so materialize the assignment before using it.
    skewed_turns = df.join(
        skewed_parts, part_key == F.col("place"), "left_semi"
    ).withColumn("lot", F.rand())
    skewed_turns = skewed_turns.repartitionByRange(
        "conv_id", F.asc_nulls_last("turn"), "role", "text", "lot"
    ).drop("lot")
    skewed_turns = materialize(
        skewed_turns.withColumn("piece", F.spark_partition_id()), "tied-turns"
    )
    return df.join(skewed_parts, part_key == F.col("place"), "left_anti").union(
        skewed_turns
    )


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, by default with `instruct_template`.

    Turns are ordered by number with nulls last, then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored.
    Turns are never truncated, and empty input produces empty output.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``total_turns``, ``text`` and ``loss_spans`` (code point
    offsets into that text). A conversation is one row unless it exceeds `TURNS_PER_PART` or
    `CHARS_PER_PART`; in that case, concatenate its rows in ``first_turn`` order to get the full text.
    """
    template = template or instruct_template()
    df = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    df = _assign_parts(df)
    group_keys = ("conv_id", "part", "piece")
    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("part"), "piece")
    )
    headers = df.groupBy(*group_keys).count()
    headers = headers.withColumns(
        {
            "first": running_count - F.col("count"),
            "total": F.sum("count").over(conv_window),
        }
    )
    # Sort each group's header row ahead of its turns to avoid sending the text through a join.
    sorted_df = (
        df.unionByName(headers.drop("count"), allowMissingColumns=True)
        .repartition(*group_keys)
        .sortWithinPartitions(
            *group_keys,
            F.asc_nulls_last("total"),
            F.asc_nulls_last("turn"),
            "role",
            "text",
        )
        .select(*group_keys, "first", "total", "role", "text")
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, *_), group_rows in groupby(rows, itemgetter(0, 1, 2)):
            first_turn, total_turns = next(group_rows)[3:5]
            for chunk in _chunk_turns(row[5:] for row in group_rows):
                yield conv_id, first_turn, len(chunk), total_turns, *template.render(
                    chunk, first_turn, total_turns
                )
                first_turn += len(chunk)

    schema = f"conv_id BIGINT, first_turn BIGINT, n_turns BIGINT, total_turns BIGINT, {_RENDERED_SCHEMA}"
    return map_rows(sorted_df, render_partition, schema)


def _digest_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, spans in parts:
            formatted_chars += len(text)
            for role, content in parse_turns(text):
                n_turns += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in spans:
                loss_text = unescape(text[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Parse text in the built-in format and compute checksums for comparison with the source turns.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each role and text, newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``.
    The input is read once. Single-row conversations are hashed without a shuffle. SHA-256 is sequential,
    so the parts of a longer conversation are materialized and then streamed through a single task.
    """

    def digest_single_part_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for is_single_part, conv_id, first_turn, *content in rows:
            if is_single_part:
                yield *next(_digest_conversations([(conv_id, *content)])), *[None] * 3
            else:
                yield conv_id, *[None] * 5, first_turn, *content

    part_cols = ["first_turn", "text", "loss_spans"]
    flagged = formatted.select(
        F.col("n_turns") == F.col("total_turns"), "conv_id", *part_cols
    )
    first_pass = materialize(
        map_rows(
            flagged,
            digest_single_part_conversations,
            f"{_DIGESTS_SCHEMA}, first_turn BIGINT, {_RENDERED_SCHEMA}",
        ),
        "chat-digests",
    )
    parts = first_pass.dropna(subset=["first_turn"]).select("conv_id", *part_cols)
    parts = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .drop("first_turn")
    )
    return (
        first_pass.where(F.isnull("first_turn"))
        .drop(*part_cols)
        .union(map_rows(parts, _digest_conversations, _DIGESTS_SCHEMA))
    )
