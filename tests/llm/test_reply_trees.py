"""Tests for reply tree and conversation formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from skytally.llm.chat_template import ChatTemplate
from skytally.llm.reply_trees import (
    TEMPLATE,
    build_reply_links,
    format_conversations,
    format_reply_trees,
)
from tests.llm.corpus import get_physical_plan

MESSAGES_SCHEMA = (
    "message_id long, parent_id long, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(conversations):
    parsed_columns = {
        "turns": TEMPLATE.turns_of("formatted"),
        "learned": TEMPLATE.masked_texts("formatted", "loss_spans"),
    }
    return conversations.withColumns(parsed_columns).collect()


def compute_top_paths(rows, max_branches):
    by_id = {row[0]: row for row in rows}
    paths_by_root = defaultdict(list)
    for leaf in set(by_id) - {row[1] for row in rows}:
        path = [by_id[leaf]]
        while path[0][1] in by_id:
            path.insert(0, by_id[path[0][1]])
        paths_by_root[path[0][0]].append(
            (-sum(row[4] for row in path) / len(path), -len(path), leaf, path)
        )
    return {
        (root, rank): (leaf, -score, [row[2:4] for row in path])
        for root, paths in paths_by_root.items()
        for rank, (score, _, leaf, path) in enumerate(sorted(paths)[:max_branches], 1)
    }


def test_selected_branches_match_leaf_to_root_traversal(spark, as_if_large):
    rng = random.Random(1)
    parents = {
        message_id: rng.randrange(message_id) if message_id > 4 else None
        for message_id in range(120)
    }
    parents |= (
        {message_id: message_id - 1 for message_id in range(200, 219)}
        | dict.fromkeys(range(300, 400), 299)
        | {299: None}
    )
    rows = [
        (
            message_id,
            parent_id,
            rng.choice(("user", "assistant")),
            f"reply {message_id}",
            float(rng.randrange(3)),
        )
        for message_id, parent_id in parents.items()
    ]

    formatted = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=3
    )
    actual = collect_conversations(formatted)
    assert {
        (row.root_id, row.branch_rank): (
            row.leaf_id,
            row.branch_score,
            [tuple(turn) for turn in row.turns],
        )
        for row in actual
    } == compute_top_paths(rows, 3)
    assert all(
        row.learned == [turn.text for turn in row.turns if turn.role == "assistant"]
        for row in actual
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(formatted)
    )


def test_reply_trees_handle_nulls_duplicates_and_cycles(spark):
    rows = [
        (1, None, None, None, None),
        *[(2, 1, "assistant", "né 😀 <|end|>", float("nan"))] * 2,
        (3, 2, "<|text|>", "x" * 200_000, 1.0),
        (3, 1, "user", "a worse version", -1.0),
        (4, 3, "assistant", "", 0.0),
        (None, 4, "user", "no id", 9.0),
        (10, 11, "user", "in a cycle", 0.0),
        (11, 10, "user", "in a cycle", 0.0),
        (12, 11, "user", "below a cycle", 0.0),
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS turn", "2 AS leaf_id", "3 AS said"
    )
    (row,) = collect_conversations(format_reply_trees(messages, branches=5))
    assert row.turns == [
        ("", ""),
        ("assistant", "né 😀 <|end|>"),
        ("<|text|>", "x" * 200_000),
        ("assistant", ""),
    ]
    assert row.learned == ["né 😀 <|end|>", ""]
    span_texts = [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ]
    assert span_texts == ["né 😀 <\\|end|>", ""]


def test_linear_conversations_preserve_all_rows_in_turn_order(spark):
    rows = [
        (1, 7, "assistant", "b"),
        (1, None, "user", "c"),
        (1, 0, "user", "a"),
        (1, 7, "assistant", "b"),
    ]
    rows += [(None, 0, "user", None)]
    conversations = spark.createDataFrame(rows, TURNS_SCHEMA)
    actual = format_conversations(conversations.withColumn("place", lit(0))).collect()
    answer = "<|turn|>assistant<|text|>b<|end|>"
    assert {row.conv_id: row.formatted for row in actual} == {
        1: f"<|turn|>user<|text|>a<|end|>{answer}{answer}<|turn|>user<|text|>c<|end|>",
        None: "<|turn|>user<|text|><|end|>",
    }


def test_tied_turns_sort_by_role_and_raw_text_and_preserve_loss_spans(spark):
    tied_turns = [
        ("assistant", "</s>"),
        ("assistant", "<A"),
        ("assistant", "é"),
        ("user", ""),
    ]
    rows = [(1, 3, *turn) for turn in reversed(tied_turns)] + [
        (1, -(2**40), "user", "first"),
        (1, 2**40, "user", "last"),
    ]
    (row,) = collect_conversations(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert row.turns == [
        ("user", "first"),
        *tied_turns,
        ("user", "last"),
    ] and row.learned == ["</s>", "<A", "é"]


def test_skewed_conversation_is_linked_across_multiple_partitions(spark, as_if_large):
    links = build_reply_links(
        spark.range(60_000).selectExpr("int(id < 0) AS conv_id", "3 * id AS turn")
    )
    per_partition = links.groupBy(spark_partition_id()).agg(
        expr("count_if(message_id.place - parent_id.place = 3)")
    )
    link_counts = [count for _, count in per_partition.collect()]
    assert sum(link_counts) == 59_999 and max(link_counts) < sum(link_counts) / 3


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(2)
    fragments = [*TEMPLATE.controls, *(control[1:] for control in TEMPLATE.controls)]
    fragments += ["<", "[", "\\", "\\\\", "$1", "\n", "a"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)
    ] + ["if a < b[0]: '\\n'"]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = (
        texts_df.withColumn("safe", TEMPLATE.escape("text"))
        .withColumn("back", TEMPLATE.unescape("safe"))
        .collect()
    )
    assert all(
        row.back == row.text
        and not any(control in row.safe for control in TEMPLATE.controls)
        for row in actual
    )
    assert actual[-1].safe == texts[-1]


def test_rejects_template_that_cannot_round_trip():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="<<SYS>>")


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_reply_trees(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
