"""Convert reply trees into training conversations using only DataFrame operations.

Pointer jumping finds each message's root in `log2(d)` self-joins for a tree of depth `d`, giving every leaf its
path length and score. The top-ranked leaves of each tree are selected, and the jump tables are reused to expand
their paths. These joins carry only ids and numbers. Text is shuffled twice at the end, first by message and then
by path, and no aggregation collects more than one path, which is a single output row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnotnull,
    length,
    lit,
    nanvl,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from skytally.functions.columns import make_struct
from skytally.llm.chat_template import ChatTemplate
from skytally.llm.frames import (
    salted_lookup_join,
    stored,
    materialize_with_metrics,
    sanitize_text,
)
from skytally.operators.timeline import Timeline

TEMPLATE = ChatTemplate()
TURNS_PER_SLICE = 4096
TURN_ORDER = Timeline(("conv_id",), "place", slice_seconds=TURNS_PER_SLICE)
NULL_TURN_SENTINEL = 2**63 - 1


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = TEMPLATE,
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree as conversations, one row per path.

    Reads only `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by highest mean score, then
    greatest length, then smallest leaf id. The output has `root_id`, `leaf_id`, `branch_rank`, `branch_score`, the
    `formatted` text and `loss_spans`. The spans locate the text of `loss_roles` messages in `formatted`, as
    zero-based ranges in characters (`start`, `length`) and UTF-8 bytes (`byte_start`, `bytes`).

    A null role or text is treated as empty, and a null or NaN score as zero. A message with a null or missing
    parent is a root. Rows are deduplicated by id, keeping the highest score. Messages with a null id, and those in
    or descended from a cycle, are dropped. Empty input produces empty output.
    """
    cleaned = messages.filter(col("message_id").isNotNull()).select(
        "message_id",
        make_struct(
            score=nanvl(zeroifnull(col("score").cast("double")), lit(0.0)),
            parent_id="parent_id",
        ).alias("link"),
        make_struct(role=sanitize_text("role"), text=sanitize_text("text")).alias(
            "said"
        ),
    )
    links = (
        cleaned.groupBy("message_id")
        .agg(F.max("link").alias("link"))
        .select("message_id", "link.*")
    )
    contents = cleaned.groupBy("message_id").agg(
        F.max(struct("link", "said"))["said"].alias("said")
    )
    return _format_best_paths(
        links, contents.select("message_id", "said.*"), template, branches, loss_roles
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format linear conversations (`conv_id`, an integer `turn`, `role`, `text`) as single-branch trees.

    The output has `conv_id`, `formatted` and `loss_spans`. All rows are kept, including duplicates. Null turns sort
    last, ties are broken by role and text, and rows with a null `conv_id` form one conversation. A null role or
    text is treated as empty, other columns are ignored, and empty input produces empty output.
    """
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    contents = conversations.select(_turn_id().alias("message_id"), *text_cols)
    paths = _format_best_paths(
        build_reply_links(conversations), contents, template, 1, loss_roles
    )
    return paths.select("root_id.conv_id", "formatted", "loss_spans")


def build_reply_links(conversations: DataFrame) -> DataFrame:
    """Link each distinct turn to the previous one, without reading text. Long conversations are sorted in slices."""
    turns = conversations.select(_turn_id().alias("id")).select("id.*").distinct()
    return TURN_ORDER.neighbours(turns, before=["place"]).select(
        make_struct(conv_id="conv_id", place="place").alias("message_id"),
        when(
            isnotnull("previous_place"),
            make_struct(conv_id="conv_id", place="previous_place"),
        ).alias("parent_id"),
        lit(0.0).alias("score"),
    )


def _turn_id() -> Column:
    return make_struct(
        conv_id="conv_id",
        place=coalesce(col("turn").cast("bigint"), lit(NULL_TURN_SENTINEL)),
    )


def _format_best_paths(
    links: DataFrame,
    contents: DataFrame,
    template: ChatTemplate,
    branches: int,
    loss_roles: Sequence[str],
) -> DataFrame:
    """Format the top paths. `links` has one row per `message_id`; each matching row in `contents` becomes a turn."""
    jump_tables, root_paths = _build_jump_tables(links)
    best_leaves = stored(_select_best_leaves(root_paths, jump_tables[0], branches))
    turns = (
        _expand_paths(best_leaves, jump_tables)
        .join(contents, "message_id")
        .drop("message_id")
    )
    conversations = _format_turns(turns, template, loss_roles).join(
        best_leaves, "leaf_id"
    )
    return conversations.select(
        "root_id", "leaf_id", "branch_rank", "branch_score", "formatted", "loss_spans"
    )


def _build_jump_tables(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables and each resolved message's root (`top`), path length (`turns`) and `total` score.

    Table `k` holds the messages whose root is still unresolved, with the `2^k`-th ancestor as `next_id`. Resolved
    messages are not materialised again, so a few deep trees add little cost. Only cycles remain in the last table.
    """
    step = links.selectExpr(
        "message_id",
        "parent_id AS next_id",
        "message_id AS top",
        "1L AS turns",
        "score AS total",
    )
    jump_tables = []
    resolved = []
    unresolved_count = None
    while True:
        current, metrics = materialize_with_metrics(step, climbing=count("next_id"))
        jump_tables.append(current.filter("next_id IS NOT NULL"))
        paths = reduce(DataFrame.union, resolved, current)
        resolved.append(current.filter("next_id IS NULL"))
        if metrics["climbing"] in (0, unresolved_count):
            return jump_tables, reduce(DataFrame.union, resolved)
        unresolved_count = metrics["climbing"]
        ancestors = paths.select(
            col("message_id").alias("next_id"),
            struct(*paths.columns[1:]).alias("above"),
        )
        step = salted_lookup_join(
            jump_tables[-1], ancestors, ["next_id"], "message_id", "left"
        ).selectExpr(
            "message_id",
            "above.next_id",
            "coalesce(above.top, top) AS top",
            "turns + zeroifnull(above.turns) AS turns",
            "total + zeroifnull(above.total) AS total",
        )


def _select_best_leaves(
    root_paths: DataFrame, replies: DataFrame, branches: int
) -> DataFrame:
    """Select each tree's top leaves. Spark also applies the rank limit pre-shuffle, so wide trees cause no skew."""
    parents = replies.selectExpr("next_id AS message_id").distinct()
    leaves = root_paths.join(parents, "message_id", "left_anti")
    paths = leaves.selectExpr(
        "top AS root_id",
        "message_id AS leaf_id",
        "turns",
        "total / turns AS branch_score",
    )
    rank_window = Window.partitionBy("root_id").orderBy(
        desc("branch_score"), desc("turns"), "leaf_id"
    )
    return paths.withColumn("branch_rank", row_number().over(rank_window)).filter(
        col("branch_rank") <= branches
    )


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """List each path's messages by `turn`. Each distance from a leaf has one binary decomposition, so none repeats."""
    path_messages = leaves.selectExpr(
        "leaf_id", "leaf_id AS message_id", "turns - 1 AS turn"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        joined = path_messages.filter(col("turn") >= 2**level).join(
            jump_table, "message_id"
        )
        ancestors = joined.selectExpr(
            "leaf_id", "next_id AS message_id", f"turn - {2**level} AS turn"
        )
        path_messages = path_messages.unionByName(stored(ancestors))
    return path_messages


def _format_turns(
    turns: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    """Render each path's text and loss spans. Repartition first to avoid shuffling both raw and escaped text."""
    parts = turns.repartition("leaf_id").withColumns(
        {"opening": template.opening(col("role")), "body": template.escape("text")}
    )
    turn_text = concat("opening", "body", lit(template.turn_end))
    window = (
        Window.partitionBy("leaf_id")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    char_offset, byte_offset = (
        zeroifnull(F.sum(size(turn_text)).over(window))
        for size in (length, octet_length)
    )
    span = make_struct(
        start=(char_offset + length("opening")).cast("int"),
        length=length("body"),
        byte_start=(byte_offset + octet_length("opening")).cast("int"),
        bytes=octet_length("body"),
    )
    loss_span = when(col("role").isin(*loss_roles), span)
    rendered = parts.select(
        "leaf_id",
        char_offset.alias("begin"),
        turn_text.alias("whole"),
        loss_span.alias("span"),
    )
    sorted_turns = sort_array(collect_list(struct("begin", "whole")))
    return rendered.groupBy("leaf_id").agg(
        array_join(sorted_turns["whole"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )
