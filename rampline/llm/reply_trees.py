"""Select the highest-scoring branches of reply trees using iterative self-joins.

Each self-join doubles the distance to a message's known ancestor (pointer jumping), so a thread of
depth d needs log d iterations, and a message drops out once it reaches its root. The traversal
shuffles only ids and scores. A small conversation's texts are then shuffled once, to one partition.
A large conversation's texts stay distributed, and only its selected branches are assembled.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    every,
    greatest,
    inline,
    lit,
    map_from_entries,
    nullif,
    octet_length,
    row_number,
    struct,
    transform,
    when,
)

from rampline.llm.corpus import sanitize_text
from rampline.operators.ordered import with_row_numbers
from rampline.operators.skew import lookup, split_oversized
from rampline.scratch import materialize_to_table

MAX_SMALL_MESSAGES = 1024
MAX_SMALL_BYTES = 8 * 2**20

_JoinFunction = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def _add_row_numbers(
    df: DataFrame, order_by: list[Column], output_col: str, spread: bool
) -> DataFrame:
    """Add 1-based row numbers per conversation, in one task or range-partitioned if ``spread``."""
    if spread:
        numbered = with_row_numbers(df, ["conv_id"], struct(*order_by), output_col)
        return numbered.withColumn(output_col, col(output_col).cast("int"))
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    )


def chain_turns(turns: DataFrame, spread: bool = False) -> DataFrame:
    """Convert turns (conv_id, turn, role, text) to trees where each row replies to the one before.

    All rows are preserved, including duplicates. Rows are ordered by turn (nulls last), role and
    text. ``spread`` avoids sorting a whole conversation in one task, at the cost of a checkpoint.
    """
    order_by = [col("turn").isNull(), col("turn"), sanitize_text("role"), col("text")]
    sanitized = turns.select("conv_id", "turn", "role", sanitize_text().alias("text"))
    return _add_row_numbers(sanitized, order_by, "message_id", spread).select(
        "conv_id",
        "message_id",
        nullif(col("message_id") - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def _add_node_keys(messages: DataFrame) -> DataFrame:
    """Project messages to conv_id, node (a non-null composite key), score, parent, role and text."""

    def build_key(id_col: str) -> Column:
        return struct("conv_id", col(id_col).alias("id"))

    score = col("score").cast("double")
    return messages.select(
        "conv_id",
        build_key("message_id").alias("node"),
        when(F.abs(score) < float("inf"), score).otherwise(0.0).alias("score"),
        when(col("parent_id").isNotNull(), build_key("parent_id")).alias("parent"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )


def _build_parent_pointers(nodes: DataFrame) -> DataFrame:
    """Return one row per node with is_leaf, its parent (``up``), and its own depth and total score.

    Missing parents get a placeholder row of depth 0, so every parent lookup has a match.
    """
    links = nodes.select("node", struct("score", "parent").alias("link"))
    parents = nodes.where("parent IS NOT NULL").select(col("parent").alias("node"))
    return (
        links.unionByName(parents, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("link").alias("link"), every(col("link").isNotNull()).alias("is_leaf")
        )
        .selectExpr(
            "node",
            "is_leaf",
            "link.parent AS up",
            "IF(link IS NULL, 0L, 1L) AS depth",
            "coalesce(link.score, 0) AS total",
        )
    )


def _build_jump_tables(nodes: DataFrame, join: _JoinFunction) -> list[DataFrame]:
    """Build binary lifting tables, where table k maps each node to its 2^k-th ancestor (``up``).

    Each row also holds the depth and total score of the path up to, but excluding, that ancestor.
    In a node's final row, the jump has passed the root and ``up`` is null. In a forest, every
    iteration resolves some nodes until none remain, so no progress means only cycles are left.
    """
    tables = [materialize_to_table(_build_parent_pointers(nodes))]
    active = tables[0].where("up IS NOT NULL")
    previous_count = None
    while (active_count := active.count()) not in (0, previous_count):
        ancestors = active.union(_get_root_path_totals(tables)).selectExpr(
            "node AS up", "up AS beyond", "depth AS depth_above", "total AS total_above"
        )
        next_level = join(active, ancestors, ["up"]).selectExpr(
            "node",
            "is_leaf",
            "beyond AS up",
            "depth + depth_above AS depth",
            "total + total_above AS total",
        )
        tables.append(materialize_to_table(next_level))
        active = tables[-1].where("up IS NOT NULL")
        previous_count = active_count
    return tables


def _get_root_path_totals(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables).where("up IS NULL")


def _rank_leaves(
    tables: list[DataFrame], branches: int | None, spread: bool
) -> DataFrame:
    leaves = _get_root_path_totals(tables).where("is_leaf")
    scored = leaves.selectExpr(
        "node.conv_id", "total / depth AS score", "node", "depth - 1 AS position"
    )
    order_by = [0.0 - col("score"), -col("position"), col("node")]
    ranked = _add_row_numbers(scored, order_by, "branch", spread)
    return ranked if branches is None else ranked.where(col("branch") <= branches)


def _get_path_nodes(nodes: DataFrame, branches: int | None, spread: bool) -> DataFrame:
    """Return conv_id, branch, score, node and position for every node on each selected path."""
    tables = _build_jump_tables(
        nodes, partial(lookup, spread_by="node") if spread else DataFrame.join
    )
    path_nodes = _rank_leaves(tables, branches, spread)
    # Each distance from a leaf has a unique binary decomposition, so each ancestor is visited once.
    for level, table in reversed(list(enumerate(tables[:-1]))):
        step = 2**level
        jumps = table.where("up IS NOT NULL").select("node", "up")
        current = struct("node", "position")
        ancestor = struct(
            col("up").alias("node"), (col("position") - step).alias("position")
        )
        visited = when(col("position") >= step, array(current, ancestor)).otherwise(
            array(current)
        )
        path_nodes = path_nodes.join(jumps, "node", "left").select(
            "conv_id", "branch", "score", inline(visited)
        )
    return path_nodes


def _get_node_contents(nodes: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys`` and node, keeping the highest-scoring row as ``content``."""
    best_row = F.max(struct("score", "parent", "role", "text"))
    return nodes.groupBy(*keys, "node").agg(best_row.alias("content"))


def _join_per_conversation(path_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join message content onto ``path_nodes``, shuffling the texts once, by conv_id."""
    content_by_node = map_from_entries(collect_list(struct("node", "content")))
    contents = _get_node_contents(nodes.repartition("conv_id"), "conv_id")
    content_maps = contents.groupBy("conv_id").agg(content_by_node.alias("said"))
    paths = (
        path_nodes.repartition("conv_id")
        .groupBy("conv_id", "branch", "score")
        .agg(collect_list(struct("node", "position")).alias("path"))
    )
    enriched_path = transform(
        "path", lambda x: x.withField("content", col("said")[x["node"]])
    )
    return content_maps.join(paths, "conv_id").select(
        "conv_id", "branch", "score", inline(enriched_path)
    )


def _join_per_message(path_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join message content onto ``path_nodes``, distributing each conversation to avoid skew."""
    return lookup(
        materialize_to_table(path_nodes),
        _get_node_contents(nodes),
        ["node"],
        spread_by="branch",
    )


def _split_by_size(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split conversations into those that fit in a single row and oversized ones.

    A null conv_id cannot be used as a join key, so it is always treated as oversized.
    """
    n_bytes = octet_length(concat_ws("", "role", "text"))
    row_weight = greatest(n_bytes, lit(MAX_SMALL_BYTES // MAX_SMALL_MESSAGES))
    size = when(col("conv_id").isNull(), MAX_SMALL_BYTES + 1).otherwise(row_weight)
    with_size = df.withColumn("size", size)
    return split_oversized(with_size, ["conv_id"], MAX_SMALL_BYTES, weight="size")


def select_branches_by_size(
    df: DataFrame, branches: int | None, linear: bool = False
) -> list[DataFrame]:
    """Return the ``select_best_branches`` result for small conversations, then for any large ones.

    The first DataFrame can be grouped by conv_id without another shuffle. If ``linear`` is set,
    the input rows are turns, which are first linked using ``chain_turns``.
    """

    def build_nodes(subset: DataFrame, spread: bool) -> DataFrame:
        return _add_node_keys(chain_turns(subset, spread) if linear else subset)

    def find_path_nodes(subset: DataFrame, spread: bool) -> DataFrame:
        # Blank the text to avoid shuffling it. Turns sort by text, but the links are unaffected.
        return _get_path_nodes(
            build_nodes(subset.withColumn("text", lit("")), spread), branches, spread
        )

    link_cols = ["turn"] if linear else ["message_id", "parent_id", "score"]
    small, large = _split_by_size(df.select("conv_id", *link_cols, "role", "text"))
    results = [
        _join_per_conversation(
            find_path_nodes(small, spread=False), build_nodes(small, spread=False)
        )
    ]
    if large is not None:
        results.append(
            _join_per_message(
                find_path_nodes(large, spread=True), build_nodes(large, spread=True)
            )
        )
    message_cols = ("node.id AS message_id", "content.role", "content.text")
    return [
        result.selectExpr("conv_id", "branch", "score", "position", *message_cols)
        for result in results
    ]


def select_best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` root-to-leaf paths (all if None).

    ``messages`` has conv_id, message_id, parent_id, role, text and score. The result has conv_id,
    branch (1-based rank), score (path mean), position (0-based), message_id, role and text. Ties on
    mean score are broken by the longer path, then the smaller leaf id.

    A message with a null or missing parent is a root. Messages whose ancestors form a cycle have no
    root and are excluded. Rows are deduplicated on (conv_id, message_id), keeping the highest
    score. A null conv_id or message_id is treated as a regular value. Null roles and texts become
    empty strings, null or non-finite scores become 0, and empty input produces empty output.
    """
    return reduce(DataFrame.union, select_branches_by_size(messages, branches))
