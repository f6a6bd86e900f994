"""Order reply tree messages depth-first without collecting a large tree into a single task.

Small trees are aggregated into one row and ordered by sorting their root-to-node paths. Large trees
use an Euler tour, a linked list of steps that enters and exits each message once. Pointer jumping
(Wyllie, 1979) computes prefix sums over that list in O(log n) joins, where n is the size of the
largest tree. Both methods produce the same order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from parcelmill.llm.scratch import store
from parcelmill.operators.ordered import over_ordered_groups

# Storing all root-to-node paths takes space quadratic in the tree size.
_MAX_MESSAGES_PER_ROW = 128


def traverse_depth_first(nodes: DataFrame) -> DataFrame:
    """Return the zero-based preorder `position` and `depth` for each `thread` and `number`.

    Messages in a thread are numbered from 1 to `size`. Every message except the first has an
    earlier message as its `parent`. Siblings are ordered by `number`.
    """
    max_size = nodes.agg(F.max("size")).first()[0] or 0
    if max_size <= _MAX_MESSAGES_PER_ROW:
        return _traverse_by_paths(nodes)
    is_small = col("size") <= _MAX_MESSAGES_PER_ROW
    return _traverse_by_paths(nodes.filter(is_small)).unionByName(
        _traverse_by_pointer_jumping(nodes.filter(~is_small), max_size)
    )


def _traverse_by_paths(nodes: DataFrame) -> DataFrame:
    def append_path(paths: Column, node: Column) -> Column:
        parent_path = coalesce(get(paths, (node["parent"] - 1).cast("int")), array())
        return concat(paths, array(array_append(parent_path, node["number"])))

    sorted_nodes = sort_array(collect_list(struct("number", "parent"))).alias("nodes")
    paths = aggregate("nodes", array().cast("array<array<long>>"), append_path)
    trees = nodes.groupBy("thread").agg(sorted_nodes)
    ordered = trees.select(
        "thread", posexplode_outer(sort_array(paths)).alias("at", "path")
    )
    return ordered.select(
        "thread",
        element_at("path", -1).alias("number"),
        col("at").cast("long").alias("position"),
        (size("path") - 1).cast("long").alias("depth"),
    )


def _traverse_by_pointer_jumping(nodes: DataFrame, max_size: int) -> DataFrame:
    steps = store(_build_euler_tour(nodes), "walk")
    finished_dfs = []
    stride = 1
    while stride < 2 * max_size:
        steps = store(_jump_pointers(steps), "walk")
        stride = 2 * stride
        is_finished = 2 * col("size") <= stride
        finished_dfs.append(steps.filter(is_finished & (col("step") > 0)))
        steps = steps.filter(~is_finished)
    return reduce(DataFrame.unionByName, finished_dfs).select(
        "thread",
        col("step").alias("number"),
        (col("entered") - 1).alias("position"),
        (col("entered") - col("left") - 1).alias("depth"),
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build an Euler tour in which step `n` enters message `n` and step `-n` exits it."""
    with_prev_sibling = over_ordered_groups(
        nodes.select("thread", "size", "number", "parent"),
        ["thread", "parent"],
        [col("number")],
        lambda df, siblings: siblings.with_previous(df, "number", "elder"),
    )
    last_replies = nodes.groupBy("thread", "parent").agg(
        F.max("number").alias("last_reply")
    )
    linked_nodes = with_prev_sibling.join(
        last_replies.withColumnRenamed("parent", "number"), ["thread", "number"], "left"
    )
    steps_expr = """stack(2,
        number, coalesce(-elder, parent), 1L, 0L,
        -number, coalesce(-last_reply, number), 0L, 1L
    ) AS (step, previous, entered, left)"""
    return linked_nodes.selectExpr("thread", "size", steps_expr)


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Add the `previous` step's sums to each step, then point to that step's predecessor."""
    predecessor = struct("previous", "entered", "left").alias("earlier")
    targets = steps.select("thread", col("step").alias("target"), predecessor)
    # Steps with no predecessor join to themselves to avoid skew on a null join key.
    joined = steps.withColumn("target", coalesce("previous", "step")).join(
        targets, ["thread", "target"]
    )
    has_prev = col("previous").isNotNull().cast("long")
    sums = {
        name: col(name) + has_prev * col(f"earlier.{name}")
        for name in ("entered", "left")
    }
    return joined.withColumns({**sums, "previous": col("earlier.previous")}).select(
        steps.columns
    )
