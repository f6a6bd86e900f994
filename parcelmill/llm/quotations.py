"""Convert message threads into chat transcripts by linking quotes to their source messages.

A line's leading `>` markers give its quote level. The text at each level is split into passages,
which are normalised and hashed. Quoted passages are joined to the message they originated in.
Each reply is then ordered after the message it quotes, and the quoted text is removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelmill.llm.columns import let, null_to_empty
from parcelmill.llm.reply_trees import traverse_depth_first
from parcelmill.llm.scratch import store, store_and_clean_up
from parcelmill.operators.ordered import OrderedGroups, over_ordered_groups

_QUOTE_PREFIX_CHARS = " \t>"
_ATTRIBUTION_PATTERN = r"\b(wrote|writes|said|schrieb|écrit|escribió) ?:\s*$"
_CLAUSE_END_PATTERN = r"[.!?:;](?=\s)"
# Text is lowercased before splitting, so an uppercase delimiter cannot collide with the content.
_SPLIT_MARKER = "X"
_MESSAGE_KEY = ["thread", "message"]
_NODE_KEY = ["thread", "number"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as `opening`, role, newline, text and `closing`."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    unknown_role: str = "unknown"

    def render(self, role: Column, text: Column) -> Column:
        """Render a message, replacing embedded markers with spaces to prevent role injection."""
        content = concat(coalesce(role, lit(self.unknown_role)), lit("\n"), text)
        for marker in (self.opening, self.closing):
            content = replace(content, lit(marker), lit(" "))
        return concat(lit(self.opening), content, lit(self.closing + "\n"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Place each message (`conv_id`, `turn`, `role`, `text`) in its conversation's reply tree.

    The source of a quote level is the earlier message that originated the largest share of its
    text, with ties going to the later message. A message's parent is the source of its shallowest
    linked level, falling back to the previous message. The result has the four input columns, with
    quotes and their "... wrote:" attribution lines removed from `text`, plus:

    - `position` in depth-first reply order, and `depth`, both zero-based;
    - `parent_turn`, which is null for the first message;
    - `quotes`: each quote `level`, whether it is `linked`, and the `turn` of its source.

    Null conversation ids form one conversation. Null turns sort last, and a hash of role and text
    breaks ties between equal turns. Null text is treated as empty, and long text is not truncated.
    Rows are deduplicated, empty input gives empty output, and other columns are ignored.
    """
    content_hash = xxhash64(col("role").isNull(), "role", null_to_empty("text"))
    keyed_messages = messages.select(
        struct("conv_id").alias("thread"),
        struct(
            isnull("turn").alias("late"), "turn", content_hash.alias("digest")
        ).alias("message"),
        "role",
        null_to_empty("text").alias("text"),
    )
    positions = store_and_clean_up(
        messages.sparkSession,
        "reply-places",
        lambda: _compute_tree_positions(keyed_messages),
    )
    unquoted_text = let(_parse_lines(col("text")), _strip_quoted_lines)
    cleaned = keyed_messages.select(
        *_MESSAGE_KEY, "role", unquoted_text.alias("text")
    ).dropDuplicates(_MESSAGE_KEY)
    joined = cleaned.join(positions, _MESSAGE_KEY)
    return joined.select(
        "thread.conv_id", "message.turn", *joined.drop(*_MESSAGE_KEY).columns
    )


def format_chats(
    linked_messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = 256,
) -> DataFrame:
    """Render the output of `link_quotations` as one `chat` per `conv_id` and `part`.

    Conversations longer than `part_messages` are split into parts, which bounds row size without
    truncation. `turns` and `parent_turns` list each part's messages in order.
    """
    rendered = template.render(col("role"), col("text")).alias("rendered")
    part = floor(col("position") / part_messages).alias("part")
    message = struct("position", "turn", "parent_turn", rendered)
    parts = linked_messages.groupBy("conv_id", part).agg(
        sort_array(collect_list(message)).alias("messages"),
        F.sum(size(F.filter("quotes", lambda quote: quote["linked"]))).alias(
            "n_linked_quotes"
        ),
    )
    return parts.select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        col("messages.parent_turn").alias("parent_turns"),
        "n_linked_quotes",
        array_join("messages.rendered", "").alias("chat"),
    )


def _strip_quote_prefix(line: Column) -> Column:
    return ltrim(line, lit(_QUOTE_PREFIX_CHARS))


def _quote_level(line: Column) -> Column:
    prefix = left(line, octet_length(line) - octet_length(_strip_quote_prefix(line)))
    return octet_length(prefix) - octet_length(replace(prefix, lit(">")))


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote `level` and `text`, dropping quote attribution lines."""

    def parse_line(line: Column) -> Column:
        return struct(_quote_level(line).alias("level"), line.alias("text"))

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            line_after_next = get(lines, index + 2)
            level_after_blank = when(
                _strip_quote_prefix(next_line["text"]) == "", line_after_next["level"]
            )
            precedes_quote = (
                greatest(next_line["level"], level_after_blank, lit(0)) > line["level"]
            )
            return ~(precedes_quote & line["text"].rlike(_ATTRIBUTION_PATTERN))

        return F.filter(lines, is_content)

    raw_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return let(transform(raw_lines, parse_line), drop_attributions)


def _strip_quoted_lines(lines: Column) -> Column:
    unquoted_lines = F.filter(lines, lambda line: line["level"] == 0)
    return btrim(array_join(unquoted_lines["text"], "\n"), lit("\n"))


def _group_quote_blocks(lines: Column) -> Column:
    """Group consecutive lines by quote level and return each block's `level` and `passages`."""

    def mark_block_start(line: Column, index: Column) -> Column:
        is_block_start = line["level"] != get(lines, index - 1)["level"]
        return concat(
            when(is_block_start, _SPLIT_MARKER).otherwise(""), lower(line["text"])
        )

    def parse_block(block: Column) -> Column:
        return struct(
            _quote_level(block).alias("level"),
            _extract_passages(block).alias("passages"),
        )

    return transform(
        split(array_join(transform(lines, mark_block_start), "\n"), _SPLIT_MARKER),
        parse_block,
    )


def _extract_passages(block: Column) -> Column:
    """Return the hash (`passage`) and length (`weight`) of each distinct passage in a block.

    Only letters and digits count. Both clauses and lines are treated as passages: clauses still
    match when a quote is re-wrapped, and lines still match when only part of a list is quoted.
    """

    def split_passages(text: Column) -> Column:
        unwrapped = replace(replace(text, lit("\n\n"), lit(_SPLIT_MARKER)), lit("\n"))
        clauses = split(unwrapped, _SPLIT_MARKER)
        lines = split(replace(text, lit(_SPLIT_MARKER)), "\n")
        return array_remove(array_union(clauses, lines), "")

    def fingerprint_passage(passage: Column) -> Column:
        return struct(
            xxhash64(passage).alias("passage"), length(passage).alias("weight")
        )

    # Most stripped characters are spaces, which a literal replace removes much faster than a regex.
    without_spaces = replace(
        regexp_replace(block, _CLAUSE_END_PATTERN, _SPLIT_MARKER), lit(" ")
    )
    return transform(
        let(regexp_replace(without_spaces, r"[^\n\p{L}\p{N}]", ""), split_passages),
        fingerprint_passage,
    )


def _number_messages(keyed_messages: DataFrame) -> DataFrame:
    """Deduplicate and number the messages in each thread.

    Adds a one-based `number`, the previous message key (`before`), `blocks` and the thread `size`.
    """

    def deduplicate_and_number(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        deduplicated = groups.with_previous(df, "message", "before").filter(
            "NOT message <=> before"
        )
        return groups.with_sums(deduplicated, {"messages": lit(1)})

    parsed = keyed_messages.select(
        *_MESSAGE_KEY,
        let(_parse_lines(col("text")), _group_quote_blocks).alias("blocks"),
    )
    numbered = over_ordered_groups(
        parsed, ["thread"], [col("message")], deduplicate_and_number
    )
    return numbered.withColumnsRenamed(
        {"running_messages": "number", "total_messages": "size"}
    )


def _find_passage_origins(passages: DataFrame) -> DataFrame:
    """Find the originating message (`author`: number and turn) of each passage quoted later."""
    is_unquoted = col("level") == 0
    # Message numbers increase with turns, so both minimums come from the same message.
    origin_aggs = [
        F.min(when(is_unquoted, col(name))).alias(name) for name in ("number", "turn")
    ]
    occurrences = passages.groupBy("thread", "passage").agg(
        struct(*origin_aggs).alias("author"),
        F.max(when(~is_unquoted, col("number"))).alias("quoter"),
    )
    return occurrences.filter("author.number < quoter").drop("quoter")


def _resolve_quote_sources(numbered: DataFrame) -> DataFrame:
    """Return each quoting message's `quotes` and the `source` message it replies to, if any."""
    blocks = numbered.select(*_NODE_KEY, "message.turn", inline("blocks"))
    passages = blocks.select(*_NODE_KEY, "turn", "level", inline_outer("passages"))
    origins = store(_find_passage_origins(passages), "originals")
    quoted = passages.filter(col("level") > 0).join(
        origins, ["thread", "passage"], "left"
    )

    source = when(col("author.number") < col("number"), col("author")).alias("source")
    # Repartition by message so that all three aggregations share one shuffle.
    candidates = quoted.select(*_NODE_KEY, "level", source, "weight").repartition(
        *_NODE_KEY
    )
    source_weights = candidates.groupBy(*_NODE_KEY, "level", "source").agg(
        F.sum("weight").alias("weight")
    )
    is_linked = col("source").isNotNull()
    best_source = F.max(when(is_linked, struct("weight", "source")))["source"]
    level_sources = source_weights.groupBy(*_NODE_KEY, "level").agg(
        best_source.alias("source")
    )
    quote = struct("level", is_linked.alias("linked"), "source.turn")
    return level_sources.groupBy(_NODE_KEY).agg(
        sort_array(collect_list(quote)).alias("quotes"),
        F.min(when(is_linked, struct("level", "source")))["source"].alias("source"),
    )


def _compute_tree_positions(keyed_messages: DataFrame) -> DataFrame:
    numbered = store(_number_messages(keyed_messages), "numbered-messages")
    prev_message = when(
        col("number") > 1, struct(expr("number - 1 AS number"), "before.turn")
    )
    parent = coalesce("source", prev_message)
    replies = numbered.join(_resolve_quote_sources(numbered), _NODE_KEY, "left").select(
        *_MESSAGE_KEY,
        "number",
        "size",
        parent["number"].alias("parent"),
        parent["turn"].alias("parent_turn"),
        coalesce("quotes", array()).alias("quotes"),
    )
    nodes = store(replies, "replies")
    positions = nodes.join(traverse_depth_first(nodes), _NODE_KEY)
    return positions.select(*_MESSAGE_KEY, "position", "depth", "parent_turn", "quotes")
