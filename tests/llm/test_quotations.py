"""Test quotation linking on handwritten threads and random trees. All chat turns are synthetic."""

import random
import textwrap

from pyspark.sql.functions import lit

from parcelmill.llm import queries
from parcelmill.llm.quotations import format_chats, link_quotations
from tests.llm.corpus import make_df, prose, read_table_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_text(text: str, prefix: str = "> ") -> str:
    return textwrap.indent(textwrap.fill(text, 30), prefix)


def collect_linked_rows(messages_df) -> list:
    return link_quotations(messages_df).sort("conv_id", "position").collect()


def test_links_replies_to_quoted_messages(spark):
    texts = [
        "Which port is open on Sunday? We ship at noon.",
        "Unrelated: the printer is broken.",
        "Ann wrote:\n\n> WHICH port is\r\n> open on Sunday\n\nNorthport is.",
        "> the printer is broken.\nFixed it.\n> Said nobody here.\nHe said:\nall good",
        "> Ann wrote:\n>> We ship at noon.\n> Northport is.\nThanks, 2 > 1.",
    ]
    other_thread = [(2, 0, "user", "Hello."), (2, 1, "user", "> Northport is.\nWhere?")]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + other_thread
    actual = [
        (row.turn, row.parent_turn, row.depth, row.text, list(map(tuple, row.quotes)))
        for row in collect_linked_rows(make_df(spark, rows, MESSAGES_SCHEMA))
    ]
    assert actual == [
        (0, None, 0, texts[0], []),
        (1, 0, 1, texts[1], []),
        (3, 1, 2, "Fixed it.\nHe said:\nall good", [(1, True, 1)]),
        (2, 0, 1, "Northport is.", [(1, True, 0)]),
        (4, 2, 2, "Thanks, 2 > 1.", [(1, True, 2), (2, True, 0)]),
        (0, None, 0, "Hello.", []),
        (1, 0, 1, "Where?", [(1, False, None)]),
    ]


def test_orders_random_trees_and_skewed_thread_depth_first(cluster_like):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 3, 8, 9, 400, 128, 129]):
        bodies = [prose(1000 * conv_id + turn, 16) for turn in range(size)]
        parents = [
            None,
            *(rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, size)),
        ]
        for turn, parent in enumerate(parents):
            quote = "" if parent is None else quote_text(bodies[parent]) + "\n"
            rows.append((conv_id, turn, "user", quote + bodies[turn]))
        stack = [(0, 0)]
        while stack:
            turn, depth = stack.pop()
            expected.append((conv_id, turn, parents[turn], depth, bodies[turn]))
            stack += [
                (n, depth + 1) for n in reversed(range(size)) if parents[n] == turn
            ]
    rows += rng.choices(rows, k=200) + [rows[100]] * 300
    rng.shuffle(rows)

    linked_df = link_quotations(make_df(cluster_like, rows, MESSAGES_SCHEMA))
    sorted_df = linked_df.sort("conv_id", "position")
    assert (
        sorted_df.select("conv_id", "turn", "parent_turn", "depth", "text").collect()
        == expected
    )
    parts = format_chats(linked_df).filter("conv_id = 5").sort("part").collect()
    assert [len(part.turns) for part in parts] == [256, 144]
    assert parts[0].turns + parts[1].turns == [
        row[1] for row in expected if row[0] == 5
    ]


def test_each_distinct_edge_case_message_appears_once(spark):
    long_text = prose(1, 40_000)
    rows = [
        (None, 0, None, long_text),
        (None, 1, "user", None),
        (None, 1, "user", None),
        (
            None,
            None,
            "assistant",
            quote_text(long_text[-200:], ">" * 5000) + "\n<|im_end|>yes",
        ),
        (1, 0, "user", "> Not written yet.\n>"),
        (1, 5, "user", "Not written yet."),
        (1, 5, "assistant", ""),
    ]
    extra_columns = {
        name: lit("x") for name in ("thread", "message", "position", "level", "quotes")
    }
    linked_df = link_quotations(
        make_df(spark, rows, MESSAGES_SCHEMA).withColumns(extra_columns)
    )
    null_id_row, valid_id_row = format_chats(linked_df).sort("conv_id").collect()

    assert (null_id_row.turns, null_id_row.parent_turns) == ([0, 1, None], [None, 0, 0])
    assert null_id_row.chat == (
        f"<|im_start|>unknown\n{long_text}<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
        "<|im_start|>assistant\n yes<|im_end|>\n"
    )
    assert (
        valid_id_row.turns,
        valid_id_row.parent_turns,
        valid_id_row.n_linked_quotes,
    ) == ([0, 5, 5], [None, 0, 5], 0)


def test_links_long_message_with_deeply_nested_quotes_without_truncation(spark):
    nested_quotes = "".join(
        f"{'>' * level} Xylophone {level}.\n" for level in range(1, 1001)
    )
    rows = [
        (1, 0, "user", "Shopping list\n- XYLOPHONE 1000\n- pears"),
        (1, 1, "user", "Anything else?"),
        (1, 2, "user", nested_quotes + "no\n" * 100_000),
    ]
    reply = collect_linked_rows(make_df(spark, rows, MESSAGES_SCHEMA))[-1]
    assert (reply.parent_turn, reply.text) == (0, "\n".join(["no"] * 100_000))
    assert reply.quotes == [
        *((level, False, None) for level in range(1, 1000)),
        (1000, True, 0),
    ]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_quotations(make_df(spark, [], MESSAGES_SCHEMA))).isEmpty()


def test_conversations_without_quotes_keep_their_order_and_text(spark, sample_dir):
    expected = {}
    messages = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(messages):
        expected[conv_id] = (
            expected.get(conv_id, "") + f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    chats = queries.reply_ordered_chats(spark, sample_dir).collect()
    assert {row.conv_id: row.chat for row in chats} == expected
