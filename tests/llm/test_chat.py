from hypothesis import given, strategies as st

from stockroom.llm import chat

# Made-up texts, built from pieces of control strings.
pieces = st.lists(st.sampled_from(["<", "\\", "/s>", "s>", "</s>", "[", "INST]", "/INST]", "<<SYS>>", "|", "text|>",
                                   "<|text|>", "a", "\n", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(pieces, pieces), max_size=4))
def test_turns_read_back_as_written(turns):
    formatted, spans = chat.format_turns([("assistant", text) for _, text in turns] + turns)
    assert chat.parse_turns(formatted) == [("assistant", text) for _, text in turns] + turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans][:len(turns)] == [text for _, text in turns]


def test_branches_of_a_tree_are_ranked_and_formatted(spark):
    # A made-up tree: 1 has the replies 2 and 3, and 3 has the reply 4.
    nodes = spark.createDataFrame(
        [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 0.1), ("t", 3, 1, "assistant", "good", 0.9),
         ("t", 4, 3, "user", None, None), ("u", 1, None, None, "alone", 1.0)],
        "tree string, node long, parent long, role string, text string, score double")
    rows = {(r.tree, r.branch): chat.parse_turns(r.formatted) for r in chat.format_trees(nodes).collect()}
    assert rows == {("t", 1): [("user", "q"), ("assistant", "good"), ("user", "")],
                    ("t", 2): [("user", "q"), ("assistant", "bad")], ("u", 1): [("", "alone")]}
    assert {r.leaf for r in chat.format_trees(nodes, branches=1).collect()} == {4, 1}
    assert chat.format_trees(nodes.limit(0)).count() == 0


def test_cycles_and_what_hangs_from_them_are_left_out(spark):
    # Made-up links: 1 and 2 reply to each other, 3 hangs from them, 4 to itself; 5, 6 and 9 are sound.
    links = [("t", 1, 2), ("t", 2, 1), ("t", 3, 2), ("t", 4, 4), ("t", 5, 9), ("t", 9, None), ("u", 6, None)]
    nodes = spark.createDataFrame([(*link, "user", str(link[1]), 0.0) for link in links],
                                  "tree string, node long, parent long, role string, text string, score double")
    found = {(r.tree, r.leaf): chat.parse_turns(r.formatted) for r in chat.format_trees(nodes).collect()}
    assert found == {("t", 5): [("user", "9"), ("user", "5")], ("u", 6): [("user", "6")]}


def test_rows_of_a_conversation_keep_their_order_and_repeats(spark):
    # Made-up turns, one of them repeated and one without a number.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, None, None)]
    found = chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (found.n_turns, found.loss_chars) == (4, 2)


def test_rows_without_a_conversation_are_kept(spark):
    # Made-up turns; the other id has more digits than a floating-point number holds.
    large = 2 ** 60 + 1
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bcd"), (large, 0, "assistant", "e")]
    nodes = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.chat_digests(nodes).collect()} == {
        (None, 2, 3), (large, 1, 1)}
