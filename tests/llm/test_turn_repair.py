import itertools
import re
from functools import cache

from hypothesis import given, settings, strategies as st

from stockroom.llm import turn_repair


def plain_edits(initials, faults):
    """The cheapest edits and the least of them, over every sequence of edits up to a generous length."""

    @cache
    def best(i, state):  # state: "" nothing yet, "s", "u", "a"
        options = [(0, "", "")] if i == len(faults) and state in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        if i < len(faults):
            cost, audit, letters = best(i + 1, state)
            options.append((cost + 3, "D" + audit, letters))
            for letter in follows if faults[i] in "-t" else "":
                if letter == initials[i] or letter != "s":
                    cost, audit, letters = best(i + 1, letter)
                    kept = letter == initials[i]
                    options.append((cost + 2 * (not kept) + (faults[i] == "t"), "KR"[not kept] + audit, letter + letters))
        return min(options + inserted(i, state), default=(10 ** 6, "", ""))

    @cache
    def without_insert(i, state):
        options = [(0, "", "")] if i == len(faults) and state in ("", "a") else []
        if i < len(faults):
            cost, audit, letters = best(i + 1, state)
            options.append((cost + 3, "D" + audit, letters))
            for letter in {"": "su", "s": "u", "u": "a", "a": "u"}[state] if faults[i] in "-t" else "":
                if letter == initials[i] or letter != "s":
                    cost, audit, letters = best(i + 1, letter)
                    kept = letter == initials[i]
                    options.append((cost + 2 * (not kept) + (faults[i] == "t"), "KR"[not kept] + audit, letter + letters))
        return min(options, default=(10 ** 6, "", ""))

    def inserted(i, state):  # more than three insertions in a row never pay
        options, letters = [], ""
        for count in range(1, 4):
            state = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
            letters += state
            cost, audit, rest = without_insert(i, state)
            options.append((cost + 2 * count, "I" * count + audit, letters + rest))
        return options

    return best(0, "")


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("usaax"), st.sampled_from("---tbd")), max_size=14))
def test_edits_equal_a_plain_search(turns):
    initials, faults = tuple(t[0] for t in turns), "".join(t[1] for t in turns)
    found = turn_repair.cheapest_edits(initials, faults)
    assert found == plain_edits(initials, faults)
    assert re.fullmatch("(s?(ua)+)?", found[2])


def test_short_conversations_in_every_combination():
    for count in range(5):
        for turns in itertools.product(itertools.product("usa", "-tb"), repeat=count):
            initials, faults = tuple(t[0] for t in turns), "".join(t[1] for t in turns)
            assert turn_repair.cheapest_edits(initials, faults) == plain_edits(initials, faults)


def test_faults_and_repaired_turns(spark):
    # Made-up turns with one fault of each kind.
    rows = [(1, 0, "user", "Why?"), (1, 0, "user", "Why?"), (1, 2, "assistant", "Because"), (1, 5, "user", " \t"),
            (1, 6, "user", "Go on. "), (2, None, "system", "Be kind."), (2, None, None, None), (None, 3, "assistant", "So.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, gaps int")
    more = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired])
             for r in turn_repair.repair_turns(turns.repartition(4), more).collect()}
    assert found == {
        1: (3, 1, 1, 1, 2, 9, "KDKDKI", [("user", "Why?"), ("assistant", "Because"), ("user", "Go on. "), ("assistant", "")]),
        2: (0, 1, 0, 0, 1, 6, "DD", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "So.")])}
    assert turn_repair.repair_turns(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired():
    initials = tuple("ua" * 1000 + "aau" * 300)
    cost, audit, letters = turn_repair.cheapest_edits(initials, "-" * len(initials))
    assert (cost, audit, letters) == plain_steps(initials)


def plain_steps(initials):
    """The same without a table of lengths: the best repair so far for each last role, worked from the end."""
    after = {"u": (2, "I", "a"), "a": (0, "", "")}
    for initial in reversed(initials):
        single = {}
        for last, place in (("u", "a"), ("a", "u")):
            cost, audit, letters = after[last]
            options = [(cost + 3, "D" + audit, letters)]
            cost, audit, letters = after[place]
            options.append((cost + 2 * (initial != place), ("K" if initial == place else "R") + audit, place + letters))
            single[last] = min(options)
        after = {last: min(single[last], (single[place][0] + 2, "I" + single[place][1], place + single[place][2]))
                 for last, place in (("u", "a"), ("a", "u"))}
    return after["a"]
