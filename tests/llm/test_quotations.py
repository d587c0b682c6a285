"""Quotes link messages to those they answer. The chat turns here are made up for the test."""

from __future__ import annotations

from starledger.llm.quotations import link_quotations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_threads_of_a_conversation(spark):
    turns = [
        (1, 0, "a", "Where do we  meet?\nAnd when?"),
        (1, 1, "b", "> Where do we meet?\nAt the station."),
        (1, 2, "c", ">and WHEN?\n\nAt noon."),
        (1, 3, "a", ">> Where do we meet?\n> At the station.\nWhich one?\n"),
        (1, 4, "b", "> > At the station.\n> Which one?\n> unknown line\nThe old one."),
        (1, 5, "c", "Something else"),
        (1, 6, "a", ">> Something else"),
        (2, 1, "b", "> Where do we meet?\nno such message here"),
        (2, 2, "b", "> later\nx"), (2, 3, "b", "later"),
    ]
    out = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in link_quotations(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert out == {
        (1, 0): ("Where do we  meet?\nAnd when?", None, 0, 0),
        (1, 1): ("At the station.", 0, 0, 1),
        (1, 2): ("At noon.", 0, 0, 1),
        (1, 3): ("Which one?", 1, 0, 2),
        (1, 4): ("The old one.", 3, 0, 3),
        (1, 5): ("Something else", None, 5, 0),
        (1, 6): ("", 5, 5, 1),
        (2, 1): ("no such message here", None, 1, 0),
        (2, 2): ("x", None, 2, 0), (2, 3): ("later", None, 3, 0),
    }


def test_recurring_lines(spark):
    turns = [
        (1, 0, "a", "Hi all"), (1, 1, "b", "+1"), (1, 2, "c", "Hi all\n+1"),
        (1, 3, "a", "> Hi all\n> +1\nfine"),  # only turn 2 said both
        (1, 4, "b", "> +1\nwhy?"),  # the latest message that said it
        (1, 5, "c", "One\nTwo\nHi all\n+1\nThree"), (1, 6, "a", "Two"), (1, 7, "a", "> Two\n>\n>> deeper\n> Hi all\nyes"),
        (1, 8, "b", "> One\n> never said\n> Three\nwell"),  # no message has the whole passage
    ]
    out = {r.turn: r.reply_to for r in link_quotations(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert out == {0: None, 1: None, 2: None, 3: 2, 4: 2, 5: None, 6: None, 7: 5, 8: 5}


def test_one_line_said_all_the_time(spark):
    turns = [(1, i, "a", "+1" if i % 3 else "> +1\nyes") for i in range(3000)]
    out = {r.turn: r.reply_to for r in link_quotations(spark.createDataFrame(turns, SCHEMA).repartition(8)).collect()}
    assert out == {i: None if i % 3 or not i else i - 1 for i in range(3000)}


def test_a_long_chain(spark):
    turns = [(7, i, "a", f"> line {i - 1}\nline {i}") for i in range(50)]
    out = {r.turn: (r.reply_to, r.thread, r.depth) for r in link_quotations(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert out == {i: (i - 1 if i else None, 0, i) for i in range(50)}


def test_odd_rows(spark):
    turns = [(1, 0, None, "hi"), (1, 0, "b", "hi"), (1, 1, "b", "> hi"), (None, 2, "b", "> hi"), (1, None, "b", "> hi\nyes"), (1, 3, "b", None)]
    found = link_quotations(spark.createDataFrame(turns, SCHEMA.replace("role", "thread")))
    assert found.columns == ["conv_id", "turn", "text", "reply_to", "thread", "depth"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 0, "hi", None, 0, 0), (1, 0, "hi", None, 0, 0), (1, 1, "", 0, 0, 1), (None, 2, "", None, 2, 0), (1, None, "yes", None, None, 0), (1, 3, None, None, 3, 0)],
        key=str,
    )
    assert link_quotations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_main_path_has_no_python(spark):
    plan = link_quotations(spark.createDataFrame([(1, 0, "a", "b")], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
