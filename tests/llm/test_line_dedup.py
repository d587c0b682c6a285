"""Line deduplication against a plain Python version and on odd rows."""

from __future__ import annotations

import random

from starledger.llm.line_dedup import drop_repeated_lines


def by_hand(docs: dict[int, str]) -> dict[int, str]:
    """Remove the lines of each three-line window that began before, in order of id and position."""
    seen: dict[tuple[str, ...], tuple[int, list[int]]] = {}
    out = {}
    for key, text in sorted(docs.items()):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed = set()
        for j in range(len(filled) - 2):
            places = filled[j : j + 3]
            first_key, first_places = seen.setdefault(tuple(lines[i].strip(" \t\r") for i in places), (key, places))
            if (first_key, first_places) != (key, places):
                removed.update(set(places) - set(first_places if first_key == key else []))
        out[key] = "\n".join(line for i, line in enumerate(lines) if i not in removed)
    return out


def test_matches_plain_python(spark):
    rng = random.Random(5)
    blocks = ["a\nb\nc", "c\nd\ne\nf", "a\n\nb \nc", "x", "", "f\nf\nf\nf\nf", "g\nh"]
    docs = {i: "\n".join(rng.choice(blocks) for _ in range(rng.randint(0, 6))) for i in range(60)}
    out = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == by_hand(docs)


def test_repeated_neighbours_do_not_keep_a_passage(spark):
    docs = {1: "p\nq\nr", 2: "a\np\nq\nr\nb", 3: "a\np\nq\nr\nb"}
    out = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "p\nq\nr", 2: "a\nb", 3: ""} == by_hand(docs)


def test_odd_rows(spark):
    rows = [(1, "a\nb\nc", 9), (None, "a\nb\nc", 8), (2, None, 7), (3, "", 6), (4, "q\na\nb\nc\nz", 5), (4, "q\na\nb\nc\nz", 5)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, marks int"))
    assert out.columns == ["doc_id", "text", "marks", "n_lines", "n_removed"]
    found = {(r.doc_id, r.marks): (r.text, r.n_lines, r.n_removed) for r in out.collect()}
    assert found == {  # the row without an id sorts first and keeps its lines
        (None, 8): ("a\nb\nc", 3, 0),
        (1, 9): ("", 3, 3),
        (2, 7): (None, 0, 0),
        (3, 6): ("", 1, 0),
        (4, 5): ("q\nz", 5, 3),
    }
    assert out.count() == len(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_main_path_has_no_python(spark):
    plan = drop_repeated_lines(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
