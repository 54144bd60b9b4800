"""Short answers and shared lines that occur in several places."""

from __future__ import annotations

import random
from collections import defaultdict

from sentimill.llm import boilerplate, threads


def test_equal_answers_are_told_apart_by_what_they_answer(spark):
    # Made-up mail: "Thanks a lot" is said in two conversations, and each reply quotes what came before it.
    mail = [
        (1, "How do I read a file?"), (2, "How do I write a table?"),
        (3, "> How do I read a file?\nThanks a lot"), (4, "> How do I write a table?\nThanks a lot"),
        (5, "> > How do I write a table?\n> Thanks a lot\nWelcome"), (6, "> > How do I read  a file?\n> thanks a lot\nMy pleasure"),
        (7, "> Welcome\nA partial quote"),
    ]
    rows = [(i, i, forum, text) for forum in ("f", None) for i, text in ((i + 10 * (forum is None), t) for i, t in mail)]
    found = threads.build_conversations(spark.createDataFrame(rows, "message_id long, sent long, forum string, text string")).collect()
    parents = {3: 1, 4: 2, 5: 4, 6: 3, 7: 5}
    assert {r.message_id: r.parent_id for r in found if r.parent_id} == parents | {i + 10: p + 10 for i, p in parents.items()}


def _cleaned(rows, least):
    sites, first = defaultdict(set), {}
    for doc, site, text in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(" ")) >= boilerplate.MIN_CHARS and doc is not None:
                sites[line.strip(" ")].update({site} - {None})
                first[line.strip(" ")] = min(doc, first.get(line.strip(" "), doc))
    shared = {line for line, found in sites.items() if len(found) >= least}
    return [
        (doc, text if text is None or doc is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in shared or first[x.strip(" ")] == doc))
        for doc, _, text in rows
    ]


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [f"This is line number {i} of the made-up site" for i in range(60)] + ["short", ""]
    # Line i stands on about i / 2 sites, some near the threshold; ids repeat with different texts.
    rows = [(i % 150, f"site{i % 30}", "\n".join([x for j, x in enumerate(lines) if rng.random() < j / 120] + [f"Own and unique words of row {i}"])) for i in range(200)]
    rows += [(7, "site1", None), (8, None, lines[59]), (9, "site2", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = boilerplate.remove_boilerplate(docs, min_sites=20).collect()
    key = lambda row: (row[0], row[1] is None, row[1] or "")
    assert sorted(((r.doc_id, r.text) for r in found), key=key) == sorted(_cleaned(rows, 20), key=key)
    assert sum("Own and unique" in (r.text or "") for r in found) == 200 and any(r.removed_lines for r in found)
