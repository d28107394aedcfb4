"""Topics of unexecuted prompts, against all intersections of their word sets."""

import re

import pytest

from fleetlens.plans.topics import gap_topics
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import scan_table


def plain_topics(rows):
    """A topic's words are what all prompts that hold them share, so each is an intersection of prompts."""
    asked = [(frozenset(w for w in re.findall(r"[^\W\d_]+", text.lower()) if len(w) > 2), app)
             for text, decision, app in rows if (text or "").strip() and decision not in (None, "execute")]
    least, closed = max(3, -(-len(asked) // 20)), set()
    for words, _ in asked:
        closed |= {words & c for c in closed} | {words}
    made = set()
    for words in closed:
        holding = [app for held, app in asked if words <= held]
        if len(words) > 1 and len(holding) >= least:
            made.add((" ".join(sorted(words)), len(holding), ";".join(sorted({a for a in holding if a is not None}))))
    return made


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_topics_are_all_closed_word_sets(spark, data_root, dataset):
    traces = scan_table(spark, f"{data_root}/{dataset}", "traces")
    want = plain_topics([tuple(r) for r in traces.select("input", "routing_decision", "app").collect()])
    got = [tuple(r) for r in gap_topics(traces).collect()]
    assert set(got) == want and len(got) == len(want) > 5


def test_a_planted_topic_gets_its_own_label(spark):
    """Prompts made up for the test: one subject in different words and order, and unrelated ones."""
    planted = ["Warranty renewal for ÖLPUMPE units?", "when is ölpumpe WARRANTY due, warranty!", "ölpumpe-warranty x1", "the warranty of my Ölpumpe"]
    # Forty words that always come together would have a million million subsets.
    phrase = " ".join("w" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(40))
    rows = [(t, "error", "app-b" if i % 2 else None) for i, t in enumerate(planted)] + [(f"{phrase} {i}", "default", "app-a") for i in range(5)]
    rows += [(f"unrelated{chr(97 + i)} matter{chr(97 + i)}", "default", "a") for i in range(9)] + [("ölpumpe warranty", "execute", "z"), (" ", "error", "z")]
    schema = SCHEMAS["traces"]
    traces = spark.createDataFrame([{"input": t, "routing_decision": d, "app": a} for t, d, a in rows], schema)
    assert {tuple(r) for r in gap_topics(traces).collect()} == {("warranty ölpumpe", 4, "app-b"), (" ".join(sorted(phrase.split())), 5, "app-a")}
    assert gap_topics(traces.limit(0)).count() == gap_topics(traces.where("input like 'unrelated%'")).count() == 0
