"""Runs in small made-up texts, against a comparison of all words with those a period later."""

import hashlib
import random
from fractions import Fraction

import pytest

from fleetlens.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words):
    """Start, end and period of all runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((s, p, e) for (s, e), p in found.items())


def made_up_texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]

    def some(n, kinds=40):
        return rng.choices(words[:kinds], k=n)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "x " * 3000, "a\x1cb " * 9, "é é " * 8]
    texts += [" ".join(some(n, 2)) for n in range(5, 60, 3)]
    for period in (1, 2, 3, 7, 16, 31, 33, 100, 250):
        phrase = some(period)
        body = some(rng.randrange(90)) + (phrase * 5)[:4 * period + rng.randrange(period)] + some(rng.randrange(90))
        texts += [" ".join(body), " ".join(body + some(5) + (phrase * 4)[:4 * period - 1])]
    # Two runs of one period, which share fewer words than that.
    return [*texts, "a b c " * 5 + "a b d " * 5, texts[-1]]


@pytest.mark.parametrize("tile_words", [64, 1 << 16])
def test_runs_are_those_of_a_full_comparison(spark, tile_words):
    texts = made_up_texts()
    rows = [(i // 2, t, 5, "x", "y") for i, t in enumerate(texts)]  # each id occurs twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, runs string, document string").repartition(3)
    found = periodic_runs(docs, tile_words)
    got = sorted((r["document"]["doc_id"], r["words"], [tuple(x) for x in r["runs"] or []]) for r in found.collect())
    split = [(t or "").encode().split() for t in texts]
    assert got == sorted((i // 2, len(w), plain_runs(w)) for i, w in enumerate(split))


def test_report_names_the_run_with_most_periods(spark):
    text = "p q r " * 4 + "x y " * 4 + "end"
    docs = spark.createDataFrame([(1, text), (2, "nothing  here"), (None, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in run_report(periodic_runs(docs)).collect()}
    runs = [(s, e - s, p) for s, p, e in plain_runs(text.encode().split())]
    best = max(runs, key=lambda r: Fraction(r[1], r[2]))
    assert got[1][1:6] == (len(runs), *best, 1000 * best[1] // best[2])
    assert got[1]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"p q r x y end").hexdigest()
    assert got[2][1:6] == (0, None, None, None, None)
    assert got[2]["collapsed_sha256"] == hashlib.sha256(b"nothing here").hexdigest()
    assert got[None]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert run_report(periodic_runs(empty)).count() == 0
