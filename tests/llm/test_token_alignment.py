"""Aligned tokens of made-up texts, against whole texts encoded by each tokenizer's own library."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm.token_alignment import TOKENIZERS, Aligner, PerfectHash, align_tokens, default_tokenizers
from fleetlens.llm.tokens import vocabulary


@pytest.fixture(scope="module")
def libraries():
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZERS)
    made = Tokenizer.from_file(first)
    made.encode_special_tokens = True
    return made, sentencepiece.SentencePieceProcessor(model_file=second), {i: t for t, i in vocabulary(first).items()}


def made_up_texts():
    rng = random.Random(11)
    parts = ["the", "Tokenization", "ümlaut", "naïve", "\n", "\n\n", "\t", "  ", " ", "x=1;", "don't", "▁", "　", "日本語", "😀", "<s>",
             "<|endoftext|>", "12345", "...", " ", "é", "\x00", "\r\n", "a" * 40]
    texts = [None, "", " ", "a", " a", "a ", "a \n b", "\n a", "a\n", "a b " * 400, "word " * 30_000 + "end"]
    texts += [" ".join(rng.choices(parts[:6] + parts[9:11] + parts[13:], k=rng.randrange(1, 12))) for _ in range(150)]
    return texts + ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(150)] + ["a b"] * 3


def plain(texts, libraries):
    first, second, tokens = libraries
    made = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        pieces = [second.id_to_piece(i) for i in b]
        pieces = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        raw = b" " + (text or "").encode()
        if not text or b"".join(tokens[i] for i in a) != raw or b"".join(pieces) != raw:
            made.append(None)
            continue
        ends = [dict(zip(np.cumsum([len(x) for x in side]).tolist(), range(len(side)), strict=True)) for side in ([tokens[i] for i in a], pieces)]
        both = sorted(set(ends[0]) & set(ends[1]))
        links = [(a[ends[0][e]], b[ends[1][e]]) for e in both]
        groups, i, j = [], 0, 0
        for e in both:
            groups.append(",".join(map(str, a[i:ends[0][e] + 1])) + "|" + ",".join(map(str, b[j:ends[1][e] + 1])))
            i, j = ends[0][e] + 1, ends[1][e] + 1
        made.append((len(a), len(b), links, ";".join(groups)))
    counts = Counter(link for m in made if m for link in m[2])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0,) * 6 + ("", "") if m is None else (
        m[0], m[1], m[3].count(";") + 1, len(m[2]), sum(counts[x] == highest[x[1]] for x in m[2]), sum(counts[x] for x in m[2]),
        hashlib.sha256(m[3].encode()).hexdigest(), m[3]) for m in made]


def test_alignment_is_that_of_whole_texts(spark, libraries):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a long, groups string").repartition(20)
    got = {r["doc_id"]: tuple(r[1:]) for r in align_tokens(docs, default_tokenizers(), with_groups=True).collect()}
    for i, expected in enumerate(plain(texts, libraries)):
        assert got[i] == expected, texts[i]


def test_no_piece_reaches_across_a_space(libraries):
    pieces = (libraries[1].id_to_piece(i) for i in range(libraries[1].get_piece_size()))
    assert not [p for p in pieces if "▁" in p.lstrip("▁")]


def test_perfect_hash_numbers_all_keys_without_gaps():
    keys = np.random.default_rng(0).choice(1 << 50, 100_000, replace=False)
    assert (np.sort(PerfectHash(keys).numbers(keys)) == np.arange(len(keys))).all()
    assert PerfectHash(keys[:1]).numbers(keys[:1]).tolist() == [0]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), default_tokenizers()).count() == 0


def test_units_are_aligned_once():
    aligner = Aligner(default_tokenizers())
    (_, units, codes, _), = aligner.units(pa.array(["a b a b", "b a", None]))
    assert units.good.tolist() == [True, True] and len(codes) == 6
