"""Document operators against plain versions, on small tables made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import (exact_dedup, language_id, line_dedup, minhash_dedup, mixing, packing, personal_data, quality,
                           secret_scan, vector_dedup)
from fleetlens.session import run_dir

LONG = "lorem ipsum dolor sit amet " * 20_000
WORDS = [f"w{i}" for i in range(300)]
# Made-up texts: nulls, blanks, copies, near copies, a shared line and one very long text.
TEXTS = [None, "", " \n\t", "A  b\nc", "ab c", "ab c", LONG, LONG + "end", "One shared line here\nown text number one",
         "  one SHARED line here \nown text number two", " ".join(WORDS), " ".join([*WORDS[:150], "new", *WORDS[151:]]),
         " ".join(WORDS[:40]), "a.b@c.org 1.2.3.4, 4111 1111 1111 1111, +1 (555) 010-9999, DE89 3704 0044 0532 0130 00"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], "s", 0, "x", 1) for i, t in enumerate(TEXTS)]
    rows.append(rows[-1])  # a repeated row
    # The last two columns have names that operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, n long").repartition(3)


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_exact_duplicates(docs):
    got = by_id(exact_dedup.exact_duplicates(docs))
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    for bare, members in groups.items():
        for _, i in members:
            size = len(members) + (i == len(TEXTS) - 1)
            assert got[i] == (min(members)[1], size, i == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())


def test_clashing_hashes_part(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "two")], "doc_id long, text string")
    prints = exact_dedup.fingerprints(docs).selectExpr("doc_id", "cast('same' as binary) as hash", "text_sha256", "length")
    assert exact_dedup.clashing_hashes(docs, prints).count() == 1


def test_repeated_lines_come_back_after_a_deletion(spark, docs):
    index = line_dedup.LineIndex(spark, run_dir(spark, "test-lines"))
    index.insert(docs)

    def dropped():
        return {r["id"]: r["n_dropped"] for r in index.clean(docs).selectExpr("document.doc_id as id", "n_dropped").collect()}
    first = dropped()
    assert first[8] == 0 and first[9] == 1 and first[0] == 0
    index.delete(docs.where("doc_id = 8"))
    assert dropped()[9] == 0
    index.insert(docs.where("doc_id = 8"))
    assert dropped() == first


def test_deleted_lines_leave_others_with_their_fingerprint(spark, monkeypatch):
    # Made-up keys: line 1005 has the fingerprint of line 5 and its buckets in the first table, but comes when that is full.
    monkeypatch.setattr(line_dedup, "line_key", lambda x: (
        (int(x) % 1000) << 48 | int(x) % 1000 | int(x) // 1000 << 4).to_bytes(16, "little") if x else None)
    index = line_dedup.LineIndex(spark, run_dir(spark, "test-fingerprints"))

    def pair(first, lines):
        return spark.createDataFrame([(first + i, "\n".join(map(str, lines))) for i in range(2)], "doc_id long, text string")
    kept, late = pair(0, range(49)), pair(4, [1005, *range(100, 160)])
    for docs in (kept, pair(2, range(49, 63)), late):
        index.insert(docs)
    index.delete(late)
    assert {r[0]: r[1] for r in index.clean(kept).selectExpr("document.doc_id", "n_dropped").collect()} == {0: 0, 1: 49}


def test_near_duplicates(docs):
    got = by_id(minhash_dedup.near_duplicates(docs))
    assert got[0] == (0, 0) and got[2] == (0, 2)
    assert got[10][1] == got[11][1] == 10 and got[12][1] == 12
    assert got[4][1] == got[5][1] == 4 and got[7][1] == 6


def test_near_copies_far_from_the_smallest_of_their_bucket(spark, monkeypatch):
    # Made-up texts that all share every bucket; the smallest id is near none of the others.
    monkeypatch.setattr(minhash_dedup, "bands", lambda found: np.ones(2 * minhash_dedup.SIDE, np.uint64))
    texts = ["quite another text", " ".join(WORDS), " ".join(WORDS[::-1]), " ".join([*WORDS[:150], "new", *WORDS[151:]])]
    got = by_id(minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i][1] for i in range(4)] == [0, 1, 2, 1]


def test_personal_data(docs):
    found = by_id(personal_data.personal_data(docs))
    assert found[0] == ([],)
    assert [s["kind"] for s in found[13][0]] == ["email", "ip", "card", "phone", "iban"]


@pytest.mark.parametrize("numbers", [
    # Published sample account numbers.
    ["BE68539007547034", "NL91ABNA0417164300"], ["AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"],
    ["DE89 3704 0044 0532 0130 00"] * 3])
@pytest.mark.parametrize("before", ["", "AB12 ", "AB12 CD34 "])
def test_account_numbers_side_by_side(numbers, before):
    text = before + " ".join(numbers)
    assert [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"] == numbers


def test_account_numbers_need_a_country_and_its_length():
    # Made-up codes that pass the mod-97 check.
    def checked(country, rest):
        return f"{country}{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02}{rest}"
    texts = {checked("DE", "1" * 18): 1, checked("DE", "1" * 17): 0, checked("ZZ", "1" * 18): 0, checked("NO", "2" * 11): 1}
    assert {t: sum(kind == "iban" for kind, *_ in personal_data.find_spans(t)) for t in texts} == texts


def plain_base_spans(text):
    """The four kinds that are always reported, by their plain patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_base_spans_are_those_of_the_plain_patterns():
    # Random strings of the characters that matter, made up for the test.
    rng = np.random.default_rng(12)
    for _ in range(4000):
        text = "".join(rng.choice(list("0123456789@.-+ ()aZ_%é"), rng.integers(0, 60)))
        assert [(k, a, b) for k, a, b, _ in personal_data.find_spans(text) if k in personal_data.BASE_KINDS] == plain_base_spans(text), text


def test_packing_round_trip(spark, docs):
    unique = docs.dropDuplicates(["doc_id"])
    tokenizer = packing.default_tokenizer()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    placed = packing.pack_documents(unique, tokenizer).collect()
    sequences = by_id(packing.packed_sequences(unique, tokenizer))
    found = defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        ids = sequences[r.sequence_id][0][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32 and r.start == len(found[r.doc_id])
        found[r.doc_id] += ids
    assert max(len(s[0]) for s in sequences.values()) <= packing.CAPACITY
    for i, t in enumerate(TEXTS):
        assert found[i] == [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID]


def test_sequences_follow_the_mixture(spark):
    # Made-up texts: nine in ten are of one source, and its square-root weight is three in four.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(["word"] * int(n)), "small" if i % 10 == 0 else "large") for i, n in enumerate(rng.integers(400, 1600, 2000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    placed = corpus_pipeline.packing_stage(spark, docs, "").join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed) == 2000
    sequences = max(r.sequence_id for r in placed) + 1
    assert {r.sequence_id for r in placed} == set(range(sequences))
    for part in range(3):  # while both sources last
        tokens = defaultdict(int)
        for r in placed:
            if part <= r.sequence_id * 10 / sequences < part + 1:
                tokens[r.source] += r.length
        assert abs(tokens["small"] / sum(tokens.values()) - 0.25) < 0.06


def test_spelt_out_special_tokens_have_their_ids(spark):
    # Texts made up for the test.
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n\n y", "<|endoftext|", "a  b"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in packing.tokenized_pieces(docs, packing.default_tokenizer(), with_ids=True).collect()}
    assert got == {i: [*plain.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}


def test_the_program_places_most_documents():
    """Even where few documents have the same length, and in no more sequences than best fit alone."""
    lengths = np.clip(np.random.default_rng(8).lognormal(6, 0.9, 10_000).astype(int), 1, packing.CAPACITY)
    histogram = np.bincount(lengths, minlength=packing.CAPACITY + 1)
    made, left = packing.solve_program(histogram)
    assert all(sum(held) == packing.CAPACITY for held in made) and left.sum() < 0.3 * len(lengths)
    assert sum(packing.solve(histogram).values()) <= sum(packing.best_fit(histogram, packing.CAPACITY).values())


def test_packing_covers_every_length():
    histogram = np.random.default_rng(1).integers(0, 400, packing.CAPACITY + 1)
    histogram[0] = 0
    covered = np.zeros_like(histogram)
    made = packing.solve(histogram)
    for held, times in made.items():
        assert sum(held) <= packing.CAPACITY
        for length in held:
            covered[length] += times
    assert (covered == histogram).all()
    assert sum(made.values()) <= 1.001 * sum(packing.best_fit(histogram, packing.CAPACITY).values())


def test_sources_stay_within_one_block_of_their_weights():
    weights = {"a": 5, "b": 3, "c": 2}
    plans = mixing.schedule(weights, {"a": 500, "b": 90, "c": 200})
    slots = {s: p.slot(np.arange(n)) for (s, p), n in zip(plans.items(), (500, 90, 200), strict=True)}
    assert sorted(np.concatenate(list(slots.values()))) == list(range(790))
    for s, w in weights.items():
        for now in range(1, 300):  # while all three last
            assert abs((slots[s] < now).sum() - now * w / 10) < 1


def test_many_small_sources_keep_their_weights(spark):
    # Made-up documents: a third are of one source, the others of 2,000 with four or six each.
    rows = [(i, "large") for i in range(5000)]
    rows += [(5000 + 10 * s + j, f"s{2 * s + (j > 3)}") for s in range(1000) for j in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").selectExpr("*", "repeat('x', 100) as text")
    mixed = mixing.mixed_order(docs, mixing.tempered_weights(docs), 1000).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(15000))
    source = dict(rows)
    order = [source[r.doc_id] for r in sorted(mixed, key=lambda r: (r.slot, r.start))]
    # Square roots of the sizes: 71 for the large one, 2 and 2.4 for each of the others.
    assert abs(order[:8000].count("large") / 8000 - 71 / (71 + 2000 + 2449)) < 0.005
    early = [order[:5000].count(f"s{s}") for s in range(2000)]
    assert min(early) >= 1 and max(early) <= 4
    assert abs(sum(early[1::2]) / sum(early[::2]) - 1.5 ** 0.5) < 0.05


def test_every_small_source_stays_within_a_block_of_its_weight(spark):
    """2,000 sources made up for the test, whose documents are of very different length."""
    rng = np.random.default_rng(2)
    rows = [(i, "large", 1000) for i in range(9000)]
    for s in range(2000):
        sizes = rng.integers(1, 200 if s % 2 else 40, 5 if s % 2 else 7)
        rows += [(len(rows) + i, f"s{s}", int(n)) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").selectExpr("doc_id", "source", "repeat('x', n) as text")
    block, total = 100, defaultdict(int)
    source, size = {i: s for i, s, _ in rows}, {i: n for i, _, n in rows}
    for i, s, n in rows:
        total[s] += n
    mixed = mixing.mixed_order(docs, mixing.tempered_weights(docs), block).where("mixed_source != 'large'").collect()
    order = [r.doc_id for r in sorted(mixed, key=lambda r: (r.slot, r.start))]
    shares = {f"s{s}": (5 if s % 2 else 7) ** 0.5 for s in range(2000)}
    given, now, whole = defaultdict(int), 0, sum(shares.values())
    lasting = min((total[s] - block) * whole / w for s, w in shares.items() if total[s] > 2 * block)
    for i in order:
        s = source[i]
        # Text is given by whole documents, so a source may be ahead by the one that it just began.
        if now < lasting and total[s] > 2 * block:
            assert -1.1 * block - size[i] < given[s] - now * shares[s] / whole < 1.1 * block
        given[s] += size[i]
        now += size[i]


def test_mixture_keeps_every_row(docs):
    mixed = mixing.mix_documents(docs, {"s": 3})
    assert mixed.columns == docs.columns and mixed.count() == docs.count()


def test_language_needs_letters(docs):
    got = by_id(language_id.predict_language(docs, language_id.fit_filters(docs)))
    assert got[0] == got[2] == ("und", 0.0) and got[13][0] == "en"


def test_languages_of_unseen_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").collect()}
    unseen = [r for r in language_id.language_job(spark, base).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.97


def test_quality_of_unseen_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    unseen = [r for r in quality.quality_job(spark, base).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.9


def test_quality_without_labels_keeps_all(docs, spark):
    assert quality.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == docs.count()


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 10))
    rows = [(i, [float(x) for x in base[i % 40] + rng.normal(size=10) * 0.02], i % 40 % 2) for i in range(120)]
    # Vectors that can't be linked: null, zero, with a null or a non-finite part, without a label.
    rows += [(200, None, 0), (201, [0.0] * 10, 0), (202, [None, 1.0], 0), (203, [float("nan"), 1.0], 0), (204, rows[0][1], None)]
    got = by_id(vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    assert all(got[i] == (2, i % 40) for i in range(120))
    assert all(got[i] == (0, i) for i in range(200, 205))


@pytest.mark.parametrize("size", [64, 1024])
@pytest.mark.parametrize("hashes", [1, 2, 3])
def test_similar_vectors_share_a_bucket(size, hashes):
    """Random pairs whose cosine is just at the limit."""
    a, b = np.random.default_rng(9).normal(size=(2, 500, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    held = [vector_dedup.bucket_numbers(x, hashes).tolist() for x in (a, b)]
    assert sum(not set(x) & set(y) for x, y in zip(*held, strict=True)) <= 1


def test_vector_links_are_those_of_all_pairs(spark):
    """Vectors made up in clusters of different width, with a repeated vector and columns whose names clash."""
    rng = np.random.default_rng(3)
    made = np.concatenate([c + w * rng.normal(size=(30, 24)) for c, w in zip(rng.normal(size=(8, 24)), np.linspace(0.05, 0.4, 8), strict=True)])
    made = np.concatenate([made, made[:5]])
    labels = np.arange(len(made)) % 2
    df = spark.createDataFrame([(i, v.tolist(), int(labels[i]), "u", 1) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int, unit string, links int")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(made), dtype=bool)
    reach = np.arange(len(made))
    for _ in made:
        reach = np.minimum(reach, np.where(linked, reach, len(made)).min(1))
    assert by_id(vector_dedup.linked_vectors(df)) == {i: (int(linked[i].sum()), int(reach[i])) for i in range(len(made))}
    assert vector_dedup.linked_vectors(df.limit(0)).count() == 0


def test_only_linked_vectors_leave_a_bucket():
    unit = np.eye(4)[[0, 1, 0, 2]]
    numbers = [[5, 6], [5, 7], [5, 6], [5, 8]]
    rows = pa.table({"vec_id": [4, 3, 2, 1], "block": [0, 0, 0, 0], "unit": unit.tolist(), "buckets": numbers})
    for bucket, links in ((5, 1), (6, 0)):
        key = tuple(map(pa.scalar, (0, 4, bucket, 0, 0)))
        assert vector_dedup._compare(0.93, 2)(key, rows).to_pydict() == {"vec_id": [2, 4], "links": [links] * 2, "low": [2, 2]}


def test_vectors_with_repeated_or_missing_ids(spark):
    """A row that comes twice counts with each of its copies; rows without an id have no links."""
    made = [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (2, [0.0, 1.0], 0), (None, [1.0, 0.0], 0), (3, [1.0, 0.01], 0), (4, [], 0), (5, [1.0, 0.0], None)]
    got = vector_dedup.linked_vectors(spark.createDataFrame(made, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 1, 1), (2, 12, 2), (2, 12, 2), (3, 1, 1), (4, 0, 4), (5, 0, 5), (None, 0, None)]


def test_near_duplicates_are_those_of_all_pairs(spark):
    """Texts made up in families of edited copies, with odd and repeated ones."""
    rng = np.random.default_rng(4)
    texts = [None, "", "one two", "one two", "one TWO three four five", " \t"]
    for _ in range(12):
        base = rng.choice(WORDS, 120)
        for changes in (0, 0, 1, 3, 6, 12):
            copy = base.copy()
            copy[rng.choice(120, changes, replace=False)] = "edited"
            texts.append(" ".join(copy))

    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets = [shingles(t) for t in texts]
    reach = list(range(len(texts)))
    for _ in range(6):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    reach[i] = reach[j] = min(reach[i], reach[j])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = by_id(minhash_dedup.near_duplicates(docs, words=4))
    assert {i: r[1] for i, r in got.items()} == dict(enumerate(reach)) and {i: r[0] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_links_between_parts_of_a_group():
    """Blocks of made-up item sets; one link for each document of side 0 and other part."""
    sets = [range(20), range(1, 21), range(2, 21), range(50), range(100, 102)]
    rows = pa.table({"id": [7, 5, 6, 8, 9], "part": [7, 5, 5, 7, 9], "side": [0, 1, 1, 0, 1], "items": [list(s) for s in sets]})
    across = minhash_dedup._across(80)
    assert across(rows).to_pydict() == {"a": [7], "b": [5]}
    assert across(rows.slice(1, 2)).num_rows == 0  # nothing on side 0


def test_near_duplicates_with_repeated_or_missing_ids(spark):
    text = " ".join(WORDS)
    rows = [(3, text), (3, text), (None, text), (5, text + " more"), (6, None), (None, None)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == [(3, 297, 3), (3, 297, 3), (5, 298, 3), (6, 0, 6), (None, 0, None), (None, 297, 3)]


def test_secrets(spark):
    # Values and surroundings are made up.
    key = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    findings = spark.createDataFrame([("p", f'{"token = " if i % 2 else "commit "}', k, "", i % 2 == 1) for i, k in enumerate(key)],
                                     "path string, before string, candidate string, after string, secret boolean")
    docs = spark.createDataFrame([(1, f"x token = {key[0]} y commit {key[1]} z"), (2, None), (3, "")], "doc_id long, text string")
    found = secret_scan.scan_secrets(docs, findings)
    assert {(r.doc_id, r.nth): r.secret for r in found.collect()} == {(1, 0): True, (1, 1): False}
    assert by_id(secret_scan.redact(docs, found)) == {1: (f"x token = [secret] y commit {key[1]} z",), 2: (None,), 3: ("",)}


def test_ordinary_words_come_from_all_documents(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id < 200, translate(id + 1000, '0123456789', 'abcdefghij'), '') as text")
    assert len(secret_scan.ordinary_text(docs).words) == 200


def test_short_and_broken_secrets_are_candidates(spark):
    # Credentials made up for the test.
    texts = {'password = "Winter-2024"': ["Winter-2024"], "pwd: a!b$c,d%e, then": ["a!b$c,d%e"], "api_key='two words'": ["two words"],
             "TOKEN=abcdefghijklmnopqrstuvwxyz;user=me": ["abcdefghijklmnopqrstuvwxyz"], '{"secret": "x"}': ["x"],
             "ratio: 5 and no name": [], "commit 0123456789abcdef01.": ["0123456789abcdef01"],
             'password_for_the_production_db = "hunter2"': ["hunter2"], 'api_key      = "hunter2"': ["hunter2"],
             "key=" + ",".join(["ab1"] * 9000): [",".join(["ab1"] * 9000)], 'secret = "' + "x y" * 90_000 + '"': ["x y" * 90_000]}
    found = defaultdict(list)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sorted(secret_scan.candidates(docs).collect()):
        found[row.doc_id].append(row.candidate)
    assert [found[i] for i in range(len(texts))] == list(texts.values())


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, line_dedup.drop_repeated_lines, minhash_dedup.near_duplicates, personal_data.personal_data,
    lambda d: packing.pack_documents(d, packing.default_tokenizer()), lambda d: mixing.mixed_order(d, mixing.tempered_weights(d)),
    lambda d: language_id.predict_language(d, language_id.fit_filters(d))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def plain_line_dedup(rows):
    """What the repeated-line removal must return, worked out line by line: lines, dropped lines and the rest of each text."""
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
        return bare if len(bare) >= 10 else None
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    made = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or min(holders[key(x)]) == i]
        made[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return made


@pytest.mark.parametrize("shard_keys", [1 << 16, 3])
def test_repeated_lines_are_those_of_a_full_comparison(spark, monkeypatch, shard_keys):
    # Made-up lines, some of them odd; with few keys to a shard their number grows from update to update.
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    rng = np.random.default_rng(6)
    lines = [f"  Line {i:05} of a text\t" if i % 3 else f"line {i:05} OF A TEXT" for i in range(400)] + ["", "short", "ÀÉÎÕÜ àéîõü", "ÀÉÎÕÜ ÀÉÎÕÜ", "x" * 50_000, "common line of all"] * 30
    rows = [(i, "\n".join([*rng.choice(lines, rng.integers(0, 30)), "common line of all"])) for i in range(120)] + [(500, None), (501, ""), (502, "\r\n".join(lines[:9]))]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, shard int")
    index = line_dedup.LineIndex(spark, run_dir(spark, "test-shards"))
    for part in range(3):
        index.insert(docs.where(f"doc_id % 3 = {part}"))
    got = {r.document.doc_id: (r.n_lines, r.n_dropped, r.document.text) for r in index.clean(docs).collect()}
    assert got == plain_line_dedup(rows)
    index.delete(docs.where("doc_id < 40"))
    rest = [r for r in rows if r[0] >= 40]
    got = {r.document.doc_id: (r.n_lines, r.n_dropped, r.document.text) for r in index.clean(docs.where("doc_id >= 40")).collect()}
    assert got == plain_line_dedup(rest)
