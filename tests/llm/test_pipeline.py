"""The stages of the corpus pipeline, each on small documents made up for the test."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ARTICLE = "\n".join(f"Sentence {i} of an article that says something of its own, number {i * 7}." for i in range(20))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def texts_of(df):
    assert df.schema.simpleString() == "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint>"
    return {r.doc_id: r.text for r in df.collect()}


def test_an_exact_copy_goes_and_clean_documents_stay(spark):
    edited = ARTICLE.replace("Sentence 3 of an article", "A changed sentence in an article")
    docs = table(spark, [ARTICLE, ARTICLE, edited, "Something else altogether.", "", None, "short\nlines"])
    got = texts_of(corpus_pipeline.line_stage(spark, docs, ""))
    assert set(got) == {0, 2, 3, 4, 5, 6} and got[0] == ARTICLE and got[2].startswith("A changed sentence") and "\n" not in got[2]
    rows = {r.doc_id: r for r in corpus_pipeline.line_stage(spark, docs, "").collect()}
    assert rows[2].n_chars == len(got[2])


def test_one_of_each_near_copy_stays(spark):
    words = [f"w{i}" for i in range(200)]
    docs = table(spark, [" ".join(words), " ".join([*words[:90], "new", *words[91:]]), " ".join(words[::-1]), None, ""])
    assert set(texts_of(corpus_pipeline.near_duplicate_stage(spark, docs, ""))) == {0, 2, 3, 4}


def test_quality_keeps_what_the_labels_call_good(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.schema(SCHEMA).parquet(f"{base}/documents.parquet")
    kept = set(texts_of(corpus_pipeline.quality_stage(spark, docs, base)))
    labels = spark.read.parquet(f"{base}/labels.parquet").collect()
    good, bad = ({r.doc_id for r in labels if r.quality == q} for q in (1, 0))
    assert len(good & kept) > 0.95 * len(good) and len(bad & kept) < 0.2 * len(bad)


def test_stages_are_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "repeated lines", "near duplicates", "mixing", "packing"]
