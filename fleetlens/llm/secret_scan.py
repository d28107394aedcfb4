"""Secrets in texts: a pattern proposes candidates, a random forest removes the false ones.

Any value assigned to a name that speaks of a secret is a candidate, whatever its length and
symbols, and so is any unbroken run of at least 16 letters, digits and ``+/_-`` with a digit
in it.  The forest sees its length and make-up, how usual its character transitions
are in ordinary text, how much of it is made of dictionary words, the path of the document
and the words around the candidate.  It learns from findings that people have labelled.
All of this runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECRET_WORDS = "token|secret|passw|pwd|key|auth|credential|bearer"
NAMED = rf"(?i:{SECRET_WORDS})[A-Za-z0-9_.-]*+[\"'`]?\s*+[=:]>?\s*+"
QUOTED = "|".join(rf"({q})([^{q}\r\n]++)(?={q})" for q in "\"'`")
#: Part of a value without quotes; closing marks after it are not part of it.
PART = r"[^\s\"'`,;&]*[^\s\"'`,;&.)\]}>]"
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
CANDIDATE = rf"({NAMED})(?:{QUOTED}|({PART}(?:[,;&](?!\w+=){PART})*+))|({RUN})"
#: Put on both sides of each candidate to cut texts there.  No character has this number, so no text should hold it.
MARK = "\ufdd0"
#: What stands before the candidate, and the candidate, whichever way it was found.
MARKED = f"$1$2$4$6{MARK}$3$5$7$8$9{MARK}"
CONTEXT = 48
TREES, DEPTH, SEED = 40, 8, 3
THRESHOLD = 0.5
DICTIONARY = 300

NAMES_SECRET = rf"(?i)({SECRET_WORDS})"
NAMES_OTHER = r"(?i)(commit|sha|md5|hash|digest|etag|uuid|guid|revision|build|order|invoice|card|phone|isbn|serial|version)"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
FEATURES = ["length", "digits", "upper", "variety", "switches", "transitions", "dictionary",
            "named_secret", "named_other", "assigned", "quoted", "sample_path", "sample_words"]


@dataclass
class OrdinaryText:
    """Common words, and how likely one character follows another, coded as ``code`` does."""

    words: list[str]
    log_chances: str


def code(char: Column) -> Column:
    """0 to 25 for letters of either case, 26 for digits, 27 for anything else."""
    at = F.ascii(F.lower(char))
    return F.when(at.between(97, 122), at - 97).when(at.between(48, 57), 26).otherwise(27)


def ordinary_text(docs: DataFrame) -> OrdinaryText:
    """What words look like in all documents."""
    words = (docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), 0)).alias("word"))
             .groupBy("word").count())
    words = words.where("length(word) < 40").persist()
    common = [r["word"] for r in words.where("length(word) > 3").orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]
    at = F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at")
    pairs = (words.select("word", "count", at)
             .groupBy((28 * code(F.col("word").substr(F.col("at"), F.lit(1)))
                       + code(F.col("word").substr(F.col("at") + 1, F.lit(1)))).alias("pair")).agg(F.sum("count").alias("n")))
    counts = {r["pair"]: r["n"] for r in pairs.collect()}  # 28 * 28 rows at most
    words.unpersist()
    total = sum(counts.values()) + 28 * 28
    chances = [(counts.get(i, 0) + 1) / total * 28 * 28 for i in range(28 * 28)]
    return OrdinaryText(common, "[" + ",".join(f"{c:.5g}" for c in chances) + "]")


def parts(text: Column) -> Column:
    """A text in parts: every second one is a candidate, the others are what lies between."""
    return F.split(F.regexp_replace(F.regexp_replace(text, MARK, " "), CANDIDATE, MARKED), MARK, -1)


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, nth, path, before, candidate, after`` of all candidates in whole texts.

    ``nth`` counts a document's candidates from 0; ``path`` names the column that says where a
    document is from.  Null and empty texts have no candidates.
    """
    rows = docs.select("doc_id", (F.col(path) if path else F.lit(None)).cast("string").alias("path"), parts(F.col("text")).alias("parts"))
    found = F.transform(F.sequence(F.lit(1), F.size("parts") - 1, F.lit(2)), lambda i: F.struct(
        F.right(F.get("parts", i - 1), F.lit(CONTEXT)).alias("before"), F.get("parts", i).alias("candidate"),
        F.left(F.get("parts", i + 1), F.lit(CONTEXT)).alias("after")))
    rows = rows.select("doc_id", "path", F.when(F.size("parts") > 1, found).alias("found"))
    return rows.select("doc_id", "path", F.posexplode("found").alias("nth", "one")).select("doc_id", "nth", "path", "one.*")


def with_features(found: DataFrame, ordinary: OrdinaryText) -> DataFrame:
    """Add the ``FEATURES`` of candidates in their context; null context counts as none."""
    text, before, path = F.col("candidate"), F.coalesce("before", F.lit("")), F.coalesce("path", F.lit(""))
    size = F.length(text)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size
    chances = F.from_json(F.lit(ordinary.log_chances), "array<double>")
    chars = F.split(text, "")
    usual = F.aggregate(F.sequence(F.lit(0), F.greatest(size - 2, F.lit(0))), F.lit(0.0), lambda total, i: total + F.log(
        F.get(chances, 28 * code(F.get(chars, i)) + code(F.get(chars, i + 1)))), lambda total: total / size)
    rest = F.regexp_replace(F.lower(text), "|".join(sorted(ordinary.words, key=len, reverse=True)), "") if ordinary.words else text

    def has(column: Column, pattern: str) -> Column:
        return column.rlike(pattern).cast("double")
    made = {
        "length": size.cast("double"), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "variety": F.size(F.array_distinct(chars)) / size,
        "switches": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "transitions": usual, "dictionary": 1 - F.length(rest) / size,
        "named_secret": has(before, NAMES_SECRET), "named_other": has(before, NAMES_OTHER),
        "assigned": has(before, r"[=:]\s*[\"'`]?$"), "quoted": has(before, "[\"'`]$"),
        "sample_path": has(path, SAMPLE_PATH), "sample_words": has(before, r"(?i)(example|sample|dummy|placeholder|xxxx)"),
    }
    return found.withColumns(made)


def assemble(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def fit_forest(findings: DataFrame, ordinary: OrdinaryText) -> RandomForestClassificationModel:
    """A forest from labelled ``findings`` (``path, before, candidate, after, secret`` true or false).

    Findings without a label or candidate teach nothing; both labels must occur.
    """
    labelled = findings.where("secret is not null and candidate is not null").withColumn("label", F.col("secret").cast("double"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="sqrt")
    return forest.fit(assemble(with_features(labelled, ordinary)).select("features", "label"))


def scan_secrets(docs: DataFrame, findings: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, nth, candidate, score, secret`` for every candidate in ``docs``.

    ``score`` is the forest's share of votes for a secret.  Documents without candidates
    have no row, repeated rows have theirs each, and an empty table gives an empty result.
    """
    ordinary = ordinary_text(docs)
    model = fit_forest(findings, ordinary)
    scored = model.transform(assemble(with_features(candidates(docs, path), ordinary)))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "nth", "candidate", score.alias("score"), (score >= THRESHOLD).alias("secret"))


def redact(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``doc_id, text`` of all documents, with the secrets among ``found`` replaced by ``mark``."""
    gone = found.where("secret").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("nth").alias("gone"))
    hidden = F.transform(parts(F.col("text")), lambda part, i: F.when((i % 2 == 1) & F.array_contains("gone", F.shiftright(i, 1)), mark).otherwise(part))
    return (docs.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(hidden, "")).alias("text")))
