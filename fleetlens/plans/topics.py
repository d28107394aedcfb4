"""What unexecuted prompts are about, found from their own words.

A topic is a set of words that many prompts share and to which no word can be added without
losing one of them.  Frequent word sets are mined with FP-growth.  Words that always occur
together are mined as one item, so a long phrase that many prompts repeat is one item and
not all its subsets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import is_prompt
from fleetlens.plans.sessions import joined_names
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_tables

MIN_LETTERS = 3
MIN_PROMPTS = 3
#: A topic needs one in so many prompts.
ONE_IN = 20
TOPIC_SCHEMA = "words string, prompts long, apps string"


def gap_topics(traces: DataFrame, min_prompts: int = MIN_PROMPTS, one_in: int = ONE_IN) -> DataFrame:
    """Topics of the prompts that were routed but not executed: ``words``, number of ``prompts`` and their ``apps``."""
    spark, path = traces.sparkSession, run_dir(traces.sparkSession, "gap_topics")
    words = F.array_distinct(F.filter(F.split(F.lower("input"), r"[^\p{L}]+"), lambda w: F.length(w) >= MIN_LETTERS))
    missed = traces.where(is_prompt("input") & (F.col("routing_decision") != "execute"))
    missed.select(F.monotonically_increasing_id().alias("prompt"), "app", words.alias("words")).write.parquet(f"{path}/prompts")
    asked = spark.read.parquet(f"{path}/prompts")
    n = asked.count()
    least = max(min_prompts, -(-n // one_in))

    # Words with the same prompts have the same digest of them, and become one item.
    held = asked.select("prompt", F.explode("words").alias("word"))
    digest = [F.sum(F.xxhash64("prompt", F.lit(salt)).cast("decimal(38,0)")) for salt in (1, 2)]
    frequent = held.groupBy("word").agg(F.count("*").alias("n"), F.struct(*digest).alias("prompts")).where(F.col("n") >= least)
    frequent.groupBy("prompts").agg(F.min("word").alias("item"), F.array_sort(F.collect_list("word")).alias("item_words")).select(
        "item", "item_words").write.parquet(f"{path}/items")
    items = spark.read.schema("item string, item_words array<string>").parquet(f"{path}/items")
    baskets = held.join(items, held["word"] == items["item"]).groupBy("prompt").agg(F.collect_set("item").alias("items"))
    if baskets.isEmpty():
        return spark.createDataFrame([], TOPIC_SCHEMA)
    kept = baskets.count()
    mined = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / kept).fit(baskets).freqItemsets
    mined.select(F.array_sort("items").alias("items"), "freq").write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    # A set isn't closed if it has as many prompts as a set with one item more.
    smaller = sets.select("freq", F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items"))
    closed = sets.join(smaller, ["items", "freq"], "left_anti").withColumn("topic", F.monotonically_increasing_id())
    closed.write.parquet(f"{path}/closed")
    topics = spark.read.parquet(f"{path}/closed").select("topic", "freq", F.size("items").alias("size"), F.explode("items").alias("item"))
    named = topics.join(items, "item").groupBy("topic", "freq").agg(F.array_sort(F.flatten(F.collect_list("item_words"))).alias("words"))
    named = named.where(F.size("words") > 1).select("topic", F.array_join("words", " ").alias("words"), F.col("freq").alias("prompts"))
    holding = (baskets.select("prompt", F.explode("items").alias("item")).join(topics, "item").groupBy("topic", "prompt", "size")
               .count().where("count = size").join(asked.select("prompt", "app"), "prompt"))
    apps = holding.groupBy("topic").agg(joined_names(F.col("app")).alias("apps"))
    return named.join(apps, "topic").select("words", "prompts", "apps")


def gap_topics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gap_topics(*scan_tables(spark, base_dir, "traces"))
