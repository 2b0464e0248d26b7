"""How filters of a corpus act on each other, whatever order they are applied in.

Every filter has a stored table of the rows that fail it. One filter after the other divides the rows:
a left-semi join finds those in its table, a left-anti join those that go on without a mark. What
is left are classes of rows that fail the same filters, and each order of the filters is read off their
counts: a filter removes what fails it and none before it, and is redundant for what failed one before.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch, documents
from tripmarts.sources.tables import read_table


def divided(scratch: Scratch, rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """`rows` with `fails`, the filters that each fails. Each division is stored: the next one reads it twice."""
    rows = rows.withColumn("fails", F.array().cast("array<string>"))
    for name, ids in failing.items():
        marked = rows.join(ids, "key", "left_semi").withColumn("fails", F.array_append("fails", F.lit(name)))
        rows = scratch.keep(f"divided_by_{name}", marked.unionByName(rows.join(ids, "key", "left_anti")))
    return rows


def interactions(scratch: Scratch, rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Counts for each part, order of the filters and step.

    `rows` has key, part, good and toxic; `failing` holds the keys that fail each filter. Returns part,
    filter_order (names joined), step (from 1), kept (after the step), removed (in it), redundant (failing
    its filter, but removed before), unique_fails (failing no other filter), good_lost and toxic_lost
    (among the removed) and shapley (the filter's removals over all orders). Parts of which nothing is
    left have zeros. Rows with a NULL key fail nothing.

    The rows are joined twice for each filter and then counted; the number of orders, the factorial of
    the number of filters, only multiplies the counts of the parts.
    """
    classes = divided(scratch, rows, failing).groupBy("part", "fails").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = classes.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("classes"))
    orders = F.from_json(F.lit(json.dumps(list(permutations(failing)))), "array<array<string>>")
    steps = parts.withColumn("order", F.explode(orders)).select("*", F.posexplode("order").alias("at", "filter"))

    def total(which: Callable[[Column], Column], what: str = "documents") -> Column:
        return F.aggregate("classes", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(which(c["fails"]), c[what]).otherwise(0))

    before, after = F.slice("order", F.lit(1), F.col("at")), F.slice("order", F.lit(1), F.col("at") + 1)

    def removed(fails: Column) -> Column:
        return F.array_contains(fails, F.col("filter")) & ~F.arrays_overlap(fails, before)

    found = steps.select(
        "part", F.array_join("order", "").alias("filter_order"), (F.col("at") + 1).alias("step"), "filter",
        total(lambda fails: ~F.arrays_overlap(fails, after)).alias("kept"), total(removed).alias("removed"),
        total(lambda fails: F.array_contains(fails, F.col("filter")) & F.arrays_overlap(fails, before)).alias("redundant"),
        total(lambda fails: fails == F.array("filter")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def text_filters() -> dict[str, Column]:
    """What fails a text, from its columns n_words, n_distinct, capitals, code_points and marked."""
    return {"A": F.col("n_words") < 200,
            "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
            "C": 100 * F.col("capitals") > 2 * F.col("code_points"),
            "D": F.col("marked")}


def audited(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five filters on whole texts, for each source.

    A fails texts under 200 words, B those in which less than half of the words are distinct, C those with
    more than 2 percent of capitals from A to Z, D those with any of # $ % & * |, and E those that are
    equal to the text of a smaller doc_id. A NULL text is empty and a NULL source an empty name. Repeated
    rows count each. Rows without an id take part, but have no smaller id and no label. A document is
    good or toxic if any of its labels says so.
    """
    scratch = Scratch(spark)
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    read = (docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
            .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                    F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
                    F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.length("text").alias("code_points"),
                    F.col("text").rlike("[#$%&*|]").alias("marked")))
    key = F.unhex(F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.hex("digest"))))
    rows = scratch.keep("rows", read.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        key.alias("key"), "doc_id", "part", "digest", "n_words", "n_distinct", "capitals", "code_points", "marked",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))

    failing = {name: rows.where(fails).select("key") for name, fails in text_filters().items()}
    # The least id of each text: rows of a text that very many share collapse before the shuffle.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing["E"] = rows.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti").select("key")
    stored = {name: scratch.keep(f"failing_{name}", ids.distinct()) for name, ids in failing.items()}
    return interactions(scratch, rows.select("key", "part", "good", "toxic"), stored)


def document_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders of the text filters over the documents and their labels."""
    return audited(spark, documents(spark, source_dir), read_table(spark, source_dir, "labels"))
