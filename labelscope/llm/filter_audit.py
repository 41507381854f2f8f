"""How document filters interact: what each one removes, first or after others, in every order of applying them."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.llm.tables import read_table, stored

BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# The counts of one step, and those that depend on the step's filter being the first to fail.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failing_filters(text: Column) -> Column:
    """The letters of the filters that a text fails by itself, as a string in order.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.  C: capital letters A-Z make up over
    3 % of the characters.  D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    n_words = F.regexp_count(text, F.lit(WORD))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = {
        "A": n_words < 200,
        "B": F.size(F.array_distinct(words)) * 100 < n_words * 50,
        "C": capitals * 100 > F.length(text) * 3,
        "D": text.rlike(r"[#$%&*|]"),
    }
    return F.concat(*(F.when(rule, letter).otherwise("") for letter, rule in fails.items()))


def step_counts(failing: Column, weight: Column, good: Column, toxic: Column, orders: Column) -> Column:
    """What every step of every order does to ``weight`` documents that fail the filters in ``failing``.

    Returns an array of structs (filter_order, step, filter, and the counts), order by order.  Each order is folded
    from left to right; the state is whether an earlier step has removed the documents, and the steps so far.
    """

    def of_order(order: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            letter = F.substring(order, number, F.lit(1))
            fails = F.contains(failing, letter)
            removed = fails & ~state["gone"]
            gone = state["gone"] | fails
            count = lambda condition, n: F.when(condition, n).otherwise(F.lit(0).cast("long"))
            result = F.struct(
                order.alias("filter_order"), number.alias("step"), letter.alias("filter"),
                count(~gone, weight).alias("kept"), count(removed, weight).alias("removed"),
                count(fails & state["gone"], weight).alias("redundant"), count(failing == letter, weight).alias("unique_fails"),
                count(removed, good).alias("good_lost"), count(removed, toxic).alias("toxic_lost"),
            )
            return F.struct(gone.alias("gone"), F.concat(state["steps"], F.array(result)).alias("steps"))

        start = F.struct(F.lit(False).alias("gone"), F.array().cast(STEPS).alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.length(order)), start, step, lambda state: state["steps"])

    return F.flatten(F.transform(orders, of_order))


STEPS = "array<struct<filter_order:string,step:int,filter:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"


def added(one: Column, other: Column) -> Column:
    """Two arrays of steps with their counts added element by element."""
    names = ("filter_order", "step", "filter")
    return F.zip_with(
        one, other, lambda a, b: F.struct(*(a[c].alias(c) for c in names), *((a[c] + b[c]).alias(c) for c in COUNTS))
    )


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of the filters A to E on every part of ``docs`` (doc_id, text, lang), in all 120 orders.

    A to D are those of :func:`failing_filters`; a document fails E if a smaller doc_id anywhere has the same text.
    Returns a row per ``part`` (a value of ``lang``), ``filter_order`` and ``step``, whose filter is that letter of
    the order, with these numbers of the part's documents:

    * kept: left after this step; removed: taken out by it; redundant: failing its filter, but gone before
    * unique_fails: failing this filter and no other
    * good_lost, toxic_lost: removed here, and marked by ``labels`` (doc_id, quality, toxic)
    * shapley: what the step's filter removes, summed over all orders

    Documents are first counted by part and failed filters, which makes at most 32 cells a part, however many
    documents there are.  Only the cells are folded over the orders.

    A null text counts as empty and a null ``lang`` as the empty string.  Rows without a doc_id have no labels and
    are no copies.  Repeated rows all count, and are no copies of each other.  A doc_id with several rows of labels
    is good or toxic if one of them says so.  Without documents there are no rows.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        failing_filters(text).alias("failing"),
    )
    measured = stored(spark, measured, "measured-documents")
    # The smallest doc_id of each text passes E.  As both columns are joined, a million copies do not share a key.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    cells = (
        measured.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .groupBy("part", F.concat("failing", F.when(copied, "E").otherwise("")).alias("failing"))
        .agg(F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("good", "toxic")))
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations("ABCDE")))
    folded = cells.select("part", step_counts(F.col("failing"), F.col("n"), F.col("good"), F.col("toxic"), orders).alias("steps"))
    # At most 32 arrays a part.
    every = F.collect_list("steps")
    summed = folded.groupBy("part").agg(F.reduce(F.slice(every, 2, 32), every[0], added).alias("steps"))
    by_filter = Window.partitionBy("part", "filter")
    return (
        summed.select("part", F.inline("steps")).withColumn("shapley", F.sum("removed").over(by_filter))
        .select("part", "filter_order", "step", *COUNTS, "shapley")
    )


def documents_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of the folder, with its labels."""
    return audit_filters(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
