"""Quality rules run as a short-circuit cascade of SQL expressions.

A sample tells how long each rule takes and how many texts it rejects; the
rules then run in the order of rejections per second, and a text rejected by
one rule is not looked at by the next.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import let, read_table, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for texts that the rule turns down; it reads ``_text`` and ``_words``."""

    name: str
    rejects: Column


def repeated_words(found: Column, width: int = 5) -> Column:
    """Words inside windows of ``width`` words that the text holds twice or more."""
    size = F.size(found)
    places = F.sequence(F.lit(0), size - width)

    def covered(w: Column) -> Column:
        windows = F.array_sort(F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.struct(
            F.array_join(F.slice(w, i + 1, width), " ").alias("k"), i.alias("at"))))
        twice = let(windows, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, j: (x["k"] == F.get(s, j + 1)["k"]) | (
                (j > 0) & (x["k"] == F.get(s, F.greatest(j - 1, F.lit(0)))["k"]))), lambda x: x["at"])))
        return let(twice, lambda at: F.aggregate(
            F.transform(at, lambda p, j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - p, F.lit(width)))),
            F.lit(0), lambda total, n: total + n))

    def window_hash(h: Column, i: Column) -> Column:
        mixed = F.get(h, i)
        for k in range(1, width):
            mixed = mixed.bitwiseXOR(F.shiftleft(F.get(h, i + k), 7 * k))
        return mixed

    # Hashes of the windows tell cheaply whether any can repeat at all.
    hashes = let(F.transform(found, lambda w: F.xxhash64(w)), lambda h: F.transform(places, lambda i: window_hash(h, i)))
    may_repeat = let(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
    return F.when((size > width) & may_repeat, let(found, covered)).otherwise(0).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``_text``, ``_words`` and the counts the fixed limits use."""
    held = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    held = held.withColumn("_words", words(F.col("_text")))
    return held.withColumns({
        "_n_words": F.size("_words").cast("long"),
        "_word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_n_repeat_words": repeated_words(F.col("_words")),
    })


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")


def default_rules() -> list[Rule]:
    """Rules beside the fixed limits; each is a share of the text's own words or lines."""
    n = F.greatest(F.size("_words"), F.lit(1))
    lines = F.greatest(F.regexp_count("_text", F.lit(r"[^\n]+")), F.lit(1))
    return [
        Rule("symbols", symbol_count(F.col("_text")) > 0.1 * n),
        Rule("repeated_lines", duplicate_lines(F.col("_text")) > 0.4 * lines),
        Rule("capitals", F.regexp_count("_text", F.lit(r"\p{Lu}\p{Lu}")) > 0.5 * n),
        Rule("digits", F.regexp_count("_text", F.lit("[0-9]")) > 0.4 * F.length("_text")),
        Rule("word_length", F.length("_text") > 16 * n),
    ]


def cascade(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000, text_col: str = "text") -> list[Rule]:
    """``rules`` by rejections per second, as measured on about ``sample_rows`` random rows.

    The order changes only how much work is done, never which texts pass.
    An empty table keeps the order given.
    """
    total = docs.count()
    if not total:
        return rules
    sample = docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_rows / total), seed=7)
    held = sample.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", words(F.col("_text"))).persist()
    try:
        held.count()
        value = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = held.agg(F.avg(rule.rejects.cast("int"))).first()[0] or 0.0
            value[rule.name] = rejected / (time.perf_counter() - began)
    finally:
        held.unpersist()
    return sorted(rules, key=lambda r: -value[r.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects, else null; later rules are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict


def judged(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``_n_words``, ``_word_chars``, ``_n_repeat_words``, ``_base_failed`` and ``_rejected_by``.

    Texts with fewer than ten words, or over a fifth of their words in repeated
    five-word windows, fail outright (``_rejected_by`` is then ``limits``); the
    others go through the cascade.  Null texts count as empty and so fail.
    Rows are neither merged nor lost; an empty table stays empty.
    """
    ordered = cascade(docs, rules if rules is not None else default_rules(), text_col=text_col)
    held = measures(docs, text_col).withColumn(
        "_base_failed", (F.col("_n_words") < 10) | (100 * F.col("_n_repeat_words") > 20 * F.col("_n_words")))
    return held.withColumn("_rejected_by", F.when(F.col("_base_failed"), F.lit("limits")).otherwise(first_rejection(ordered)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every row of the documents table."""
    held = judged(read_table(spark, root, "documents").select("doc_id", "text"))
    return held.select("doc_id", F.col("_n_words").alias("n_words"), F.col("_word_chars").alias("word_chars"),
                       symbol_count(F.col("_text")).alias("n_symbols"), duplicate_lines(F.col("_text")).alias("n_dup_lines"),
                       F.col("_n_repeat_words").alias("n_repeat_words"), F.col("_base_failed").alias("base_failed"),
                       F.col("_rejected_by").isNull().alias("kept"), F.col("_rejected_by").alias("rejected_by"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, columns unchanged."""
    return judged(docs).where(F.col("_rejected_by").isNull()).select(*docs.columns)
