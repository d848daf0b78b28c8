"""Quality counts against a plain Python version."""

import re
from collections import Counter

from reelmart.llm.quality import cascade, default_rules, document_quality, judged, keep_good_documents

LONG = " ".join(f"word{i}" for i in range(300))


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {p for i, w in enumerate(windows) if often[w] > 1 for p in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def checked(frame):
    return {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
            for r in frame.collect()}


def test_counts(spark, scratch):
    texts = [None, "", " \n\t ", "a", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x y\nx y\n\n x y\n", LONG,
             LONG + " " + LONG, "é ü | # $\x0bq", "one two three four five six one two three four five seven\n" * 3,
             "1 2 3 4 5 6 7 8 9 1 2 3 4 5 0 1 2 3 4 5 6", "z" * 100_000, "😀 😀 #"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    assert checked(document_quality(spark, scratch)) == {i: counts(t) for i, t in enumerate(texts)}


def test_documents_table(spark, sf_dir):
    import duckdb

    rows = duckdb.sql(f"select doc_id, text, quality from '{sf_dir}/documents.parquet' left join '{sf_dir}/labels.parquet' using (doc_id)").fetchall()
    frame = document_quality(spark, sf_dir)
    assert checked(frame) == {i: counts(t) for i, t, _ in rows}
    kept = {r["doc_id"]: r["kept"] for r in frame.collect()}
    assert not any(kept[i] and counts(t)[-1] for i, t, _ in rows)
    good = [kept[i] for i, t, q in rows if q == 1 and not counts(t)[-1]]
    bad = [kept[i] for i, _, q in rows if q == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_order_of_rules_changes_no_verdict(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = cascade(docs, default_rules())
    assert sorted(r.name for r in rules) == sorted(r.name for r in default_rules())
    kept = sorted(r[0] for r in keep_good_documents(docs).select("doc_id").collect())
    plain = judged(docs)
    for rule in default_rules():
        plain = plain.where(~rule.rejects)
    assert kept == sorted(r[0] for r in plain.where(~plain["_base_failed"]).select("doc_id").collect())


def test_empty_table_keeps_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_words string")
    assert keep_good_documents(docs).columns == docs.columns and keep_good_documents(docs).count() == 0
