"""Repeated passages against all pairs of texts compared by brute force."""

import random

import numpy as np
import pytest

from reelmart.llm.substrings import band_links, document_repeated_paragraphs, repeated_paragraphs, similar_links, tuned_bands
from reelmart.llm.suffixes import document_repeated_passages, repeated_passages

rng = random.Random(9)
VOCABULARY = [f"word{i}" for i in range(3000)]


def prose(n):
    return rng.choices(VOCABULARY, k=n)


def made_up_texts():
    """Texts with planted passages; returns them and, per text, the words that repeat."""
    passages = [prose(n) for n in (50, 55, 64, 80, 200)]
    texts, planted = {}, {}
    for i in range(60):
        if i % 3:
            passage = passages[i % 5]
            before = prose(rng.randrange(0, 120))
            texts[i] = " ".join(before + passage + prose(rng.randrange(0, 120)))
            planted[i] = (len(before), len(before) + len(passage))
        else:
            texts[i] = " ".join(prose(rng.randrange(0, 300)))
    short = " ".join(prose(20))
    for i in range(60, 70):
        texts[i] = f"{' '.join(prose(60))}\n{short}\n{' '.join(prose(60))}"
    texts |= {70: None, 71: "", 72: "word1", 73: "same words " * 4000, 74: "long" * 30_000}
    return texts, planted


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x", 1) for i, t in texts.items()] + [(1, texts[1], 0, "x", 1), (None, texts[1], 0, "x", 1)],
                                 "doc_id long, text string, window int, first string, start int")


def test_passages_have_exact_ends(spark):
    texts, planted = made_up_texts()
    found = repeated_passages(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["start"], r["end"]) for r in found} == planted and len(found) == len(planted)
    for r in found:
        assert r["first_id"] == min(i for i in planted if i % 5 == r["doc_id"] % 5)


def test_passages_that_end_in_a_stock_text_of_many(spark):
    stock, texts, planted = prose(45), {}, {}
    for i in range(0, 40, 2):
        passage = prose(10) + stock
        for doc in (i, i + 1):
            before = prose(30) + [f"start{doc}"]
            texts[doc] = " ".join(before + passage + [f"end{doc}"] + prose(30))
            planted[doc] = (31, 86, i)
    texts |= {i: " ".join(prose(40) + stock + prose(40)) for i in range(40, 80)}
    found = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["start"], r["end"], r["first_id"]) for r in found} == planted and len(found) == len(planted)


def test_paragraphs_cover_passages_only(spark):
    texts, planted = made_up_texts()
    found = repeated_paragraphs(frame(spark, texts)).collect()
    assert {r["doc_id"] for r in found} == set(planted)
    for r in found:
        start, end = planted[r["doc_id"]]
        # Similar paragraphs may differ in two of their 21 shingles, so in two words at either end.
        assert start - 2 <= r["start"] and r["end"] <= end + 2 and r["end"] - r["start"] >= 25


def test_near_copies_of_paragraphs_share_a_class(spark):
    base = prose(25)
    copy = base[:-1] + ["changed"]
    found = repeated_paragraphs(spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy))], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {1, 2} and len({r["class_id"] for r in found}) == 1


def test_whole_paragraphs_are_found_among_others(spark):
    texts = {}
    for i in range(0, 120, 2):
        near, exact = prose(60), prose(30)
        texts[i] = "\n".join(map(" ".join, [prose(40), near, exact, prose(10)]))
        near = near[:30] + ["changed"] + near[31:]
        texts[i + 1] = "\r\n\r\n".join(map(" ".join, [prose(70), near[:20], exact, prose(33)])).replace(
            " ".join(near[:20]), "\n".join([" ".join(near[:20]), " ".join(near[20:])]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["start"], r["end"]) for r in repeated_paragraphs(docs).collect()}
    covered = lambda doc, start, end: any(d == doc and a <= start and end <= b for d, a, b in found)
    assert all(covered(i, 100, 130) and covered(i + 1, 130, 160) for i in range(0, 120, 2))
    assert sum(covered(i, 40, 100) and covered(i + 1, 70, 130) for i in range(0, 120, 2)) >= 54


def test_short_lines_repeat_when_asked_for(spark):
    line = " ".join(prose(8))
    docs = spark.createDataFrame([(i, f"{' '.join(prose(30))}\n{line}") for i in range(3)], "doc_id long, text string")
    found = repeated_paragraphs(docs, least_words=5).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["first_id"]) for r in found} == {(i, 30, 38, 0) for i in range(3)}


@pytest.mark.parametrize("parts", [1, 3])
def test_all_paragraphs_of_a_band_are_compared(spark, parts):
    # 40 groups of three in one band; in each only neighbours in the chain are similar.
    held = {g + 40 * k: set(range(100 * g + 2 * k, 100 * g + 2 * k + 21)) for g in range(40) for k in range(3)}
    members = spark.createDataFrame([(5, name, parts) for name in held], "band long, window long, parts int")
    contents = spark.createDataFrame([(name, np.array(sorted(s), np.uint64).tobytes()) for name, s in held.items()],
                                     "window long, shingles binary")
    links = {tuple(r) for r in band_links(members, contents, 0.8).collect()}
    assert links == {(g + 40 * k, g + 40 * k + 40) for g in range(40) for k in range(2)}


def test_links_span_groups_of_near_copies():
    held = {i: set(range(30)) - {i % 30} for i in range(500)} | {1000: {1, 2, 3}}
    links = similar_links(held, 0.8)
    assert len(links) == 499 and {i for pair in links for i in pair} == set(range(500))


@pytest.mark.parametrize("job", [document_repeated_passages, document_repeated_paragraphs])
def test_documents_table(spark, sf_dir, job):
    texts = {r[0]: (r[1] or "").lower().split() for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    seen: dict = {}
    for i, words in texts.items():
        for at in range(len(words) - 49):
            seen.setdefault(tuple(words[at:at + 50]), set()).add(i)
    repeated = {i for ids in seen.values() if len(ids) > 1 for i in ids}
    found = {r["doc_id"] for r in job(spark, sf_dir).collect()}
    assert repeated <= found
    if job is document_repeated_passages:
        assert repeated == found


def test_bands():
    bands, rows = tuned_bands(0.8, 0.95)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0 and repeated_paragraphs(docs).count() == 0
