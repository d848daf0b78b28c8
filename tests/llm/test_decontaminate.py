"""Places of benchmark items against a plain dynamic-programming search."""

import random

from reelmart.llm.decontaminate import contamination, drop_contaminated, myers


def distance_within(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row, last = [i], row
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (p != t)))
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(400):
        pattern = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        assert myers(pattern, text) == distance_within(pattern, text)


ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly watch from the hill."


def edited(text, n, rng):
    letters = list(text)
    for at in rng.sample(range(5, len(letters) - 5), n):
        letters[at] = rng.choice(["", "q", letters[at] + "z"])
    return "".join(letters)


def test_leaks_are_found_where_they_are(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choices(["green", "stone", "river", "of", "the", "lazy", "fox"], k=n))
    texts = [None, "", ITEM, f"{filler(50)}\n {ITEM.upper()}  {filler(9)}", f"İ {filler(5)} " + ITEM.replace(" ", "\n ") + filler(3),
             filler(400), ITEM[:60], filler(20_000) + ITEM + filler(100) + ITEM]
    texts += [f"{filler(30)} {edited(ITEM, n, rng)} {filler(30)}" for n in (1, 2, 3, 4) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "the"), (10, "")], "item_id long, text string")
    found = contamination(docs.select("doc_id", "text"), items).collect()
    assert {r["doc_id"] for r in found} == {2, 3, 4, 7, *range(8, len(texts))}
    assert sum(r["doc_id"] == 7 for r in found) == 2 and {r["item_id"] for r in found} == {7}
    for r in found:
        if r["doc_id"] in (2, 3, 4, 7):
            place = texts[r["doc_id"]][r["start"]:r["end"]]
            assert " ".join(place.lower().split()) == ITEM.lower() and r["distance"] == 0
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {0, 1, 5, 6}


def test_short_items_are_found_as_whole_words(spark):
    # Questions and answers made up for the test.
    texts = ["Q: Who wrote\nHamlet? A: he did", "who wrote hamlets?", "cats who wrote hamlet", "it is 2 + 2 = 4", "it is 12 + 2 = 4",
             "问：中国的首都是哪里？北京", "who wrote hamlet who wrote hamlet", "who wrotte hamlet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "2 + 2 = 4"), (3, "中国的首都是哪里"), (4, "did")], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["start"], r["end"], r["distance"]) for r in contamination(docs, items).collect())
    assert found == [(0, 1, 3, 19, 0), (2, 1, 5, 21, 0), (3, 2, 6, 15, 0), (5, 3, 2, 10, 0), (6, 1, 0, 16, 0), (6, 1, 17, 33, 0)]


def test_blocks_of_items_give_the_same_places(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = sorted(map(tuple, contamination(docs, items).collect()))
    assert whole and whole == sorted(map(tuple, contamination(docs, items, block_chars=3000).collect()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, items).count() == 0 and drop_contaminated(docs, items).count() == 1
    assert contamination(docs.limit(0), spark.createDataFrame([(1, ITEM)], "item_id long, text string")).count() == 0
