"""SimHash groups against all pairs compared by brute force."""

import random

import xxhash

from reelmart.llm.simhash import document_near_duplicates, keep_one_of_each_group, near_duplicates


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marked, bits=3):
    """Smallest id reachable from each id."""
    root = {i: i for i, _ in marked}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(marked):
        for j, b in marked[:n]:
            if (a ^ b).bit_count() <= bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "One", "one", "É é", "two words", "Two  WORDS", "a b c", "x" * 50_000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([30, 200, 600]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + texts[3:9]


def test_groups_equal_brute_force(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fingerprint string, component int")
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component"]) for r in near_duplicates(docs).collect()}
    marked = [(i, fingerprint(t)) for i, t in rows]
    expected = components(marked)
    assert found == {i: (f, expected[i]) for i, f in marked}


def test_links_of_random_fingerprints(spark):
    from reelmart.llm.simhash import fingerprint_links
    from reelmart.operators.graph import connected_components

    rng = random.Random(3)
    marks = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            marks.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5])))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in marks)
    for bits in (2, 3):
        links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
        found = {r["node"]: r["component"] for r in connected_components(links).collect()}
        expected = components([(v, v % 2**64) for v in signed], bits)
        assert {v: found.get(v, v) for v in signed} == expected


def test_one_of_each_group_stays(spark, scratch):
    rows = [(2, "alpha beta gamma delta"), (1, "alpha beta gamma delta"), (1, "alpha beta gamma delta"),
            (3, "something else altogether here"), (None, "a row without an id"), (4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/docs")
    kept = keep_one_of_each_group(spark.read.parquet(scratch + "/docs"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([
        (1, "alpha beta gamma delta"), (3, "something else altogether here"), (None, "a row without an id"), (4, None)], key=str)


def test_kept_rows_do_not_depend_on_how_the_input_is_cut(spark, scratch):
    texts = [f"text number {i // 2} of many with words like w{i // 2} and v{i // 2 * 7}" for i in range(400)]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, _row long, number string").repartition(6).write.parquet(
        scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    kept = keep_one_of_each_group(docs)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # the result is read in other parts than the input
    try:
        found = kept.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    groups = components([(i, fingerprint(t)) for i, t in enumerate(texts)])
    assert sorted(r["doc_id"] for r in found) == sorted(set(groups.values()))
    assert kept.columns == docs.columns and all(r["_row"] == r["doc_id"] for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_documents_table(spark, sf_dir):
    import duckdb

    rows = duckdb.sql(f"select doc_id, text from '{sf_dir}/documents.parquet'").fetchall()
    marked = [(i, fingerprint(t)) for i, t in rows]
    expected = components(marked)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in document_near_duplicates(spark, sf_dir).collect()}
    assert found == {i: (f"{f:016x}", expected[i]) for i, f in marked}
