"""Strict spans against plain Python; the classifier; masking.  All personal data here is made up."""

import hashlib
import re

import pytest

from reelmart.llm.pii import document_personal_data, fit_classifier, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
    return (*[sum(s[3] == kind for s in spans) for kind in PATTERNS], hashlib.sha256(listed.encode()).hexdigest(), listed)


TEXTS = [
    None, "", "nothing here", "mail jo@mail.example.com, or jo@x", "a@b.c_d@e.f g@h.i.j@k.l", "x" * 60_000 + "@", "7" * 20_000,
    "😀 at 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 and 0001.002.03.4", "4111 1111 1111 1111 4111-1111-1111-1112",
    "call +1 (017) 555-7713 or +44 20 7946 0958 or +1", "5500005555555559 5500005555555559", "+12345678901234567890 +1-2",
    "é" * 30 + " tel (212) 555-0100 and jane (at) mail (dot) example.com", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9",
]


def checked(frame):
    return {r["doc_id"]: ((r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]), r["spans"]) for r in frame.collect()}


def compare(found, texts):
    assert set(found) == set(texts)
    for i, text in texts.items():
        *base, listed = expected(text)
        assert found[i][0] == tuple(base), text
        assert set(filter(None, listed.split(","))) <= set(found[i][1].split(","))


def test_spans(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    compare(checked(document_personal_data(spark, scratch)), dict(enumerate(TEXTS)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_table(spark, data_root, folder):
    import duckdb

    rows = dict(duckdb.sql(f"select doc_id, text from '{data_root}/{folder}/documents.parquet'").fetchall())
    compare(checked(document_personal_data(spark, f"{data_root}/{folder}")), rows)


def test_classifier_takes_what_labelers_agree_on():
    taken = fit_classifier({"phone|strict|1|1|1|2": 50, "phone|strict|1|1|0|2": 80, "phone|loose|0|1|1|2": 20,
                            "phone|loose|0|0|0|2": 400, "phone|loose|0|1|0|2": 60})
    assert "phone|loose|0|1|1|2" in taken and "phone|loose|0|0|0|2" not in taken


def test_masking(spark):
    docs = spark.createDataFrame([(1, "mail jo@mail.example.com now", 28, "a"), (2, None, None, "b"), (3, "clean", 5, None)],
                                 "doc_id long, text string, n_chars long, spans string")
    found = mask_personal_data(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        (1, "mail [EMAIL] now", 16, "a"), (2, None, None, "b"), (3, "clean", 5, None)]
