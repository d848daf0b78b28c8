"""Find and mask personal data with labelers that vote, all in SQL expressions.

Patterns propose spans.  Three labelers vote on each: a strict regular
expression with check digits, a gazetteer of number ranges and domains, and the
words before the span.  Expectation-maximisation over the counts of vote
patterns estimates how far each labeler can be trusted, and its posteriors
train a naive Bayes classifier of spans.  Spans that pass the strict rules are
always kept; the classifier adds others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import let, read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
#: Matches start where a run starts or where the last match ended, and runs do
#: not backtrack, so long texts without a match take linear time.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Written forms that the strict patterns leave out.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]++)++",
    "phone": r"(?=[(0-9])(?<![0-9+.\x20-])(?<![0-9] )\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What the texts with a match of a costly pattern contain; others are not searched.
NEEDS = {STRICT["email"]: "@", STRICT["phone"]: r"\+", LOOSE["email"]: r"(?i)[\[(]at[\])]"}

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Generic top-level domains, issuer ranges of card numbers, and ranges of public addresses.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|int|info|io)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|62)",
    "phone": r"^\+?(?:1|7|2[07]|3[0-69]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?[2-9]",
}
CONTEXT = {
    "email": r"(?i)mail|contact|write|address",
    "ip": r"(?i)\bip\b|server|host|address",
    "card": r"(?i)card|visa|amex|payment|credit",
    "phone": r"(?i)phone|tel|call|fax|mobile|cell",
}


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) for every match; places are code points, ``end`` exclusive.

    The lengths of the matches and of the gaps between them give the places.
    """
    pieces = F.struct(F.split(text, pattern, -1).alias("gaps"),
                      F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))

    def placed(p: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("out"))

        def step(acc: Column, i: Column) -> Column:
            hit = F.get(p["hits"], i)
            begin = acc["at"] + F.length(F.get(p["gaps"], i))
            end = begin + F.length(hit)
            return F.struct(end.alias("at"), F.concat(acc["out"], F.array(
                F.struct(begin.alias("start"), end.alias("end"), hit.alias("found")))).alias("out"))

        places = F.when(F.size(p["hits"]) > 0, F.sequence(F.lit(0), F.size(p["hits"]) - 1)).otherwise(
            F.array().cast("array<int>"))
        return F.aggregate(places, start, step, lambda acc: acc["out"])

    return let(pieces, placed)


def passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, -i, 1)) - 48
        twice = digit * 2
        return F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """The strict rule of a kind, given a match of its strict pattern."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.length(digits).between(14, 19) & passes_luhn(digits)


SPANS = "array<struct<start:int,kind:int,end:int,base:boolean,key:string>>"


def _voted(text: Column, kind: str, strict: bool, m: Column) -> Column:
    """The span of match ``m`` with the key that tells kind, form, votes and size."""
    valid = is_valid(kind, m["found"]) if strict else F.lit(False)
    before = F.substring(text, F.greatest(m["start"] - 23, F.lit(1)), F.least(m["start"], F.lit(24)))
    size = F.length(F.regexp_replace(m["found"], r"[^\p{L}\p{N}]", ""))
    flags = [valid, m["found"].rlike(GAZETTEER[kind]), before.rlike(CONTEXT[kind])]
    key = F.concat_ws("|", F.lit(kind), F.lit("strict" if strict else "loose"),
                      *[f.cast("int").cast("string") for f in flags],
                      F.least(F.floor(size / 4), F.lit(6)).cast("string"))
    return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                    valid.alias("base"), key.alias("key"))


def _voter(text: Column, kind: str, strict: bool) -> Callable[[Column], Column]:
    return lambda m: _voted(text, kind, strict, m)


def candidates(text: Column) -> Column:
    """Array of proposed spans: (start, kind, end, base, key), sorted."""
    lists = []
    for kind, pattern, strict in [(k, p, True) for k, p in STRICT.items()] + [(k, p, False) for k, p in LOOSE.items()]:
        found = matches(text, pattern)
        if kind == "card":  # numbers of other lengths are no candidates
            found = F.filter(found, lambda m: F.length(F.regexp_replace(m["found"], "[^0-9]", "")).between(14, 19))
        spans = F.transform(found, _voter(text, kind, strict))
        if pattern in NEEDS:
            spans = F.when(text.rlike(NEEDS[pattern]), spans)
        lists.append(F.coalesce(spans, F.array().cast(SPANS)))
    return F.array_sort(F.concat(*lists))


def fit_classifier(counts: dict[str, int], rounds: int = 50) -> set[str]:
    """Keys of the vote patterns that the trained classifier takes for personal data.

    ``counts`` has the spans of each key ``kind|form|regex|gazetteer|context|size``;
    there are a few hundred keys at most, however large the corpus.  Per kind,
    expectation-maximisation fits the labelers' hit and false-alarm rates.  The
    posteriors then train a naive Bayes model that also sees form and size.
    """
    taken = set()
    by_kind: dict[str, list] = defaultdict(list)
    for key, n in sorted(counts.items()):
        kind, form, *votes, size = key.split("|")
        by_kind[kind].append((key, n, tuple(map(int, votes)), (form, size)))
    for rows in by_kind.values():
        total = sum(n for _, n, _, _ in rows)
        # Labelers start out better than chance; the strict rule is the most precise.
        prior, hit, alarm = 0.5, [0.8, 0.7, 0.3], [0.02, 0.3, 0.05]
        belief: dict[str, float] = {}
        for _ in range(rounds):
            for key, _, votes, _ in rows:
                odds = math.log(prior / (1 - prior)) + sum(
                    math.log(h / a) if v else math.log((1 - h) / (1 - a)) for v, h, a in zip(votes, hit, alarm))
                belief[key] = 1 / (1 + math.exp(-odds))
            true = sum(n * belief[key] for key, n, _, _ in rows)
            prior = (true + 1) / (total + 2)
            for j in range(3):
                voted = sum(n * belief[key] for key, n, votes, _ in rows if votes[j])
                wrong = sum(n * (1 - belief[key]) for key, n, votes, _ in rows if votes[j])
                hit[j], alarm[j] = (voted + 1) / (true + 2), (wrong + 1) / (total - true + 2)
        weight: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for key, n, votes, features in rows:
            for j, value in enumerate((*votes, *features)):
                weight[j, value][0] += n * belief[key]
                weight[j, value][1] += n * (1 - belief[key])
        true = sum(n * belief[key] for key, n, _, _ in rows)
        for key, _, votes, features in rows:
            score = math.log((true + 1) / (total - true + 1)) + sum(
                math.log(weight[j, value][0] / (true + 2)) - math.log(weight[j, value][1] / (total - true + 2))
                for j, value in enumerate((*votes, *features)))
            # A span needs more than one labeler's word.
            if score > 0 and sum(votes) >= 2:
                taken.add(key)
    return taken


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``_spans``, an array of (start, kind, end, base), sorted.

    ``kind`` is the place in ``KINDS``; ``base`` marks spans that pass the strict
    rules.  Null and empty texts have no spans.  Rows are neither merged nor
    lost, repeated ones are treated alike, and an empty table stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    proposed = docs.withColumn("_found", candidates(text))
    keys = proposed.select(F.explode("_found.key").alias("key")).groupBy("key").count()
    accepted = sorted(fit_classifier({r["key"]: r["count"] for r in keys.collect()}))
    chosen = F.array(*[F.lit(k) for k in accepted]) if accepted else F.array().cast("array<string>")
    kept = F.filter("_found", lambda s: s["base"] | F.array_contains(chosen, s["key"]))
    return proposed.withColumn("_spans", F.transform(kept, lambda s: F.struct(
        s["start"], s["kind"], s["end"], s["base"]))).drop("_found")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of strict spans, their digest, and all spans of every row of the documents table."""
    found = personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("_spans", lambda s: s["base"])
    base_kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base_kinds) - F.size(F.array_remove(base_kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("_spans")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        fresh = F.concat(acc["out"], F.array(gap, F.get(names, s["kind"])))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    whole = F.aggregate(spans, start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars``, where present, brought in line."""
    held = personal_data(docs).withColumn("text", masked(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        held = held.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return held.select(*docs.columns)
