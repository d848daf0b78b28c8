"""Find benchmark items inside documents, allowing for small edits.

An item may differ from its copy by a budget of edits.  Cut into one piece more
than the budget, at least one piece must occur unchanged.  One automaton finds
the pieces of all items in a pass over each text; Myers' bit-parallel distance
then verifies the place around each hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import read_table


def normalised(text: str | None) -> str:
    """Lower-cased, with white space as single spaces."""
    return " ".join((text or "").lower().split())


def myers(pattern: str, text: str) -> tuple[int, int]:
    """(least edit distance of ``pattern`` to any substring of ``text``, end of the first such substring).

    Myers, "A fast bit-vector algorithm for approximate string matching", 1999;
    Python's integers serve as bit vectors of any length.
    """
    m = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best = (m, 0)
    for j, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        vertical = eq | down
        horizontal = (((eq & up) + up) ^ up) | eq
        plus = down | ~(horizontal | up) & full
        minus = up & horizontal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus = plus << 1 & full
        minus = minus << 1 & full
        up = minus | ~(vertical | plus) & full
        down = plus & vertical
        if score < best[0]:
            best = (score, j)
    return best


def _in_word(c: str) -> bool:
    """Whether ``c`` belongs to a word of a script that puts gaps between words."""
    return c.isalnum() and (c < "\u0e00" or "\u1e00" <= c < "\u2000")


class ItemIndex:
    """Pieces of a block of benchmark items in one automaton."""

    def __init__(self, items: list[tuple], error_rate: float, least_chars: int):
        import ahocorasick

        self.items = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            pattern = normalised(text)
            short = len(pattern) < least_chars
            if not pattern or short and all(map(_in_word, pattern)):
                continue
            budget = 0 if short else int(len(pattern) * error_rate)
            bounds = [len(pattern) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(bounds, bounds[1:]):
                places.setdefault(pattern[a:b], []).append((len(self.items), a))
            self.items.append((item_id, pattern, budget, short))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()

    def hits(self, text: str) -> list[tuple]:
        """(item id, start, end, distance) in ``text``, which is normalised; the best place of each run of hits."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        checked: dict[int, int] = {}
        if not self.items:
            return []
        for last, (size, where) in self.automaton.iter(text):
            for at, offset in where:
                _, pattern, budget, short = self.items[at]
                start = last + 1 - size - offset
                # The area verified around one hit holds the places that its neighbours point to.
                if abs(start - checked.get(at, -1 << 60)) <= budget:
                    continue
                if short and (start and _in_word(text[start - 1]) and _in_word(pattern[0])
                              or _in_word(text[last + 1:last + 2]) and _in_word(pattern[-1])):
                    continue
                checked[at] = start
                if start >= 0 and text.startswith(pattern, start):
                    place = (start, start + len(pattern), 0)
                else:
                    low = max(0, start - 2 * budget)
                    area = text[low:start + len(pattern) + 2 * budget]
                    distance, end = myers(pattern, area)
                    if distance > budget:
                        continue
                    _, back = myers(pattern[::-1], area[:end][::-1])
                    place = (low + end - back, low + end, distance)
                places = found.setdefault(at, [])
                if places and place[0] < places[-1][1]:
                    places[-1] = min(places[-1], place, key=lambda p: (p[2], p[0]))
                else:
                    places.append(place)
        return [(self.items[at][0], *place) for at, places in found.items() for place in places]

    def places(self, text: str | None) -> list[dict]:
        """The hits as code points of the original text."""
        hits = self.hits(normalised(text))
        at = _original_places(text) if hits else []
        return [{"item_id": item, "start": at[start], "end": at[end - 1] + 1, "distance": distance}
                for item, start, end, distance in hits]


def _original_places(text: str) -> list[int]:
    """For each character of the normalised text, its place in ``text``."""
    places, pending = [], None
    for at, c in enumerate(text):
        if c.isspace():
            pending = at if places and pending is None else pending
            continue
        if pending is not None:
            places.append(pending)
            pending = None
        places += [at] * len(c.lower())
    return places


def item_search(benchmark: DataFrame, error_rate: float = 0.05, least_chars: int = 40,
                block_chars: int = 8_000_000, item_col: str = "item_id",
                text_col: str = "text") -> Callable[[Column], Column]:
    """A function that maps a text column to the array of (item_id, start, end, distance) found in it.

    The benchmark is a query set held against every text.  It is read in blocks
    of about ``block_chars`` characters, one search each, so that no task holds
    more than a block.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(
        F.length("text") > 0).distinct()
    kind = items.schema["item"].dataType.simpleString()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1

    def search(block: int) -> Callable[[Column], Column]:
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]

        @F.pandas_udf(f"array<struct<item_id:{kind},start:bigint,end:bigint,distance:int>>")
        def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(rows, error_rate, least_chars)
            for texts in batches:
                yield pd.Series([index.places(text) for text in texts], dtype=object)

        return places

    searches = [search(block) for block in range(blocks)]
    return lambda text: F.concat(*[found(text) for found in searches])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """One row per place where a document holds a benchmark item: (id, item_id, start, end, distance).

    Case and white space are ignored; up to ``error_rate`` edits per character
    are allowed.  ``start`` and ``end`` are code points of the original text.
    Items shorter than ``least_chars`` must occur without edits and as whole words.
    Single words occur by chance and are not searched, null items likewise.  Null and empty documents have no hits; repeated
    documents repeat them; an item that is repeated row for row counts once.
    ``options`` are those of ``item_search``.
    """
    search = item_search(benchmark, **options)
    return docs.select(F.col(id_col), F.inline(search(F.col(text_col))))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Places of benchmark items in the documents table."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.where(F.size(item_search(benchmark)(F.col("text"))) == 0)
