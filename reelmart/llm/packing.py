"""Pack tokenized documents into training sequences of several lengths.

Documents are routed to tiers by length.  Each tier fills windows of its own
size: a window starts with a document of its tier, and what is left is filled
with the longest documents of shorter tiers that fit; the last gap is closed by
cutting a document, so windows are full.  Each task packs the documents it
reads, a bounded pool at a time, and needs no shuffle.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import read_table
from reelmart.llm.wordcache import WordCache

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, step_group long")
#: Marks that end words and are tokens apart from the letters before them.
MARKS = b",.;:!?#*$%&"


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordCache:
    """Word to its token ids as little-endian unsigned 32-bit numbers.

    For tokenizers that lower-case and drop white space, so that a text's ids
    are those of its words in turn.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    model, as_bytes = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def packed(numbers: list[int]) -> bytes:
        return array("I", numbers).tobytes()

    def ids(word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            # Nothing to normalise or to split: the merges alone decide, at a third of the time.
            return packed([t.id for t in model.tokenize(word.decode())])
        core = word.rstrip(MARKS)
        if core != word and core[-1:].isalpha():  # a letter and a mark are never one token
            return cache[core] + cache[word[len(core):]]
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            return packed([t.id for t in model.tokenize(as_bytes.pre_tokenize_str(text)[0][0])])
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    cache = WordCache(ids)
    return cache


@lru_cache(maxsize=1)
def whole_text_ids(tokenizer_file: str):
    """Function that gives the ids of texts with the tokenizer's special tokens in them, null for others.

    Special tokens are found in the text as it is, before it is lower-cased and
    cut into words, so these few texts are encoded whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def ids(text: str) -> bytes | None:
        if any(token in text for token in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return None

    return ids


class _Pool:
    """Documents, or what is left of them, waiting to be packed by one task."""

    def __init__(self, window: int, smallest: int, group: int, first_id: int):
        self.window, self.smallest, self.group = window, smallest, group
        self.next_sequence = self.next_group = first_id
        self.ids: list[bytes] = []
        self.names: list = []
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), by length
        self.tokens = 0
        self.sequences: list[list[tuple[int, int, int]]] = []

    def add(self, name, ids: bytes) -> None:
        at, n = len(self.ids), len(ids) // 4
        self.ids.append(ids)
        self.names.append(name)
        whole = n - n % self.window
        self.sequences += [[(self.window, at, start)] for start in range(0, whole, self.window)]
        if n > whole:
            self.waiting.append((n - whole, at, whole))
        self.tokens += n

    def _fill(self, size: int, longest: int) -> None:
        """Fill one window of ``size`` from waiting pieces of at most ``longest`` tokens."""
        pieces, gap = [], size
        while gap:
            at = bisect_right(self.waiting, (min(gap, longest), np.inf, 0)) - 1
            length, doc, start = self.waiting.pop(max(at, 0))
            used = min(length, gap)
            pieces.append((used, doc, start))
            if length > used:
                insort(self.waiting, (length - used, doc, start + used))
            gap -= used
        self.sequences.append(pieces)

    def pack(self, last: bool) -> Iterator[dict]:
        """Rows of all full windows; with ``last``, of everything that waits."""
        self.waiting.sort()
        left = sum(piece[0] for piece in self.waiting)
        size = self.window
        while size >= self.smallest:
            # This tier's own documents are longer than half the window.
            while self.waiting and self.waiting[-1][0] > size // 2 and left >= size:
                self._fill(size, size)
                left -= size
            size //= 2
        # What is left is shorter than the smallest tier's documents: join it into long windows.
        while left >= self.window:
            self._fill(self.window, self.window)
            left -= self.window
        if last:
            for power in range(left.bit_length() - 1, -1, -1):
                if left >> power & 1:
                    self._fill(1 << power, 1 << power)
        yield from self._rows()
        kept = sorted({doc for _, doc, _ in self.waiting})
        renamed = {doc: at for at, doc in enumerate(kept)}
        self.ids, self.names = [self.ids[d] for d in kept], [self.names[d] for d in kept]
        self.waiting = [(length, renamed[doc], start) for length, doc, start in self.waiting]
        self.tokens, self.sequences = 0, []

    def _rows(self) -> Iterator[dict]:
        """Sequences of one length form step groups of about equal attention work."""
        by_length: dict[int, list] = {}
        for pieces in self.sequences:
            by_length.setdefault(sum(p[0] for p in pieces), []).append(pieces)
        for length, sequences in sorted(by_length.items()):
            sequences.sort(key=lambda s: -sum(p[0] ** 2 for p in s))
            groups = -(-len(sequences) // self.group)
            for rank, pieces in enumerate(sequences):
                lap, place = divmod(rank, groups)
                step, offset = self.next_group + (place if lap % 2 == 0 else groups - 1 - place), 0
                for used, doc, start in pieces:
                    ids = self.ids[doc]
                    yield {"id": self.names[doc], "start": start, "length": used,
                           "ids": ids[4 * start:4 * (start + used)], "doc_tokens": len(ids) // 4,
                           "sequence_id": self.next_sequence, "offset": offset,
                           "sequence_length": length, "step_group": step}
                    offset += used
                self.next_sequence += 1
            self.next_group += groups


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = 2048,
                   smallest: int = 256, group: int = 8, pool_tokens: int = 1 << 21,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id column, then ``start, length, ids, doc_tokens, sequence_id, offset,
    sequence_length, step_group``.

    ``ids`` are little-endian unsigned 32-bit token ids; a document's ids end with
    ``end_id``, so null and empty texts are one token long.  Every id lies in one
    piece.  Sequences are full windows of ``window`` tokens or of a smaller power
    of two, so none needs padding.  ``step_group`` gathers up to ``group``
    sequences of one length and near-equal attention work.  Repeated rows are
    packed as often as they occur; null ids stay null; an empty table gives no rows.
    """
    end = int(end_id).to_bytes(4, "little")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType
    schema = f"id {id_type.simpleString()}, {PIECES}"

    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
              ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64()), ("step_group", pa.int64())]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, special = word_ids(tokenizer_file), whole_text_ids(tokenizer_file)
        pool = _Pool(window, smallest, group, TaskContext.get().partitionId() << 40)
        arrow = None

        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, pa.schema([("id", arrow), *fields]))

        for part in batches:
            arrow = part.schema.field("id").type
            names = part.column(0)
            for at, value in enumerate(part.column(1)):
                text = value.as_py() or ""
                ids = special(text)
                if ids is None:
                    ids = b"".join(map(cache.__getitem__, text.encode("utf-8").lower().split()))
                pool.add(names[at].as_py(), ids + end)
                if pool.tokens >= pool_tokens:
                    yield batch(list(pool.pack(False)))
        if arrow is not None:
            yield batch(list(pool.pack(True)))

    return source.mapInArrow(packed, schema).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table packed; each piece with the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
