"""Find benchmark passages in training documents through an FM-index per shard.

Every shard of documents is indexed by words. The benchmark's windows of ``WINDOW`` words
are then looked up by backward search, their occurrences located, and overlapping ones
merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changerisk.config import materialize
from changerisk.llm.fm_index import FmIndex
from changerisk.sources.tables import read_table

WINDOW = 13
# A document is contaminated if at least one in so many of its words is in a passage.
ONE_IN = 20
SHARD_WORDS = 400_000
# Benchmark text that is searched for at once. A larger benchmark takes another pass over the
# documents for each further block, so the memory of a task doesn't grow with it.
BLOCK_BYTES = 32 << 20

# Words are runs of digits, letters and all characters beyond ASCII; A-Z count as lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_BREAK, _OTHER, _FIRST = 1, 2, 3  # between documents; any word not in the benchmark
_RUN = 4  # words looked for together before a window is searched for
_HASH_BITS = 23
_AT_ONCE = 1 << 16  # windows


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Passages:
    """The words of benchmark items, one item after the other, and where their windows start."""

    vocabulary: dict[bytes, int]
    words: np.ndarray  # a symbol for every word
    runs: np.ndarray  # a hash of every run of _RUN words
    starts: dict[int, np.ndarray]  # by window length
    first: np.ndarray  # each item's first word
    items: list[str | None]

    @classmethod
    def of(cls, items: Iterable[tuple[str | None, str | None]], width: int = WINDOW) -> Passages:
        vocabulary: dict[bytes, int] = {}
        pieces, ids = [np.empty(0, np.int32)], []
        for item, text in items:
            pieces.append(np.array([vocabulary.setdefault(w, len(vocabulary) + _FIRST) for w in split_words(text)], np.int32))
            ids.append(item)
        sizes = np.array([len(p) for p in pieces[1:]], np.int64)
        first = np.cumsum(np.append(0, sizes))[:-1]
        starts = {int(n): first[sizes == n] for n in np.unique(sizes[(sizes > 0) & (sizes < width)])}
        inside = np.repeat(first + sizes - width, sizes)  # the last window of each word's item
        whole = np.flatnonzero(np.arange(len(inside)) <= inside)
        words = np.concatenate(pieces)
        return cls(vocabulary, words, _run_hashes(words), starts | ({width: whole} if len(whole) else {}), first, ids)

    @property
    def longest(self) -> int:
        return max(self.starts, default=0)

    def windows_within(self, shard: np.ndarray) -> Iterator[tuple[np.ndarray, list[set[str]]]]:
        """Windows, all of whose runs of ``_RUN`` words seem to be in ``shard``, and their items.

        Runs are compared by hash, so a few windows come that don't occur in the shard, but
        none that does is missed.
        """
        seen = np.zeros(1 << _HASH_BITS, bool)
        seen[_run_hashes(shard)] = True
        missing = np.append(0, np.cumsum(~seen[self.runs], dtype=np.int32))  # runs before each word that aren't there
        for size, starts in self.starts.items():
            if size >= _RUN:
                starts = starts[missing[starts + size - _RUN + 1] == missing[starts]]
            for low in range(0, len(starts), _AT_ONCE):
                some = starts[low:low + _AT_ONCE]
                windows, which = np.unique(self.words[some[:, None] + np.arange(size)], axis=0, return_inverse=True)
                held: list[set[str]] = [set() for _ in windows]
                for window, owner in zip(which.ravel().tolist(), np.searchsorted(self.first, some, side="right").tolist()):
                    held[window].add(self.items[owner - 1])
                yield windows.astype(np.int64), held


def _run_hashes(words: np.ndarray) -> np.ndarray:
    count = max(len(words) - _RUN + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(_RUN):
        mixed = (mixed + words[i:i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(64 - _HASH_BITS)).astype(np.int32)


def search_shard(texts: list[str | None], passages: Passages) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text: its number of words, the spans (in words) of passages, and their items."""
    known = passages.vocabulary.get
    pieces, sizes = [np.array([_BREAK])], []
    for text in texts:
        symbols = [known(w, _OTHER) for w in split_words(text)]
        sizes.append(len(symbols))
        pieces.append(np.array([*symbols, _BREAK], np.int64))
    shard = np.concatenate(pieces)
    starts = np.cumsum([1] + [n + 1 for n in sizes])
    edges = np.zeros(len(shard) + 1, np.int64)  # passages that begin minus those that end
    items: list[set[str]] = [set() for _ in texts]
    for low in range(0, len(shard), SHARD_WORDS) if passages.longest else ():
        # parts overlap by one window less a word, so that none is missed
        part = shard[low:low + SHARD_WORDS + passages.longest - 1]
        index = FmIndex(part, len(passages.vocabulary) + _FIRST)
        for windows, held in passages.windows_within(part):
            which, position = index.find(windows)
            np.add.at(edges, position + low, 1)
            np.add.at(edges, position + low + windows.shape[1], -1)
            owner = np.searchsorted(starts, position + low, side="right") - 1
            for text, window in np.unique(np.stack([owner, which], axis=1), axis=0).tolist():
                items[text] |= held[window]
    covered = (np.cumsum(edges) > 0).astype(np.int8)
    turns = np.flatnonzero(np.diff(covered, prepend=0, append=0)).reshape(-1, 2)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for owner, (a, b) in zip(np.searchsorted(starts, turns[:, 0], side="right") - 1, turns.tolist()):
        spans[owner].append((a - int(starts[owner]), b - int(starts[owner])))
    return [(n, s, sorted(i - {None})) for n, s, i in zip(sizes, spans, items)]


_FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _search(text: str, passages: Passages) -> Column:
    @pandas_udf(_FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out, low, held = [], 0, 0
            for i, text in enumerate(texts, 1):
                held += len(text or "")
                if held >= 6 * SHARD_WORDS or i == len(texts):  # about one shard of words
                    out += search_shard(texts.iloc[low:i].tolist(), passages)
                    low, held = i, 0
            spans = [[{"start": a, "end": b} for a, b in s] for _, s, _ in out]
            yield pd.DataFrame({"n_words": [o[0] for o in out], "spans": spans, "items": [o[2] for o in out]})

    return found(text)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages in blocks of about ``BLOCK_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield Passages.of(rows.select(F.col("item_id").cast("string"), "text").toLocalIterator())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``passages`` and ``contaminated`` to every row.

    ``passages`` are the spans of words found in the benchmark, ``n_hit`` the words in
    them and ``items`` the sorted ids of the items they are from. An item of fewer than
    ``WINDOW`` words is searched for as a whole. Null texts have no words; an item without
    an id is searched for but not listed. Existing columns of these names are replaced.
    """
    made = ["n_words", "n_hit", "items", "passages", "contaminated"]
    keep = [c for c in docs.columns if c not in made]
    out, names = docs.select(*keep), []
    for i, passages in enumerate(benchmark_blocks(benchmark)):
        names.append(f"_found_{i}")
        out = materialize(out) if i else out  # one block in memory at a time
        out = out.withColumn(names[-1], _search("text", passages))
    spans = F.sort_array(F.flatten(F.array(*[f"{n}.spans" for n in names])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{n}.items" for n in names]))))
    out = out.select(*keep, F.col(f"{names[0]}.n_words").alias("n_words"), items.alias("items"), spans.alias("passages"))
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("hit"))
    hit = F.aggregate("passages", start, lambda a, s: F.struct(
        F.greatest(a["until"], s["end"]).alias("until"),
        (a["hit"] + F.greatest(s["end"] - F.greatest(a["until"], s["start"]), F.lit(0))).alias("hit")))["hit"]
    out = out.withColumn("n_hit", hit)
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
