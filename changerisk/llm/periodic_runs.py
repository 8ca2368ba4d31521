"""Find stretches of text that repeat themselves, such as a phrase in a loop.

Words are appended one piece after the other. Over every completed block of 1, 2, 4, 8, ...
words stands a catcher that waits for the block to come again. A period that a block can
catch is about as long as the block, so each new word is held against one or two blocks of
every size. A caught block gives a square, two equal stretches side by side. It is compared
backwards to where the period began and forwards as long as new words keep it, and squares of
one period that touch are one run.

Documents are put into one row of words with a mark between them that equals nothing, so a
task compares thousands of short texts at once. A text is never spread over tasks; its
memory is about 40 bytes a word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

REPEATS = 4  # least number of periods in a run
LEAST_WORDS = 6
_WORDS_AT_ONCE = 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POSITIVE = np.iinfo(np.int64).max


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ a >> np.uint64(31)) * _MIX + b
    return (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


class SquareCatcher:
    """Runs of at least ``repeats`` periods in a row of numbers that grows by pieces.

    The pieces don't matter to the result. Negative numbers are marks between texts, each
    used once. ``longest`` bounds the length of a text, if known; longer periods than fit
    into it aren't looked for.
    """

    def __init__(self, repeats: int = 2, longest: int | None = None):
        self.repeats, self.longest = repeats, longest
        self.words = np.zeros(0, np.int64)
        self.blocks: list[np.ndarray] = []  # per size, a hash of every completed block
        self.recent: list[np.ndarray] = []  # per size, of the last windows of that size
        self.matches: dict[tuple[int, int], int] = {}  # period and first word -> end of the words that come again a period later
        self.open: dict[int, int] = {}  # period -> first word, of matches that reach the last word
        self.reach = np.zeros(0, np.int64)  # end of the farthest known run over each word, and its period
        self.period = np.ones(0, np.int64)

    def append(self, words: np.ndarray) -> None:
        before, self.words = len(self.words), np.append(self.words, words)
        n = len(self.words)
        self.reach = np.append(self.reach, np.zeros(len(words), np.int64))
        self.period = np.append(self.period, np.ones(len(words), np.int64))
        for period, first in list(self.open.items()):
            self._follow(period, first, self.matches[period, first])
        for level in itertools.count():
            size = 1 << level
            low = max(1, -(-(2 * size - 1) // (self.repeats - 1)))
            if size > n or self.longest is not None and low * self.repeats > self.longest:
                break
            high = -(-(4 * size - 1) // (self.repeats - 1)) - 1
            self._complete(level, before)
            if low <= high:
                self._catch(level, max(0, before - size + 1), low, high)

    def _complete(self, level: int, before: int) -> None:
        """Hash the windows and blocks that end in the new words."""
        size, n = 1 << level, len(self.words)
        start = max(0, before - size + 1)
        if level == 0:
            new = _mixed(self.words[start:].view(np.uint64), _MIX)
            self.blocks += [np.zeros(0, np.uint64)] * (not self.blocks)
            self.recent += [np.zeros(0, np.uint64)] * (not self.recent)
        else:
            half, shorter = size >> 1, self.recent[level - 1]
            shift = start - (n - half + 1 - len(shorter))
            new = _mixed(shorter[shift:len(shorter) - half], shorter[shift + half:])
            self.recent[level - 1] = shorter[-half:]  # what the next piece needs of them
            if level == len(self.blocks):
                self.blocks.append(np.zeros(0, np.uint64))
                self.recent.append(np.zeros(0, np.uint64))
        self.recent[level] = np.append(self.recent[level], new)
        self.blocks[level] = np.append(self.blocks[level], new[-start % size::size])

    def _catch(self, level: int, start: int, low: int, high: int) -> None:
        """Hold new windows against the blocks that lie ``low`` to ``high`` words back."""
        size, blocks = 1 << level, self.blocks[level]
        new = self.recent[level][start - (len(self.words) - size + 1):]
        found = []
        for back in range(-(-(high - low + 1) // size)):
            lead = max(0, low + back * size - start)  # windows with no block so far back
            if lead >= len(new):
                break
            first = (start + lead - low) // size - back
            skip = (start + lead - low) % size
            wanted = np.repeat(blocks[first:first + (len(new) - lead + skip) // size + 1], size)[skip:]
            at = np.flatnonzero(new[lead:] == wanted[:len(new) - lead])
            block = ((start + lead + at - low) // size - back) * size
            found.append(np.stack([start + lead + at - block, block]))
        period, block = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        known = (self.reach[block] >= block + period + size) & (period % self.period[block] == 0)
        fits = (period <= high) & ~known
        period, block = period[fits], block[fits]
        order = np.lexsort((block, period))
        period, block = period[order], block[order]
        # neighbouring blocks caught by one period are one match
        chained = (np.diff(period) == 0) & (np.diff(block) == size)
        for p, first in zip(*(x[np.append(True, ~chained)[:len(x)]].tolist() for x in (period, block))):
            if p not in self.open or first < self.open[p]:
                self._follow(p, self._begin(p, first), first + size)

    def _begin(self, period: int, first: int) -> int:
        """The first word from which on all up to ``first`` come again a period later."""
        step = 16
        while first:
            low = max(0, first - step)
            unlike = np.flatnonzero(self.words[low:first] != self.words[low + period:first + period])
            if len(unlike):
                return low + int(unlike[-1]) + 1
            first, step = low, 2 * step
        return 0

    def _follow(self, period: int, first: int, end: int) -> None:
        """Compare on to the first word that doesn't come again, or to the last word."""
        step, last = 16, len(self.words) - period
        while end < last:
            high = min(last, end + step)
            unlike = np.flatnonzero(self.words[end:high] != self.words[end + period:high + period])
            if len(unlike):
                end += int(unlike[0])
                break
            end, step = high, 2 * step
        self.matches[period, first] = end
        self.open.pop(period, None)
        if end == last:
            self.open[period] = first
        if end - first >= period:
            over = slice(first, end + period)
            farther = self.reach[over] < end + period
            self.reach[over][farther] = end + period
            self.period[over][farther] = period

    def runs(self) -> np.ndarray:
        """Rows of start, length and smallest period, by start and period."""
        least: dict[tuple[int, int], int] = {}
        for (period, first), end in self.matches.items():
            if end - first >= (self.repeats - 1) * period:
                place = (first, end + period - first)
                least[place] = min(period, least.get(place, period))
        return np.array(sorted((start, period, length) for (start, length), period in least.items()),
                        np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def text_runs(texts: list[list[bytes]], repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of every text, given as its words, which are compared by 63 bits of their hash."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] >= max(least_words, repeats)]
    for _, group in itertools.groupby(zip(order.tolist(), np.cumsum(lengths[order]) // _WORDS_AT_ONCE), key=lambda x: x[1]):
        group = [k for k, _ in group]  # texts of about the same length
        ends = np.cumsum(lengths[group] + 1)
        row, words = np.zeros(int(ends[-1]), np.int64), np.ones(int(ends[-1]), bool)
        row[ends - 1], words[ends - 1] = -1 - np.arange(len(group)), False
        hashes = map(hash, itertools.chain.from_iterable(texts[k] for k in group))
        row[words] = np.fromiter(hashes, np.int64, int(words.sum())) & _POSITIVE
        catcher = SquareCatcher(repeats, int(lengths[group[-1]]))
        for low in range(0, len(row), _WORDS_AT_ONCE):
            catcher.append(row[low:low + _WORDS_AT_ONCE])
        runs = catcher.runs()
        runs = runs[runs[:, 1] >= least_words]
        owner = np.searchsorted(ends, runs[:, 0], side="right")
        for i in np.unique(owner).tolist():
            out[group[i]] = runs[owner == i] - [int(ends[i] - 1 - lengths[group[i]]), 0, 0]
    return out


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat a run's first period, joined by blanks."""
    if not len(runs):
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period:start + length] = False
    return b" ".join(itertools.compress(words, keep.tolist()))


_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame, text: str = "text", repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add every text's ``runs`` and ``collapsed``, the text with each run cut to one period.

    Words are what blanks, tabs and line ends separate. A run is a stretch of at least
    ``repeats`` of its smallest period and ``least_words`` words that no neighbouring word
    prolongs; runs may overlap. ``runs`` holds first word (from 0), length and period, by
    first word and period. ``collapsed`` has single blanks between words, in UTF-8. A null or
    empty text has no runs. Existing columns of these names are replaced.
    """

    @arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch.cast(pa.binary()).to_pylist()]
            found = text_runs(texts, repeats, least_words)
            offsets = np.append(0, np.cumsum([len(r) for r in found])).astype(np.int32)
            columns = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(_RUNS.value_type))
            kept = pa.array([collapsed(t, r) for t, r in zip(texts, found)], pa.binary())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows, type=_RUNS), kept], names=["runs", "collapsed"])

    keep = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*keep, find(text).alias("_found")).select(*keep, "_found.*")


def run_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document the number of runs, its longest run, and checksums of runs and collapsed text.

    Of equally long runs the first counts, then the one of smaller period. Its exponent is in
    thousandths of a period.
    """
    found = find_runs(docs.select(key, "text"))
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_longest", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), "_longest.start", "_longest.length", "_longest.period",
        F.floor(1000 * F.col("_longest.length") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
