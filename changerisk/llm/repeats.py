"""Remove passages that an earlier document already has, found in suffix order.

A repeated passage is any string of ``MATCH`` bytes that also starts in a document with a
smaller key. Sorted by content, the suffixes of equal beginning are neighbours, and the
nearest ones from an earlier document before and after give the longest previous factor.

One suffix order over a whole corpus would not fit one machine, so it is cut by content.
Every string of ``MATCH`` bytes has an anchor: of its runs of ``GRAM`` bytes, the one with
the least hash. Equal strings have equal anchors, so the suffixes of one anchor can be
sorted by themselves. Only anchors that occur in two documents are sorted at all. To find
them, batches exchange packed lists of their anchors and get back one bit for each.

The documents are dealt into batches of a few megabytes, and equal pieces within a batch
travel once, packed with others. So a passage that a third of all documents share stays a
few rows per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerisk.sources.tables import read_table

MATCH = 50
GRAM = 16
BATCH_BYTES = 4 << 20
PART_BYTES = 32 << 20  # text whose shared pieces one task sorts
_BLOCK = 1 << 20
_NO_KEY = np.iinfo(np.int64).max  # documents without a key come last


def _words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them."""
    words = data.astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] << np.uint64(8 * size) | words[size:]
    return words


def anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of ``MATCH`` bytes with one anchor.

    ``data`` holds documents that end before ``ends``. Returns the first and last window of
    each run and the hash of its anchor, with 48 bits. No window crosses documents.
    """
    crossing = np.zeros(len(data) + 1, np.int32)  # window starts that are too near an end
    starts = np.append(0, ends[:-1])
    np.add.at(crossing, np.maximum(ends - MATCH + 1, starts), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing[:-1]) == 0
    found = [np.zeros((3, 0), np.int64)]
    reach = MATCH - GRAM + 1  # grams in a window
    for low in range(0, len(data) - MATCH + 1, _BLOCK):
        words = _words_at(data[low:low + _BLOCK + MATCH - 1])
        grams = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        least = grams & ~np.uint64((1 << 21) - 1) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:  # the least of 1, 2, 4, ... grams from each position on
            more = min(width, reach - width)
            least, width = np.minimum(least[:-more], least[more:]), width + more
        anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        at = np.flatnonzero(inside[low:low + len(anchor)])
        if len(at):
            new = np.append(True, (np.diff(at) > 1) | (np.diff(anchor[at]) != 0))
            last = np.append(new[1:], True)
            gram = (grams[anchor[at[new]]] >> np.uint64(16)).astype(np.int64)
            found.append(np.stack([at[new] + low, at[last] + low, gram]))
    return tuple(np.concatenate(found, axis=1))


class _Batch:
    """The documents of one batch, their bytes in a row, with the runs of their windows.

    A shuffle delivers them in any order. They are sorted, so that runs have the same
    numbers every time.
    """

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("_key", "ascending"), ("_bytes", "ascending")])
        self.documents = documents
        keys = documents["_key"].combine_chunks()
        self.rank = np.where(np.asarray(keys.is_null()), _NO_KEY, np.asarray(keys.fill_null(0)))
        texts = [t or b"" for t in documents["_bytes"].to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.first, self.last, self.gram = anchor_runs(self.data, self.ends)
        self.key = self.rank[np.searchsorted(self.ends, self.first, side="right")]


def _marks(batch: _Batch, ranges: int) -> list[np.ndarray]:
    """The anchors of a batch, shortened to 44 bits, in as many sorted lists as there are ranges."""
    marks = np.unique(batch.gram >> 4)
    marks = marks[np.argsort(marks % ranges, kind="stable")]
    return np.split(marks, np.searchsorted(marks % ranges, np.arange(1, ranges)))


_MARKS = pa.schema([("_batch", pa.int32()), ("range", pa.int32()), ("n", pa.int64()), ("packed", pa.binary())])


def _pack_marks(documents: pa.Table, ranges: int) -> pa.Table:
    """The anchors of a batch as compressed steps from one to the next, byte by byte of all steps."""
    place, rows = documents["_batch"][0].as_py(), []
    for i, marks in enumerate(_marks(_Batch(documents), ranges)):
        if len(marks):
            steps = np.diff(marks // ranges, prepend=0).view(np.uint8).reshape(-1, 8)
            rows.append((place, i, len(marks), pa.compress(steps.T.tobytes(), "zstd", asbytes=True)))
    return pa.Table.from_pylist([dict(zip(_MARKS.names, row)) for row in rows], schema=_MARKS)


def _elsewhere(packed: pa.Table) -> pa.Table:
    """For each batch with anchors of a range, one bit per anchor: whether another batch has it."""
    sizes = packed["n"].to_numpy()
    marks = np.concatenate([
        np.cumsum(np.frombuffer(pa.decompress(p, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n).T.copy().view(np.int64))
        for p, n in zip(packed["packed"].to_pylist(), sizes.tolist())])
    order = np.argsort(marks, kind="stable")
    same = marks[order[1:]] == marks[order[:-1]]
    shared = np.zeros(len(marks), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    bits = [np.packbits(s).tobytes() if s.any() else None for s in np.split(shared, np.cumsum(sizes)[:-1])]
    found = pa.table([packed["_batch"].combine_chunks(), packed["range"].combine_chunks(), packed["n"].combine_chunks(),
                      pa.array(bits, pa.binary())], schema=_MARKS)
    return found.filter(found["packed"].is_valid())


def _shared_runs(batch: _Batch, elsewhere: pa.Table, ranges: int) -> np.ndarray:
    """The runs of a batch whose anchor another document has, there or in another batch."""
    marks = _marks(batch, ranges)
    found = [marks[i][np.unpackbits(np.frombuffer(bits, np.uint8), count=len(marks[i])).astype(bool)]
             for i, bits in zip(elsewhere["range"].to_pylist(), elsewhere["packed"].to_pylist())]
    shared = np.isin(batch.gram >> 4, np.concatenate(found)) if found else np.zeros(len(batch.gram), bool)
    by = np.lexsort((batch.key, batch.gram))
    gram, key = batch.gram[by], batch.key[by]
    two = (gram[1:] == gram[:-1]) & (key[1:] != key[:-1])
    return np.flatnonzero(shared | np.isin(batch.gram, gram[1:][two]))


_BUNDLES = pa.schema([("_batch", pa.int32()), ("part", pa.int32()), ("size", pa.int64()), ("bundle", pa.binary())])


def _pack(runs: np.ndarray, keys: np.ndarray, pieces: list[bytes]) -> bytes:
    sizes = np.array([len(p) for p in pieces], np.uint8)
    return b"".join([np.int64(len(runs)).tobytes(), runs.astype(np.int64).tobytes(), keys.tobytes(), sizes.tobytes(), *pieces])


def _unpack(bundle: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    n = int(np.frombuffer(bundle, np.int64, 1)[0])
    runs, keys = np.frombuffer(bundle, np.int64, 2 * n, 8).reshape(2, n)
    ends = 8 + 17 * n + np.cumsum(np.frombuffer(bundle, np.uint8, n, 8 + 16 * n), dtype=np.int64)
    starts = np.append(8 + 17 * n, ends[:-1])
    return runs, keys, [bundle[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _pieces(documents: pa.Table, elsewhere: pa.Table, parts: int, ranges: int) -> pa.Table:
    """The text around every shared anchor, in one compressed bundle for each part.

    All pieces of an anchor go to one part. A piece travels for the first document of the
    batch that has it; a later one repeats it whole, which an empty piece says. Nothing is
    left to compare for those, so they go to a part of the batch's own, not of the anchor.
    """
    if not documents.num_rows:
        return _BUNDLES.empty_table()
    batch, place = _Batch(documents), documents["_batch"][0].as_py()
    runs = _shared_runs(batch, elsewhere, ranges)
    runs = runs[np.argsort(batch.key[runs], kind="stable")]
    data, seen, pieces = batch.data.tobytes(), {}, []
    for a, b, key in zip(batch.first[runs].tolist(), batch.last[runs].tolist(), batch.key[runs].tolist()):
        piece = data[a:b + MATCH]
        pieces.append(piece if seen.setdefault(piece, key) == key else b"")
    part = np.where([len(p) > 0 for p in pieces], batch.gram[runs] % parts, place % parts) if len(runs) else runs
    order = np.argsort(part, kind="stable")
    rows = []
    for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        bundle = _pack(runs[at], batch.key[runs[at]], [pieces[k] for k in at.tolist()])
        rows.append((place, int(part[at[0]]), len(bundle), pa.compress(bundle, "zstd", asbytes=True)))
    return pa.Table.from_pylist([dict(zip(_BUNDLES.names, row)) for row in rows], schema=_BUNDLES)


def nearest_smaller(values: np.ndarray, run: np.ndarray) -> np.ndarray:
    """The nearest place before each with a smaller value in the same run, or -1.

    ``run`` numbers runs of neighbours. A place whose candidate isn't smaller takes over
    that one's candidate, which halves the way each time.
    """
    near = np.arange(len(values)) - 1
    open_places = np.arange(len(values))
    while len(open_places):
        at = near[open_places]
        outside = (at < 0) | (run[at] != run[open_places])
        near[open_places[outside]] = -1
        open_places = open_places[~outside]
        open_places = open_places[values[near[open_places]] >= values[open_places]]
        near[open_places] = near[near[open_places]]
    return near


def earlier_matches(pieces: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Per piece, which of its windows an earlier document has, as bits from the first on.

    Equal pieces are sorted once, for the earliest document; in all later ones they are
    repeated whole.
    """
    order = np.argsort(keys, kind="stable")
    earliest: dict[bytes, int] = {}
    for i in order.tolist():
        earliest.setdefault(pieces[i], i)
    out = np.full(len(pieces), -1, np.int64)
    same_key = np.array([keys[earliest[p]] for p in pieces]) == keys
    chosen = np.array(list(earliest.values()))
    sizes = np.array([len(p) for p in earliest])
    data = np.frombuffer(b"".join(earliest), np.uint8)
    windows = sizes - MATCH + 1
    owner = np.repeat(np.arange(len(chosen)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
    # sort the suffixes by their first bytes, then again and again those that are still equal
    words = _words_at(data)
    by = np.argsort(words[start], kind="stable")
    value = words[start[by]]
    new = np.append(True, value[1:] != value[:-1])
    for at in [*range(8, MATCH - 7, 8), MATCH - 8]:
        run = np.cumsum(new)
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        value = words[start[by[tied]] + at]
        again = np.lexsort((value, run[tied]))
        by[tied], value = by[tied][again], value[again]
        new[tied[1:]] |= value[1:] != value[:-1]
    run, key = np.cumsum(new), keys[chosen][owner[by]]  # equal in MATCH bytes
    before = nearest_smaller(key, run) >= 0
    after = nearest_smaller(key[::-1], run[::-1])[::-1] >= 0
    repeated = by[before | after]
    bits = np.zeros(len(chosen), np.int64)
    np.bitwise_or.at(bits, owner[repeated], np.int64(1) << offset[repeated])
    place = {p: i for i, p in enumerate(earliest)}
    first = np.flatnonzero(same_key)
    out[first] = bits[[place[pieces[i]] for i in first.tolist()]]
    return out


def _matches(bundles: pa.Table) -> pa.Table:
    """Repeated windows of every run of a part that has any."""
    rows = [_unpack(pa.decompress(b, size, "zstd", asbytes=True))
            for b, size in zip(bundles["bundle"].to_pylist(), bundles["size"].to_pylist())]
    place = np.repeat(bundles["_batch"].to_numpy(), [len(r[0]) for r in rows])
    run, key = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    pieces = [p for r in rows for p in r[2]]
    given = np.flatnonzero([len(p) > 0 for p in pieces])
    bits = np.full(len(run), -1, np.int64)
    if len(given):
        bits[given] = earlier_matches([pieces[i] for i in given.tolist()], key[given])
    some = np.flatnonzero(bits)
    return pa.table({"_batch": place[some], "run": run[some].astype(np.int32), "windows": bits[some]})


def _cut(documents: pa.Table, matches: pa.Table) -> pa.Table:
    """Every document without its repeated bytes, and the spans that were removed."""
    if not documents.num_rows:
        return _KEPT.empty_table()
    batch = _Batch(documents)
    run, windows = matches["run"].to_numpy(), matches["windows"].to_numpy()
    edges = np.zeros(len(batch.data) + 1, np.int32)
    for bit in range(MATCH - GRAM + 1):
        start = batch.first[run] + bit
        start = start[(windows >> bit & 1 == 1) & (start <= batch.last[run])]
        edges[start] += 1
        edges[start + MATCH] -= 1
    repeated = np.cumsum(edges[:-1]) > 0
    kept, spans = [], []
    for a, b in zip(np.append(0, batch.ends[:-1]).tolist(), batch.ends.tolist()):
        gone = repeated[a:b]
        turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans.append([{"start": s, "end": e} for s, e in turns.tolist()])
        kept.append(batch.data[a:b][~gone].tobytes() if len(turns) else batch.data[a:b].tobytes())
    return pa.table([batch.documents["_key"].combine_chunks(), pa.array(kept, pa.binary()), pa.array(spans, _KEPT.field("spans").type)], schema=_KEPT)


_KEPT = pa.schema([("_key", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a passage that a document with a smaller key has too.

    Returns the key (a long), ``kept``, the remaining bytes in UTF-8, and ``spans``, the
    removed runs of bytes, for every row. Matches are judged on the texts as given. A null
    text is empty. Rows without a key come after all others; rows of equal keys are not
    compared with each other.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    batches = 1 + total // BATCH_BYTES
    batch = F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(batches)).cast("int")
    dealt = docs.select(batch.alias("_batch"), F.col(key).cast("long").alias("_key"), F.encode(text, "UTF-8").alias("_bytes"))
    by_batch = dealt.groupBy("_batch")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1 + tasks // 4, 1 + total // (4 * PART_BYTES))
    marks = "_batch int, range int, n long, packed binary"
    elsewhere = by_batch.applyInArrow(lambda documents: _pack_marks(documents, ranges), marks).groupBy("range").applyInArrow(_elsewhere, marks)
    parts = max(2 * tasks, 1 + total // PART_BYTES)
    bundles = by_batch.cogroup(elsewhere.groupBy("_batch")).applyInArrow(
        lambda documents, found: _pieces(documents, found, parts, ranges), "_batch int, part int, size long, bundle binary")
    matches = bundles.groupBy("part").applyInArrow(_matches, "_batch int, run int, windows long")
    return by_batch.cogroup(matches.groupBy("_batch")).applyInArrow(
        _cut, "_key long, kept binary, spans array<struct<start:long,end:long>>").withColumnRenamed("_key", key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(docs).withColumn("n_removed", removed).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
