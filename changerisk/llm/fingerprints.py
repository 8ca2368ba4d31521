"""Order MinHash fingerprints of texts, in DataFrame functions only.

A text is a sequence of words and its k-mers are runs of ``K`` words, numbered by
occurrence so that repeats count. Every signature entry has a hash order of its own, takes
the ``PICKS`` smallest numbered k-mers, puts them back into text order and hashes that
tuple. Two texts agree in an entry only if they share the k-mers and their order, so the
share of equal entries falls with edits and with moved passages.

The hash orders are rotations of one ring: a k-mer has one place on the ring, and entry i
takes the k-mers that follow point i. One sorted array then serves all entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changerisk.sources.tables import read_table

K = 2
PICKS = 2
ENTRIES = 64
# A k-mer is packed into a long: its hash above, its position in the text below. A string
# is under 2 GB, so it has under 2^30 words.
_POSITION_BITS = 30
_POSITION = (1 << _POSITION_BITS) - 1
_HASH = ~_POSITION
_HASH_BITS = 63 - _POSITION_BITS


def _pack(key: Column, position: Column) -> Column:
    return key.bitwiseAND(F.lit(_HASH)).bitwiseOR(position.cast("long"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the signature of column ``text`` as an array of ints.

    A text of fewer than ``K`` words is one k-mer, and so is an empty or null one.
    """
    words, ring, starts, places = (f"_{name}_{part}" for part in ("words", "ring", "starts", "places"))
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    out = df.withColumn(words, F.split(trimmed, r"[\x20\x09-\x0D]+"))

    def kmer(word, i):
        following = [F.get(words, i + j) for j in range(1, K)]
        return _pack(F.xxhash64(word, *following), i)

    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - (K - 1), F.lit(1)))
    out = out.withColumn(ring, F.sort_array(F.transform(heads, kmer)))

    # equal k-mers are neighbours now, in text order: number them from the start of each run
    def starts_run(i):
        here, before = F.get(ring, i), F.get(ring, i - 1)
        same = F.shiftright(here, _POSITION_BITS) == F.shiftright(before, _POSITION_BITS)
        return ~F.coalesce(same, F.lit(False))

    out = out.withColumn(starts, F.filter(F.sequence(F.lit(0), F.size(ring) - 1), starts_run))
    numbers = F.flatten(F.transform(starts, lambda s, j: F.sequence(
        F.lit(0), F.coalesce(F.get(starts, j + 1), F.size(ring)) - s - 1)))
    numbered = F.zip_with(ring, numbers, lambda v, n: _pack(
        F.xxhash64(F.shiftright(v, _POSITION_BITS), n), v.bitwiseAND(F.lit(_POSITION))))
    out = out.withColumn(ring, F.sort_array(numbered))

    points = [-(2**63) + i * (2**64 // ENTRIES) for i in range(ENTRIES)]
    out = out.withColumn(places, F.sort_array(F.concat(ring, F.array(*map(F.lit, points)))))
    after = [F.array_position(places, F.lit(p)) - 1 - i for i, p in enumerate(points)]
    out = out.withColumn(places, F.array(*after))  # how many k-mers lie before each point

    def entry(place):
        n = F.size(ring)
        picked = F.array(*[F.get(ring, ((place + j) % n).cast("int")) for j in range(PICKS)])
        by_position = F.sort_array(F.transform(picked, lambda v: F.shiftleft(
            v.bitwiseAND(F.lit(_POSITION)), _HASH_BITS
        ).bitwiseOR(F.shiftrightunsigned(v, 64 - _HASH_BITS))))
        hashes = F.transform(by_position, lambda v: v.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))
        return F.xxhash64(hashes).bitwiseAND(F.lit(0xFFFF)).cast("int")

    return out.withColumn(name, F.transform(places, entry)).drop(words, ring, starts, places)


def likeness(a: str, b: str) -> Column:
    """The share of equal entries of two fingerprints."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.lit(float(ENTRIES))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, four for each entry."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 4, "0")), ""))


def in_key_ranges(df: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """Cut the rows into ranges of ``key`` and return them with a window for ``lead``.

    The first row of each range appears once more, with ``_copy`` = 1, at the end of the
    range before it, and the first row of all at the end of the last range. So ``lead``
    finds every row's successor in key order without one sort over all rows. Rows without
    a key come last.
    """
    parts = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    cuts = df.select(F.percentile_approx(key, shares, 100 * parts)).first()[0]
    bounds = sorted(set(cuts or [0]))
    cut_points = F.array(*map(F.lit, bounds))
    last = len(bounds) - 1
    below = F.size(F.filter(cut_points, lambda c: c <= F.col(key)))
    own = F.when(F.col(key).isNull(), last).otherwise(F.greatest(below - 1, F.lit(0)))
    place = lambda r, copy: F.struct(r.cast("int").alias("_range"), F.lit(copy).alias("_copy"))
    before = F.when(below > 1, below - 2).otherwise(last)
    places = F.when(F.array_contains(cut_points, F.col(key)), F.array(place(own, 0), place(before, 1)))
    out = df.select("*", F.inline(F.coalesce(places, F.array(place(own, 0)))))
    return out, Window.partitionBy("_range").orderBy("_copy", F.col(key).asc_nulls_last())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy of it whose last quarter is replaced.

    The replacement is the start of the next document by ``doc_id``; after the last comes
    the first. ``near_edited`` and ``near_next`` tell how alike the fingerprint is to the
    edited copy's and to the next document's. A null text counts as an empty one.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    rows, by_key = in_key_ranges(docs, "doc_id")
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    following = F.coalesce(F.lead("text").over(by_key), F.lit(""))
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left(F.col("_next"), cut))
    rows = rows.withColumn("_next", following).withColumn("_edited", edited).drop("_next")
    rows = rows.withColumn("edited_sha256", F.sha2("_edited", 256))
    rows = with_fingerprint(with_fingerprint(rows, "text", "_own"), "_edited", "_changed")
    rows = rows.drop("text", "_edited").withColumn("_following", F.lead("_own").over(by_key))
    return rows.where("_copy = 0").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text("_own").alias("fingerprint"), as_text("_changed").alias("edited_fingerprint"),
        likeness("_own", "_changed").alias("near_edited"),
        F.coalesce(likeness("_own", "_following"), F.lit(0.0)).alias("near_next"),
    )
