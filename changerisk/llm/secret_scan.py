"""Find secrets in texts: by known forms, and by a battery of randomness tests.

Known forms are assignments to password-like names, access key ids and long hexadecimal
runs. Beyond these, every long token is tested for being random. Its encoding is inferred
from its characters, and three tests ask whether it could be a random string of that
encoding: chi-squared for an even use of the alphabet, a runs test and a serial
correlation test for the order of its characters.

Random tokens have evenly spread p-values, ordinary ones pile up near 0. The counts of all
tokens of one encoding and similar length therefore tell how many of those above a
threshold are false, and each such class gets the lowest threshold that keeps that share
small. So short tokens, on which the tests have little power, need stronger evidence. A
class with few tokens leans on similar lengths and encodings, so a lone secret is found too.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changerisk.config import materialize
from changerisk.sources.tables import read_table

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

# Encodings from the narrowest: name, alphabet in the order of its values.
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("decimal", _DIGITS),
    ("hex", _DIGITS + "abcdef"),
    ("HEX", _DIGITS + "ABCDEF"),
    ("base32", _LOWER.upper() + "234567"),
    ("base36", _DIGITS + _LOWER),
    ("BASE36", _DIGITS + _LOWER.upper()),
    ("base62", _LOWER.upper() + _LOWER + _DIGITS),
    ("base64", _LOWER.upper() + _LOWER + _DIGITS + "+/"),
    ("base64url", _LOWER.upper() + _LOWER + _DIGITS + "-_"),
    ("mixed", _LOWER.upper() + _LOWER + _DIGITS + "+/-_"),
)
FALSE_SHARE = 0.05
BINS = 50
USUAL_P = 0.02  # mean p-value of ordinary tokens, where few are seen
NEIGHBOURS = 8.0  # tokens that the similar classes count for at most


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the known forms in order; ``kind`` is a place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def infer_encoding(token: str) -> tuple[str, str]:
    """The narrowest encoding whose alphabet holds every character of the token."""
    used = set(token)
    return next((name, letters) for name, letters in ENCODINGS if used <= set(letters))


def _uneven(counts: np.ndarray, sizes: np.ndarray) -> float:
    """Chi-squared p-value of counts that should be in proportion to ``sizes``.

    Wilson and Hilferty's normal approximation; only a too uneven use counts.
    """
    dof = len(counts) - 1
    if not dof:
        return 1.0
    expected = counts.sum() * sizes / sizes.sum()
    chi = float(((counts - expected) ** 2 / expected).sum())
    z = ((chi / dof) ** (1 / 3) - (1 - 2 / (9 * dof))) / math.sqrt(2 / (9 * dof))
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(token: str, alphabet: str) -> float:
    """A combined p-value for the token being a random string over the alphabet.

    The alphabet's use is tested by character and, as that says little about a short
    token, by kind: capitals, small letters, digits and signs. The least p-value of the
    battery counts, corrected for the number of tests (Sidak), which keeps the result
    evenly spread for random tokens.
    """
    n, k = len(token), len(alphabet)
    values = np.array([alphabet.index(c) for c in token], float)
    counts = np.bincount(values.astype(int), minlength=k)
    kinds = np.array([0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 for c in alphabet])
    sizes = np.bincount(kinds)
    by_kind = np.bincount(kinds, weights=counts)[sizes > 0]
    even = min(_uneven(counts, np.ones(k)), _uneven(by_kind, sizes[sizes > 0]))
    high = values >= k / 2
    ups = int(high.sum())
    downs = n - ups
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * ups * downs / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    ordered = _two_sided((runs - expected) / math.sqrt(spread)) if spread > 0 else 0.0
    centred = values - values.mean()
    power = float(centred @ centred)
    serial = _two_sided((float(centred[1:] @ centred[:-1]) / power + 1 / n) * math.sqrt(n)) if power > 0 else 0.0
    return 1 - (1 - min(even, ordered, serial)) ** 4


def length_class(n: int) -> int:
    """Lengths in classes that grow by about a quarter."""
    return int(math.log(n, 1.25))


_SCAN = "known array<struct<start:int,kind:int,end:int>>, tokens array<struct<start:int,end:int,class:string,bin:int>>"


def _scan(texts: pd.Series) -> pd.DataFrame:
    """Known forms of each text, and the other long tokens with their class and p-value."""
    known, tokens = [], []
    for text in texts:
        text = text or ""
        base = base_spans(text)
        known.append([{"start": a, "kind": k, "end": b} for a, k, b in base])
        found = []
        for m in _TOKEN.finditer(text):
            a, b = m.span()
            if any(s < b and a < e for s, _, e in base):
                continue
            name, letters = infer_encoding(m[0])
            p = randomness(m[0], letters)
            found.append({"start": a, "end": b, "class": f"{name}:{length_class(b - a)}", "bin": min(int(p * BINS), BINS - 1)})
        tokens.append(found)
    return pd.DataFrame({"known": known, "tokens": tokens})


def _similar(names: list[str], counts: np.ndarray) -> np.ndarray:
    """For each class the counts of the others, as ``NEIGHBOURS`` tokens at most.

    They halve with every step in length and once more for another encoding.
    """
    encodings, lengths = np.array([name.split(":") for name in names]).T
    steps = np.abs(lengths.astype(int)[:, None] - lengths.astype(int)) + (encodings[:, None] != encodings)
    others = np.where(steps > 0, 0.5**steps, 0) @ counts
    return others * np.minimum(1, NEIGHBOURS / np.maximum(others.sum(axis=1, keepdims=True), 1))


def thresholds(counts: dict[str, np.ndarray], share: float = FALSE_SHARE) -> dict[str, int]:
    """Per class, the lowest bin of p-values from which tokens count as random.

    ``counts`` holds the tokens per bin, by ``encoding:length class``. Above one half nearly
    all are random, and random ones are spread evenly, so twice their number estimates all
    random tokens; one more is taken as seen, since a lone token is as often below one half.
    False ones above a threshold are counted in two ways, and both must be few: as what
    exceeds the even spread, which shows in large classes, and as the exponential tail of
    the ordinary tokens of this and similar classes, which also holds for small ones.
    """
    if not counts:
        return {}
    table = np.array(list(counts.values()), float)
    half, low = BINS // 2, np.arange(BINS)
    random = 2 * (table[:, half:].sum(axis=1, keepdims=True) + 1)
    ordinary = np.maximum(table - random / BINS, 0)
    ordinary[:, BINS // 10:] = 0  # further up, random ones are most of what is left by chance
    pooled = ordinary + _similar(list(counts), ordinary)
    n = pooled.sum(axis=1, keepdims=True) + 1
    mean = (pooled @ ((low + 0.5) / BINS)[:, None] + USUAL_P) / n
    tail = n * np.exp(-low / BINS / mean)
    above = table[:, ::-1].cumsum(axis=1)[:, ::-1]
    even = random * (BINS - low) / BINS
    fine = (above - even <= share * above) & (tail <= share * even)
    return {name: int(ok.argmax()) for name, ok in zip(counts, fine) if ok.any()}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with ``spans``: kind, start and end (exclusive, code points), in order.

    A null text has none. A token that touches a known form isn't tested again. The
    thresholds come from the tokens of all rows.
    """
    scanned = materialize(docs.select(key, pandas_udf(_scan, _SCAN)(text).alias("found")).select(key, "found.*"))
    tallied = scanned.select(F.inline("tokens")).groupBy("class", "bin").agg(F.count(F.lit(1)).alias("n"))
    counts: dict[str, np.ndarray] = {}
    for name, place, n in tallied.collect():  # at most encodings x length classes x bins rows
        counts.setdefault(name, np.zeros(BINS, np.int64))[place] = n
    least = thresholds(counts)
    bounds = F.create_map(*[F.lit(v) for item in least.items() for v in item]) if least else F.create_map().cast("map<string,int>")
    random = F.filter("tokens", lambda t: F.coalesce(t["bin"] >= F.try_element_at(bounds, t["class"]), F.lit(False)))
    added = F.transform(random, lambda t: F.struct(
        t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.sort_array(F.concat("known", added)), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select(key, spans.alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return find_secrets(docs).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))
