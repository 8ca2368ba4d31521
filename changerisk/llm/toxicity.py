"""Toxicity by a support vector machine on a subsequence string kernel.

Two strings are alike by the subsequences of characters they share; a subsequence that is
spread over more characters counts less. So an insult is still recognised with characters
inserted or doubled, with an ending, or spelled apart. Nystrom landmarks turn the kernel
into a short vector: likeness to the landmarks times the inverse square root of their own
kernel matrix. Landmarks are beginnings of words that mark toxic texts, and a text is
described by its best match with each of them and by how often it matches.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changerisk.llm.training import balanced_sample, fold
from changerisk.sources.tables import read_table

# Labelled documents per label that the model is learned from, and their most characters.
SAMPLE = 1500
LONGEST_EXAMPLE = 20_000
LANDMARKS = 24
ENOUGH = 4  # landmarks of a toxic text, beyond which others matter more
STEMS = (5, 6, 7, 8, 9)  # characters of a landmark, with the mark of a word's start
COST = 1000.0  # of all training errors together
ORDER = 3  # characters of a subsequence
DECAY = 0.7  # weight of each character it spans
SHARPNESS = 4  # power of the likeness, which mutes chance matches
_START = "^"
# Characters of a word that are compared at once. The pieces of a longer one overlap by the
# longest landmark and as many inserted characters, so that none is lost at a cut.
_LONGEST = 32
_STEP = _LONGEST - 2 * max(STEMS)
_NOT_WORDS = re.compile(r"[^\w\s]+|_+")
_SHORT_RUN = re.compile(b"\x01{3,}")
_KNOWN_WORDS = 200_000  # kept per task
_TEXT_AT_ONCE = 1_000_000  # characters


def text_words(text: str | None) -> list[str]:
    """A text's words in lower case, without punctuation.

    Three or more words of one or two characters in a row are one word, so that an insult
    spelled apart is found. A word of over ``_LONGEST`` characters becomes several that overlap.
    """
    words = _NOT_WORDS.sub("", (text or "").lower()).split()
    short = bytes([len(w) <= 2 for w in words])
    for run in reversed(list(_SHORT_RUN.finditer(short))):
        words[run.start():run.end()] = ["".join(words[run.start():run.end()])]
    if max(map(len, words), default=0) > _LONGEST:
        words = [w[i:i + _LONGEST] for w in words for i in range(0, max(len(w) - _LONGEST + _STEP, 1), _STEP)]
    return words


def _codes(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, filled up with -1."""
    width = max(map(len, words), default=1)
    joined = np.frombuffer("".join(w.ljust(width, "\uffff") for w in words).encode("utf-32-le", "surrogatepass"), np.int32)
    codes = joined.reshape(len(words), width).copy()
    codes[codes == 0xFFFF] = -1
    return codes


def _kernel(match: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel from a table of equal characters.

    ``match[i, j, w]`` tells whether character i of word w equals character j of its
    partner. ``prefix[i, j]`` sums the weights of the common subsequences of the first i
    and j characters, counted up to the ends of both, for one length after the other.
    """
    rows, columns, n = match.shape
    prefix = np.ones((rows + 1, columns + 1, n), np.float32)
    for _ in range(ORDER - 1):
        longer = np.zeros_like(prefix)
        for i in range(1, rows + 1):
            row = np.zeros(n, np.float32)
            for j in range(1, columns + 1):
                row = DECAY * row + DECAY**2 * match[i - 1, j - 1] * prefix[i - 1, j - 1]
                longer[i, j] = DECAY * longer[i - 1, j] + row
        prefix = longer
    return DECAY**2 * (match * prefix[:-1, :-1]).sum(axis=(0, 1))


def _letters(codes: np.ndarray) -> np.ndarray:
    """The characters of each row as a set of bits."""
    bits = np.where(codes >= 0, np.uint64(1) << (codes % 61).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def likeness(words: list[str], landmarks: list[str]) -> np.ndarray:
    """How much of each landmark every word holds, from 0 to 1.

    A word without three quarters of a landmark's characters holds so few of its subsequences
    that it counts as unlike.
    """
    out = np.zeros((len(words), len(landmarks)), np.float32)
    marks = _letters(_codes(landmarks))
    whole = [_kernel(_matches(_codes([mark]), _codes([mark])))[0] for mark in landmarks]
    by_length = np.argsort([len(w) for w in words], kind="stable")
    for i in range(0, len(words), 1 << 14):  # words of about the same length
        at = by_length[i:i + (1 << 14)]
        codes = _codes([words[k] for k in at])
        letters = _letters(codes)
        for j, mark in enumerate(landmarks):
            near = 4 * np.bitwise_count(letters & marks[j]) >= 3 * np.bitwise_count(marks[j])
            if near.any():
                out[at[near], j] = np.minimum(_kernel(_matches(codes[near], _codes([mark]))) / whole[j], 1)
    return out**SHARPNESS


def _matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray((a[:, :, None] == b[:, None, :]).transpose(1, 2, 0))


def inverse_root(landmarks: list[str]) -> np.ndarray:
    """The inverse square root of the landmarks' kernel matrix, which is the Nystrom step."""
    codes = _codes(landmarks)
    kernel = np.stack([_kernel(_matches(codes, _codes([mark]))) for mark in landmarks]).astype(float)
    own = np.sqrt(np.diag(kernel))
    values, vectors = np.linalg.eigh((kernel / own / own[:, None])**SHARPNESS)
    return vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T


def train_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 10.0) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by Newton steps.

    ``y`` is 1 or -1 and ``weight`` the cost of each row.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(50):
        xa = x[active] * (c * weight[active])[:, None]
        w = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


class TextFeatures:
    """Two numbers per landmark for a text: its best match and how often it matches.

    The likeness of words seen before is looked up; their number is bounded.
    """

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.root = inverse_root(landmarks)
        self.place: dict[str, int] = {}
        self.rows = np.zeros((1024, len(landmarks)), np.float32)

    def learn(self, words: set[str]) -> None:
        new = sorted(words - self.place.keys())
        if len(self.place) + len(new) > _KNOWN_WORDS:
            self.place.clear()
            new = sorted(words)
        first = len(self.place)
        while len(self.rows) < first + len(new):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        if new:
            self.rows[first:first + len(new)] = likeness([_START + w for w in new], self.landmarks)
        self.place.update(zip(new, range(first, first + len(new))))

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), 2 * len(self.landmarks)))
        # enough text at once that new words are compared in large blocks
        group = np.cumsum([len(t or "") for t in texts]) // _TEXT_AT_ONCE
        for _, at in itertools.groupby(range(len(texts)), key=group.__getitem__):
            documents = {k: text_words(texts[k]) for k in at}
            self.learn({w for d in documents.values() for w in d})
            for k, words in documents.items():
                if words:
                    out[k] = self._describe(words)
        return out

    def _describe(self, words: list[str]) -> np.ndarray:
        best, total = np.zeros(len(self.landmarks)), np.zeros(len(self.landmarks))
        for j in range(0, len(words), 1 << 16):
            rows = self.rows[list(map(self.place.__getitem__, words[j:j + (1 << 16)]))]
            best = np.maximum(best, rows.max(axis=0))
            total += rows.sum(axis=0)
        # a match counts for more than how dense they are: matches in 50 words, of which a
        # short text needs more than one to stand out
        return np.concatenate([4 * best @ self.root, 50 * total / (len(words) + 20) @ self.root])


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray  # of the features of a text, bias last

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; one half on the border between the labels."""
        margin = features @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))


def pick_landmarks(texts: list[str], toxic: np.ndarray, most: int = LANDMARKS) -> list[str]:
    """Beginnings of words that mark toxic texts, none a beginning of another.

    The next landmark is always the one whose share among the toxic texts with fewer than
    ``ENOUGH`` landmarks exceeds its share among clean texts most surely; the longest of
    equals. So rare ways of being toxic get landmarks too.
    """
    holders: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        for stem in {_START + w[:k - 1] for w in set(text_words(text)) for k in STEMS if len(w) >= min(STEMS) - 1}:
            holders.setdefault(stem, []).append(i)
    clean = max(int((toxic == 0).sum()), 1)
    often = {s: np.array(h) for s, h in holders.items() if toxic[h].sum() >= 5 and toxic[h].mean() > toxic.mean()}
    held, marks = np.zeros(len(texts), int), []
    while often and len(marks) < most:
        wanting = (toxic == 1) & (held < ENOUGH)
        left = int(wanting.sum())

        def evidence(stem: str) -> float:
            a, b = int(wanting[often[stem]].sum()), int((toxic[often[stem]] == 0).sum())
            pooled = (a + b + 1) / (left + clean + 2)
            return (a / max(left, 1) - b / clean) / np.sqrt(pooled * (1 - pooled) * (1 / max(left, 1) + 1 / clean))

        found = {s: evidence(s) for s in often}
        best = max(found, key=lambda s: (round(found[s], 6), len(s), s))
        if found[best] < 5:
            break
        marks.append(best)
        held[often[best]] += 1
        often = {s: h for s, h in often.items()
                 if found[s] > 2 and not s.startswith(best) and not best.startswith(s)}
    return marks


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel | None:
    """Learn from labelled texts; None unless both labels occur and some words mark one."""
    toxic = np.array(toxic)
    landmarks = pick_landmarks(texts, toxic) if 0 < toxic.sum() < len(toxic) else []
    if not landmarks:
        return None
    x = TextFeatures(landmarks)(texts)
    cost = np.full(len(texts), COST / len(texts))
    return ToxicityModel(landmarks, train_svm(x, np.where(toxic == 1, 1.0, -1.0), cost))


def labelled_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` documents per label to learn from, of at most ``LONGEST_EXAMPLE`` characters."""
    marks = labels.where("toxic is not null").groupBy(key).agg(F.max("toxic").alias("toxic"))
    short = docs.where(F.char_length("text") <= LONGEST_EXAMPLE).select(key, "text")
    chosen = balanced_sample(marks.join(short.select(key), key), "toxic", key, sample)
    return short.join(F.broadcast(chosen), key).select("text", "toxic")  # at most twice the sample


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``toxicity`` from 0 to 1, by the whole text.

    A text without words gets the score of one without matches, and without a model every
    text gets 0. An existing column of this name is replaced.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures(model.landmarks)
        for batch in batches:
            yield pd.Series(model.scores(features(batch.tolist())))

    return docs.withColumn("toxicity", score("text"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel | None:
    """Fit a model to the documents that have labels."""
    rows = labelled_documents(docs, labels, key).orderBy("toxic", "text").collect()
    return fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = learn_toxicity(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
