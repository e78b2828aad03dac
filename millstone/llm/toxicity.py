"""Toxic spans and document scores from a linear-chain conditional random field.

Each word has a state, toxic or not.  Its emission is a sum of weights for the
word, its beginnings and its endings; two-by-two transitions tie neighbours.
Chains are sentences, and longer sentences are cut every CHAIN words, so the
forward and backward passes run over many chains at once.  The marginals give the
offending words; their largest value and their sum, through a small logistic
model, give the document's score.

Labels exist for documents only.  A word is labelled toxic where it stands in a
toxic document and the word itself, its beginning or its ending is far more frequent
in toxic documents than in others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table

TOKEN = re.compile(r"\w+|[.!?\n]")
ENDS = frozenset(".!?\n")
CHAIN = 64  # words; longer sentences are cut
SAMPLE = 4_000  # labelled documents that the model is fitted on at most
SAMPLE_CHARS = 4_000_000  # and their characters together
TABLE_SIZE = 300_000  # word emissions remembered by one Python worker
LIKELY = 0.5  # marginal from which a word is reported
THRESHOLD = 0.3  # score from which a document counts as toxic


def features(word: str) -> list[str]:
    """The word, its beginnings and its endings."""
    n = len(word)
    return [word, *("^" + word[:k] for k in range(4, min(n, 8))), *(word[-k:] + "$" for k in (4, 5) if n > k)]


def passes(emission: np.ndarray, first: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic state from the words up to here, and from those after.

    ``first`` marks the first word of each chain.  ``trans`` holds factors for the
    step from one state (row) to the next (column).
    """
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(emission)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    counts = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    odds = np.exp(np.clip(emission, -30, 30))
    forward, backward = odds.copy(), np.ones_like(odds)
    (a, b), (c, d) = trans
    for t in range(1, len(counts)):
        at = starts[: counts[t]] + t
        before = forward[at - 1]
        forward[at] *= (b + before * d) / (a + before * c)
    for t in range(len(counts) - 1, 0, -1):
        at = starts[: counts[t]] + t
        after = odds[at] * backward[at]
        backward[at - 1] = (c + d * after) / (a + b * after)
    return forward, backward


@dataclass
class Tagger:
    """A fitted model.  ``score`` is monotone in what the marginals add up to."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    trans: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    scale: tuple[float, ...] = (-4.0, 6.0, 1.0)
    table: dict[str, float] = field(default_factory=dict, repr=False)

    def emission(self, word: str) -> float:
        """The word's own log-odds of being toxic; not a number for a sentence end."""
        if word in ENDS:
            return np.nan
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word.lower()))

    def emissions(self, tokens: list[str]) -> np.ndarray:
        found = list(map(self.table.get, tokens))
        if None in found:
            new = {t: self.emission(t) for t in {t for t, known in zip(tokens, found, strict=True) if known is None}}
            found = [new[t] if known is None else known for t, known in zip(tokens, found, strict=True)]
            if len(self.table) + len(new) > TABLE_SIZE:
                self.table.clear()
            self.table.update(item for item in new.items() if len(item[0]) <= 40)
        return np.array(found, float)

    def marginals(self, tokens: list[list[str]]) -> list[np.ndarray]:
        """For each text's tokens, the probability of each one to be toxic; 0 for sentence ends."""
        emission = self.emissions([t for text in tokens for t in text])
        is_word = ~np.isnan(emission)
        forward, backward = passes(emission[is_word], chain_starts([len(text) for text in tokens], is_word), self.trans)
        forward *= backward
        found = np.zeros(len(emission))
        found[is_word] = forward / (1 + forward)
        return np.split(found, np.cumsum([len(text) for text in tokens])[:-1])

    def score(self, marginal: np.ndarray) -> float:
        base, most, total = self.scale
        x = base + most * marginal.max(initial=0.0) + total * np.log1p(marginal.sum())
        return float(1 / (1 + np.exp(-x)))


def chain_starts(lengths: Iterable[int], is_word: np.ndarray) -> np.ndarray:
    """Marks the words that begin a chain: after a sentence end, a text's start or CHAIN words."""
    fresh = np.zeros(len(is_word) + 1, bool)
    fresh[np.cumsum([0, *lengths])] = True
    fresh[1:] |= ~is_word
    begin = np.maximum.accumulate(np.where(fresh[:-1], np.arange(len(is_word)), 0))
    return ((np.arange(len(is_word)) - begin) % CHAIN == 0)[is_word]


def label_words(texts: list[np.ndarray], labels: np.ndarray, words: list[str]) -> np.ndarray:
    """Marks the words that stand mostly in toxic documents, or share a beginning or ending with such.

    In toxic documents a word counts once for each word before it, so that copies
    of one toxic document don't make all its words look toxic.
    """
    toxic, clean, met = Counter(), Counter(), set()
    n_toxic = max(1, int(labels.sum()))
    n_clean = max(1, len(labels) - n_toxic)
    for text, label in zip(texts, labels, strict=True):
        found = text
        if label:
            pairs = np.unique(np.append(-1, text[:-1]).astype(np.int64)[: len(text)] * len(words) + text)
            fresh = [pair for pair in pairs.tolist() if pair not in met]
            met.update(fresh)
            found = np.array(fresh, np.int64) % len(words)
        (toxic if label else clean).update({f for i in np.unique(found).tolist() if words[i] not in ENDS for f in features(words[i])})
    marked = {
        f
        for f, n in toxic.items()
        if n >= max(4, 0.02 * n_toxic) and n / n_toxic >= 25 * (clean[f] + 0.5) / n_clean
    }
    return np.fromiter((not marked.isdisjoint(features(w)) for w in words), bool, len(words))


def fit(rows: Iterable[tuple[str | None, int]], epochs: int = 25, rate: float = 0.6) -> Tagger:
    """A tagger from (text, toxic 0 or 1) rows, by gradient ascent on the chains' likelihood."""
    numbers: dict[str, int] = {}
    texts, labels = [], []
    for text, label in rows:
        found = TOKEN.findall((text or "").lower())
        texts.append(np.fromiter((numbers.setdefault(t, len(numbers)) for t in found), np.int32, len(found)))
        labels.append(label == 1)
    vocabulary, labels = list(numbers), np.array(labels, bool)
    suspect = label_words(texts, labels, vocabulary)
    if not suspect.any():
        return Tagger()
    lengths = np.array([len(t) for t in texts])
    flat, text_of = np.concatenate(texts), np.repeat(np.arange(len(texts)), lengths)
    is_word = ~np.isin(flat, [numbers[end] for end in ENDS if end in numbers])
    first = chain_starts(lengths, is_word)
    word_of, text_of = flat[is_word], text_of[is_word]
    truth = suspect[word_of] & labels[text_of]
    # Weights are kept for what occurs in some toxic document; the rest shares the bias.
    seen_toxic = np.bincount(word_of[truth], minlength=len(vocabulary)) > 0
    names: dict[str, int] = {}
    pairs = [(i, names.setdefault(f, len(names))) for i, w in enumerate(vocabulary) if seen_toxic[i] for f in features(w)]
    pairs += [(i, names[f]) for i, w in enumerate(vocabulary) if not seen_toxic[i] for f in features(w) if f in names]
    rows_, cols = np.array(pairs or [(0, 0)]).T
    weights, bias, trans = np.zeros(max(1, len(names))), -4.0, np.zeros((2, 2))
    squares, bias_square, trans_square = np.full(len(weights), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    linked = np.flatnonzero(~first)
    for _ in range(epochs):
        emission = (bias + np.bincount(rows_, weights[cols], len(vocabulary)))[word_of]
        factors = np.exp(trans)
        forward, backward = passes(emission, first, factors)
        odds = forward * backward
        slope = truth - odds / (1 + odds)
        by_word = np.bincount(word_of, slope, len(vocabulary))
        grad = np.bincount(cols, by_word[rows_], len(weights)) - 0.05 * weights
        after = np.exp(np.clip(emission[linked], -30, 30)) * backward[linked]
        before = forward[linked - 1]
        joint = np.stack([np.full(len(linked), factors[0, 0]), factors[0, 1] * after, factors[1, 0] * before, factors[1, 1] * before * after])
        expected = (joint / joint.sum(0)).sum(1).reshape(2, 2)
        real = np.bincount(2 * truth[linked - 1] + truth[linked], minlength=4).reshape(2, 2)
        trans_grad = real - expected - 0.05 * trans
        squares += grad**2
        weights += rate * grad / np.sqrt(squares)
        bias_square += slope.sum() ** 2
        bias += rate * slope.sum() / np.sqrt(bias_square)
        trans_square += trans_grad**2
        trans += 0.2 * rate * trans_grad / np.sqrt(trans_square)
    tagger = Tagger({f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3}, float(bias), np.exp(trans))
    odds = forward * backward
    marginal = odds / (1 + odds)
    most = np.zeros(len(texts))
    np.maximum.at(most, text_of, marginal)
    total = np.log1p(np.bincount(text_of, marginal, len(texts)))
    tagger.scale = logistic(np.stack([np.ones(len(texts)), most, total]), labels.astype(float))
    return tagger


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Coefficients by Newton steps; a small penalty keeps them finite."""
    w = np.zeros(len(x))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 0.1 * np.eye(len(x))
        w += np.linalg.solve(hessian, x @ (y - p) - 0.1 * w)
    return tuple(float(v) for v in w)


def tag(text: Column, tagger: Tagger) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``, the offsets of toxic words.

    Null and empty texts get the score of a text without toxic words and no span.
    """

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def tagged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch]
            marginals = tagger.marginals([TOKEN.findall(x) for x in texts]) if texts else []
            spans = []
            for text, marginal in zip(texts, marginals, strict=True):
                hit = set(np.flatnonzero(marginal >= LIKELY).tolist())
                found = enumerate(TOKEN.finditer(text)) if hit else ()
                spans.append([{"start": m.start(), "end": m.end()} for i, m in found if i in hit])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.StructArray.from_arrays(
                [pa.array([tagger.score(m) for m in marginals], pa.float64()), pa.array(spans, kind)], ["score", "spans"]
            )

    return tagged(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for a fixed quarter of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, chars: int = SAMPLE_CHARS) -> Tagger:
    """A tagger fitted on at most ``sample`` labelled documents outside the held-out quarter.

    The sample is the same for the same rows: ids in the order of their hash.  Toxic
    documents get up to a quarter of it and of the ``chars`` characters that it may have
    together, the others what is left.  A document too long for what is left is passed over.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    size = F.coalesce(F.char_length("text"), F.lit(0)).alias("size")
    sized = texts.select("doc_id", F.struct("digest", size).alias("own")).join(known, "doc_id")
    chosen, left = [], chars
    for toxic, count, budget in ((1, sample // 4, chars // 4), (0, sample - sample // 4, chars)):
        budget = min(budget, left)
        own = sized.where(F.col("toxic") == toxic).groupBy("doc_id").agg(F.min("own").alias("own")).where(F.col("own.size") <= budget)
        for row in own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count).collect():
            if row.own.size <= budget:
                budget, left = budget - row.own.size, left - row.own.size
                chosen.append((row.doc_id, row.own.digest, toxic))
    schema = texts.select("doc_id", "digest", F.lit(0).alias("toxic")).schema
    picked = F.broadcast(docs.sparkSession.createDataFrame(chosen, schema))
    rows = texts.join(picked, ["doc_id", "digest"]).dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").collect()
    return fit((row.text, row.toxic) for row in sorted(rows, key=lambda row: row.doc_id))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, with the model fitted on the labels."""
    docs = read_table(spark, data_dir, "documents")
    tagger = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), tag(F.col("text"), tagger).alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"),
    )
