"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it, a quoted value behind
``=`` or ``:``, or any value there if a word like "password" names it.  The forest judges it by its length, its character transitions,
how much of it dictionary words cover, whether it stands in a path, and the words
around it.  It is trained on labelled findings: (text, start, end, is a secret) rows.
"""

from __future__ import annotations

import base64
import math
import random
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table

RUN = re.compile(r"[A-Za-z0-9+/_.~@-]{12,}+(?:={1,2}+(?![A-Za-z0-9+/_.~@\"'-]))?")
QUOTED = re.compile(r"[=:]\s{0,3}+[\"']([^\"'\s]{8,}+)[\"']")
# A value in quotes, or up to white space or the next name=value pair.
VALUE = re.compile(r"(?:=|:(?!//))[=>]?[ \t]{0,3}+(?:([\"'`])([^\n]+?)\1|((?:(?![&,;][\w.-]{1,40}+=)[^\s\"'`])++))")
DIGIT = re.compile(r"[0-9]")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")  # also those of dbPassword
KEY_WORDS = frozenset("access api apikey auth bearer client credential key passphrase passwd password private pwd secret token".split())
PASSWORDS = frozenset("passphrase passwd password pwd secret".split())  # name values that people choose
OTHER_WORDS = frozenset("card checksum commit digest example file hash id md5 phone placeholder revision sha sha1 sha256 uuid version".split())
# Common parts of names, hosts and placeholders.
DICTIONARY = sorted(
    "about account admin build change client com config data date demo document example file first host html http image index "
    "install item last library local login mail main manager master message module name net number order org page password "
    "path project public release report sample search secret server service site source src string system test time token "
    "type update user value version web with www your".split(),
    key=len, reverse=True,
)
COVER = re.compile("|".join(DICTIONARY))
# What stands behind a key word where no secret is given.
BLANKS = sorted(
    "bool changeme default disabled empty enabled enter expired false forgotten hidden invalid missing never new none null optional "
    "redacted required reset string true undefined unknown unset xxxx xxxxxxxx".split()
)
BLANK = re.compile(rf"\W*(?:{'|'.join(BLANKS + DICTIONARY)})\b", re.I)
CODE = re.compile(r"[$%]?[{<(\[]|\$\w|[\w.]+[(\[]")  # a variable, a call or a gap to fill in
REPLACEMENT = "[SECRET]"
LIKELY = 0.5

Finding = tuple[str, int, int, bool]


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that could be secrets, in order and without overlap."""
    found = [(m.start(), m.start() + len(m[0].rstrip("."))) for m in RUN.finditer(text) if DIGIT.search(m[0])]
    found += [m.span(1) for m in QUOTED.finditer(text)]
    for m in VALUE.finditer(text):
        start, end = m.span(2 if m[1] else 3)
        if not KEY_WORDS.isdisjoint(words_before(text, start)):
            found.append((start, end if m[1] else start + (len(m[3].rstrip(".,;")) or len(m[3]))))
    kept: list[tuple[int, int]] = []
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end))
    return kept


def words_before(text: str, start: int) -> list[str]:
    """The last three words before a place, in lower case."""
    return [word.lower() for word in WORDS.findall(text[max(0, start - 40) : start])[-3:]]


def kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(text: str, start: int, end: int) -> list[float]:
    """The numbers that the forest judges a candidate by."""
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    n = len(value)
    kinds = [kind(c) for c in value]
    counts = Counter(value)
    near = words_before(text, start)
    return [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        kinds.count(0) / n,
        kinds.count(2) / n,
        kinds.count(3) / n,
        -sum(k / n * math.log2(k / n) for k in counts.values()),
        sum(len(m) for m in COVER.findall(value.lower())) / n,
        value.count("/") + value.count("."),
        float("@" in value or "://" in before[-12:] or before[-1:] in ("/", "@")),
        float(not KEY_WORDS.isdisjoint(near)),
        float(not OTHER_WORDS.isdisjoint(near)),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")),
        float(before[-1:] in ("'", '"') and after[:1] in ("'", '"')),
        float(not PASSWORDS.isdisjoint(near)),
        float(bool(BLANK.match(value))),
        float(bool(CODE.match(value))),
    ]


@dataclass
class Forest:
    """Decision trees as nested (feature, limit, below, above) tuples with shares as leaves."""

    trees: list

    def probability(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int):
    """A tree that splits by the least Gini impurity among a random part of the features."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0) or len(y) < 4:
        return share
    best = (share * (1 - share) * len(y) - 1e-9, None, None)
    for k in rng.choice(x.shape[1], math.ceil(math.sqrt(x.shape[1])), replace=False):
        order = np.argsort(x[:, k], kind="stable")
        values, hits = x[order, k], np.cumsum(y[order])[:-1]
        below = np.arange(1, len(y))
        above = len(y) - below
        rest = y.sum() - hits
        cost = np.where(values[:-1] < values[1:], hits * (1 - hits / below) + rest * (1 - rest / above), np.inf)
        at = int(cost.argmin())
        if cost[at] < best[0]:
            best = (cost[at], int(k), float((values[at] + values[at + 1]) / 2))
    if best[1] is None:
        return share
    low = x[:, best[1]] <= best[2]
    return (best[1], best[2], grow(x[low], y[low], rng, depth - 1), grow(x[~low], y[~low], rng, depth - 1))


def fit(findings: Iterable[Finding], trees: int = 40, depth: int = 8, seed: int = 11) -> Forest:
    """A random forest on labelled findings; each tree sees a bootstrap sample."""
    rows = [(describe(text, start, end), secret) for text, start, end, secret in findings]
    if not rows:
        raise ValueError("no labelled findings")
    x, y, rng = np.array([r for r, _ in rows]), np.array([s for _, s in rows], float), np.random.default_rng(seed)
    samples = (rng.integers(0, len(y), len(y)) for _ in range(trees))
    return Forest([grow(x[s], y[s], rng, depth) for s in samples])


def starter_findings(count: int = 3000, seed: int = 5) -> list[Finding]:
    """Invented labelled findings for a first model, until reviewed ones exist.

    Half are values of common credential formats behind the names they usually have, and
    passwords that people choose.  The others are what scanners report by mistake: ids,
    checksums, numbers, addresses, paths, placeholders, and words and code behind such names.
    """
    rng = random.Random(seed)
    return [(chosen_value if i % 6 > 3 else example)(rng, i % 2 == 0) for i in range(count)]


def example(rng: random.Random, secret: bool) -> Finding:
    """One invented finding."""

    def some(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    hexes, digits, small = "0123456789abcdef", "0123456789", "abcdefghijklmnopqrstuvwxyz"
    mixed = digits + small + small.upper()
    word = rng.choice(DICTIONARY)
    if secret:
        name = rng.choice(sorted(KEY_WORDS)) + rng.choice(["", "", "_" + word])
        value = rng.choice([
            some(hexes, 32, 64), some(mixed, 20, 48), "AKIA" + some(digits + small.upper(), 16, 16), "ghp_" + some(mixed, 36, 36),
            base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode(), some(mixed + "!#%&", 10, 20),
        ])
        if rng.random() < 0.2:
            name, value = name.upper(), value.upper()
        before, after = rng.choice([(f'{name} = "', '"'), (f"{name}: '", "'"), (f"{name}=", " "), (f'"{name}": "', '"'), (f"{name} ", " ")])
    else:
        value = rng.choice([
            str(uuid.UUID(int=rng.getrandbits(128))), some(hexes, 32, 64), some(digits, 12, 19), f"{some(small, 3, 9)}.{some(digits, 1, 3)}@{word}.com",
            ".".join(some(digits, 1, 3) for _ in range(4)), f"{word}/{some(small, 3, 9)}/{some(digits, 2, 4)}.html", f"{some(digits, 3, 3)}-{some(digits, 3, 3)}-{some(digits, 4, 4)}",
            f"your_{word}_{some(digits, 1, 3)}", "2024-0" + some("123456789", 1, 1) + "-1" + some(digits, 1, 1) + "T10:00:00", f"{word}-{some(digits, 1, 2)}.{some(digits, 1, 2)}.{some(digits, 1, 2)}",
        ])
        name = rng.choice([*sorted(OTHER_WORDS), word, some(small, 2, 9)])
        before, after = rng.choice([(f'{name} = "', '"'), (f"{name}: ", " "), (f"{name} ", " "), (f"{name} ", ". "), (f"https://{word}.org/", " ")])
    lead = f"{some(small, 2, 8)} {some(small, 2, 8)} {before}"
    return lead + value + after + some(small, 2, 8), len(lead), len(lead) + len(value), secret


def chosen_value(rng: random.Random, secret: bool) -> Finding:
    """One invented finding behind a key word: a password, or what stands there instead of one."""

    def some(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    small, word = "abcdefghijklmnopqrstuvwxyz", rng.choice(DICTIONARY)
    name = rng.choice(sorted(PASSWORDS if secret else KEY_WORDS))
    name = rng.choice([name, name.upper(), f"{word}_{name}", f"{word}_{name}".upper(), word + name.capitalize()])
    quoted = rng.random() < 0.5
    if secret:
        value = rng.choice([
            some(small, 8, 24), some(small, 4, 9) + some("!#%&*?", 1, 2) + some("0123456789", 1, 4), some(small, 4, 9).capitalize() + some("0123456789", 1, 4),
            (" " if quoted else "-").join(some(small, 3, 8) for _ in range(rng.randint(3, 5))),
        ])
    else:
        value = rng.choice([
            rng.choice(BLANKS), word, f"${{{name.upper()}}}", f"<{word}>", f"get_{word}()", f"{word}.{some(small, 3, 8)}[{some('0123456789', 1, 2)}]", f"your_{word}", f"{word}_{some(small, 3, 8)}",
        ])
        value = rng.choice([value, value, value.capitalize()])
    before, after = rng.choice([(f'{name} = "', '"'), (f"{name}: '", "'"), (f'"{name}": "', '"')] if quoted else [(f"{name}=", " "), (f"{name}: ", " "), (f"{name} = ", "\n")])
    lead = f"{some(small, 2, 8)} {some(small, 2, 8)} {before}"
    return lead + value + after + some(small, 2, 8), len(lead), len(lead) + len(value), secret


def scan(text: Column, forest: Forest) -> Column:
    """An array of (start, end, score) of the secrets; empty for null and empty texts."""

    @F.arrow_udf("array<struct<start: int, end: int, score: double>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                scored = [(s, e, forest.probability(describe(text, s, e))) for s, e in candidates(text or "")]
                rows.append([{"start": s, "end": e, "score": p} for s, e, p in scored if p >= LIKELY])
            yield pa.array(rows, kind)

    return found(text)


def redacted(text: Column, forest: Forest) -> Column:
    """The text with REPLACEMENT in place of each secret; a null text stays null."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.to_pylist()
            for i, text in enumerate(rows):
                for start, end in reversed(candidates(text or "")):
                    if forest.probability(describe(text, start, end)) >= LIKELY:
                        rows[i] = rows[i][:start] + REPLACEMENT + rows[i][end:]
            yield pa.array(rows, pa.string())

    return clean(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how sure the model is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", F.explode(scan(F.col("text"), fit(starter_findings()))).alias("secret"))
    return found.select("doc_id", "secret.start", "secret.end", "secret.score")
