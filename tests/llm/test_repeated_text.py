"""Removal of repeated text against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from millstone.llm import repeated_text

DOCS = "doc_id bigint, text string, print string, kept string"
WIDTH = repeated_text.WIDTH


def expected(text: str | None, counts: Counter) -> tuple[int, int, bytes]:
    data = (text or "").encode()
    covered = bytearray(len(data))
    for i in range(len(data) - WIDTH + 1):
        if counts[data[i : i + WIDTH]] > 1:
            covered[i : i + WIDTH] = b"\x01" * WIDTH
    runs = sum(1 for part in bytes(covered).split(b"\x00") if part)
    return sum(covered), runs, bytes(b for b, gone in zip(data, covered, strict=True) if not gone)


@pytest.mark.parametrize("shared", [40, 620])
def test_equals_a_count_of_every_string(spark, shared):
    rng = random.Random(shared)

    def prose(n: int) -> str:
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    # The second case has more different texts around one passage than are sorted together.
    passage = prose(430)
    texts = [prose(rng.randrange(90)) + passage[rng.randrange(9) :] + prose(rng.randrange(90)) for _ in range(shared)]
    texts += [prose(900), "x" * 1500, "ab" * 600, passage * 3, prose(399), "", None, *[prose(700) for _ in range(30)]]
    texts += [texts[0], texts[-1]]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    counts = Counter(data[i : i + WIDTH] for _, t in rows for data in [(t or "").encode()] for i in range(len(data) - WIDTH + 1))
    found = repeated_text.remove_repeats(spark.createDataFrame([(i, t, "", "") for i, t in rows], DOCS))
    got = sorted((repr(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())
    assert got == sorted((repr(i), len((t or "").encode()), *expected(t, counts)) for i, t in rows)


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
