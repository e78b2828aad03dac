"""Packed sequences against the tokenizer library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from millstone.llm import packing
from millstone.llm.batches import tokenizer_file

DOCS = "doc_id bigint, text string, ids string, length string"


def test_every_token_lies_in_one_piece_and_no_sequence_needs_padding(spark):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(4)
    alphabet = "ab c\n\t's12.,é你🙂　\u0085"
    texts = ["".join(rng.choices(alphabet, k=rng.choice([3, 50, 900]))) for _ in range(300)]
    texts += [None, "", "x" * 60_000, "word " * 20_000, "a <|endoftext|>  <|endoftext|> b"]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], DOCS)
    pieces = packing.pack(docs.repartition(3), packing.read_vocabulary()).collect()

    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_document[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_costs_differ_less_than_when_documents_follow_each_other():
    rng = random.Random(5)
    lengths = [min(700, int(rng.lognormvariate(5, 1.2)) + 1) for _ in range(4000)]
    spent, tokens = defaultdict(float), defaultdict(int)
    one_by_one, filled = defaultdict(float), 0
    for _, _, n, sequence, _ in packing.assign(lengths):
        spent[sequence] += packing.cost(n)
        tokens[sequence] += n
    for n in lengths:
        while n:
            part = min(n, 2048 - filled % 2048)
            one_by_one[filled // 2048] += packing.cost(part)
            filled, n = filled + part, n - part
    full = [spent[s] for s in spent if tokens[s] == 2048]
    assert np.std(full) < np.std(list(one_by_one.values())[:-1]) / 2


def test_no_documents_have_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], DOCS), packing.read_vocabulary()).count() == 0
