"""Word-piece counts by a linear longest-match automaton.

Greedy word-piece splitting takes the longest piece at the front of a word and goes on
behind it.  The automaton is a trie of the vocabulary.  Where no edge fits the next
letter, a failure link leads to the state after the longest pieces of what was read,
and a precomputed number says how many pieces that pops.  Each letter is read
once and no piece is ever built.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table, tokenizer_file

WORDS = re.compile(r"\w+|[^\w\s]")
TABLE_SIZE = 300_000  # word counts remembered by one Python worker
ROOT, INNER = 0, 1  # states at a word's start and behind a first piece


class Automaton:
    """``first`` are the pieces that begin a word, ``rest`` those that continue one."""

    def __init__(self, first: Iterable[str], rest: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((ROOT, first), (INNER, rest)):
            for piece in pieces:
                state = root
                for letter in piece:
                    if letter not in self.edges[state]:
                        self.edges[state][letter] = len(self.edges)
                        self.edges.append({})
                    state = self.edges[state][letter]
                if state not in (ROOT, INNER):
                    ends.add(state)
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([ROOT, INNER])
        while queue:
            state = queue.popleft()
            for letter, below in self.edges[state].items():
                queue.append(below)
                if below in ends:
                    self.fail[below], self.popped[below] = INNER, 1
                    continue
                back, count = self.fail[state], self.popped[state]
                while back >= 0 and letter not in self.edges[back]:
                    count += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[below], self.popped[below] = self.edges[back][letter], count
        self.table: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of one word; a word that the vocabulary can't cover is one unknown piece."""
        state, count = ROOT, 0
        for letter in word:
            while letter not in self.edges[state]:
                count += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return 1
            state = self.edges[state][letter]
        while state != INNER:
            count += self.popped[state]
            state = self.fail[state]
            if state < 0:
                return 1
        return count

    def total(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a text."""
        words = WORDS.findall(text or "")
        counts = list(map(self.table.get, words))
        if None in counts:
            new = {w: self.count(w) for w in {w for w, known in zip(words, counts, strict=True) if known is None}}
            counts = [known or new[w] for w, known in zip(words, counts, strict=True)]
            if len(self.table) + len(new) > TABLE_SIZE:
                self.table = {}
            self.table.update(item for item in new.items() if len(item[0]) <= 40)
        return len(words), sum(counts)


def piece_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """Pieces that begin a word and pieces that continue one, from a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    return [n[1:] for n in names if n[0] == "▁" and n.strip("▁")], [n for n in names if n[0] != "▁"]


def token_counts(text: Column, first: list[str], rest: list[str]) -> Column:
    """A struct of ``words`` and ``tokens``; both are 0 for null and empty texts."""

    @F.arrow_udf("words bigint, tokens bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(first, rest)
        for batch in batches:
            totals = np.array([automaton.total(x.as_py()) for x in batch], np.int64).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["words", "tokens"])

    return counted(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts(F.col("text"), *piece_vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return docs.select("doc_id", counts.alias("own")).select(
        "doc_id", F.col("own.words").alias("n_words"), F.col("own.tokens").alias("n_tokens")
    )
