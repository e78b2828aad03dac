"""The dataset manifest against a tree built node by node."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from millstone.llm import manifest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, path string, root string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last node, and each node's left and right siblings on every level."""
    ways: list[list] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            run = i - i % 3
            way.append((nodes[run:i], nodes[i + 1 : run + 3]))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], ways


def expected(rows: list[tuple], received) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1])))
        trees[source] = own, *grown([leaf_of(r, r[1]) for r in own])
    root, above = grown([trees[s][1] for s in sources])
    found = []
    for source, upper in zip(sources, above, strict=True):
        own, subroot, ways = trees[source]
        for row, way in zip(own, ways, strict=True):
            node = leaf_of(row, received(row))
            siblings = []
            for left, right in way + upper:
                node = digest(*left, node, *right)
                siblings += left + right
            found.append((row[0], leaf_of(row, row[1]), subroot, root, digest(*siblings), node, node == root))
    return found


def damaged(row: tuple) -> str | None:
    if row[0] is None or row[1] is None or zlib.crc32(str(row[0]).encode()) % 2:
        return row[1]
    return row[1].replace("\n", "")


# The second case has a source that holds most rows, and more sources than one block.
SMALL = [(7, "a\nb", "en", "b", 3, "x", "x"), (3, None, None, "b", None, None, None), (5, "", "de", None, 0, "x", "x"), (4, "é\n", "fr", "é", 2, "", ""), (9, "z", "en", "Z", 1, "", "")]
LARGE = [(i, f"line\n{i}", "en", "hot" if i % 4 else f"s{i}", i, "", "") for i in range(3100)]
REPEATED = [*SMALL, SMALL[0], SMALL[0], (None, "no\nid", "en", "b", 5, "", "")]


@pytest.mark.parametrize("rows", [SMALL, LARGE, REPEATED, SMALL[:1]], ids=["small", "large", "repeated", "single"])
def test_proofs_equal_a_tree_built_node_by_node(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = manifest.audit(docs, F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text")))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows, damaged), key=repr)


def test_no_documents_have_no_proofs(spark):
    found = manifest.audit(spark.createDataFrame([], DOCS), F.col("text"))
    assert found.count() == 0 and found.columns[-1] == "verified"
