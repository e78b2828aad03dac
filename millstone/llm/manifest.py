"""A Merkle tree over a dataset, with a proof for every row.

Rows are the leaves.  In each group (a source of documents), every three neighbouring
nodes become their digest until one is left, and the groups' last nodes grow into the
dataset's root the same way.  A row's proof holds the siblings on its way to the root,
so anyone can check the row against the root alone.

A task builds the lowest levels of one block of neighbouring nodes.  Each node then holds
the siblings towards an ancestor at the block's top.  From there pointers jump: a join of the
ancestors with themselves doubles how far each one reaches and joins the siblings together,
until all reach the root.  A block holds few rows, however many a group has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.batches import read_table, written

JOB = "manifest"  # folder of its tables
LEVELS = 6  # that a task builds at once
FANOUT = 3
BLOCK = FANOUT**LEVELS
SUBROOT = 9  # code of a subroot in a path; lower codes give the number of siblings
BROADCAST_ROWS = 50_000  # ancestors, of under a kilobyte each
GROUPS = 1 << 20  # height of the first nodes above all groups
NODE = "struct<height:int,tree:bigint,position:bigint>"


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows write alike."""
    texts = [c.cast("string") for c in columns.values()]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with the ``position`` in their group, its ``size``, and ``tree``.

    ``tree`` is one number for each group and rises in the groups' order, null first.
    Groups are sorted across tasks, so one may hold most of the rows.
    """
    place = F.monotonically_increasing_id()
    placed = written(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("place", place), JOB)
    # The high bits of a place are the task's number.
    placed = placed.withColumn("task", F.shiftright("place", 33))
    whole = Window.partitionBy(group)
    runs = placed.groupBy(group, "task").agg(F.min("place").alias("first"), F.count("*").alias("here")).select(
        F.col(group).alias("_group"),
        F.col("task").alias("_task"),
        F.min("first").over(whole).alias("tree"),
        F.sum("here").over(whole).alias("size"),
        (F.sum("here").over(whole.orderBy("task")) - F.col("here") - F.col("first")).alias("shift"),
    )
    same = (F.col("task") == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group"))
    found = placed.join(runs, same)
    return found.withColumn("position", F.col("place") + F.col("shift")).drop("place", "task", "shift", "_group", "_task")


def grow(digests: list[bytes], size: int) -> tuple[list[bytes], bytes]:
    """Each node's siblings up to the top of its block, and the top's digest.

    ``size`` nodes are in the whole tree.  One that fits into a block ends in one node;
    blocks of a larger tree all rise by the same number of levels.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or (size > BLOCK and len(levels) <= LEVELS):
        below = levels[-1]
        levels.append([
            hashlib.sha256(b"".join(below[i : i + FANOUT]).hex().encode()).digest() for i in range(0, len(below), FANOUT)
        ])
    paths = [b""]
    for level in reversed(levels[:-1]):
        longer = []
        for i, own in enumerate(level):
            left = i % FANOUT
            run = level[i - left : i - left + FANOUT]
            code = left * FANOUT + len(run) - 1 - left
            longer.append(b"".join([bytes([code]), *run[:left], *run[left + 1 :], paths[i // FANOUT]]))
        paths = longer
    return paths, levels[-1][0]


def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``path`` and ``top`` to nodes that come sorted by tree and position."""
    key: tuple | None = None
    waiting: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        nodes = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        paths, top = grow(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
        return nodes.append_column("path", pa.array(paths, pa.binary())).append_column("top", pa.array([top] * len(paths), pa.binary()))

    for batch in batches:
        start = 0
        keys = [(t, p // BLOCK) for t, p in zip(batch["tree"].to_pylist(), batch["position"].to_pylist(), strict=True)]
        for i, found in enumerate(keys):
            if found != key:
                if i > start:
                    waiting.append(batch.slice(start, i - start))
                if waiting:
                    yield block()
                key, start, waiting = found, i, []
        waiting.append(batch.slice(start))
    if waiting:
        yield block()


def raised(nodes: DataFrame, height: int, beyond: Column) -> list[DataFrame]:
    """``nodes`` and those at the tops of their blocks, and so on, until each tree has one top.

    ``nodes`` has ``tree``, ``position``, ``size``, ``digest`` and any further columns.  Each
    result adds ``path``, ``top`` and ``up``, the node that the path leads to.  Where it ends
    at the tree's top, ``up`` is ``beyond``.
    """
    found = []
    while True:
        dealt = nodes.withColumn("_block", F.floor(F.col("position") / BLOCK)).repartition("tree", "_block")
        dealt = dealt.sortWithinPartitions("tree", "position").drop("_block")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
        more = F.col("size") > BLOCK
        height += 1
        above = F.struct(F.lit(height).alias("height"), "tree", F.floor(F.col("position") / BLOCK).alias("position"))
        tops = written(dealt.mapInArrow(climb, f"{schema}, path binary, top binary"), JOB).withColumn("up", F.when(more, above).otherwise(beyond))
        found.append(tops)
        nodes = tops.where(more & (F.col("position") % BLOCK == 0)).select(
            F.col("up").alias("node"), "tree", F.col("up.position").alias("position"),
            F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"),
        )
        if nodes.isEmpty():
            return found


def jumped(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """``nodes`` whose paths go on to where their ancestors' paths lead."""
    further = ancestors.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("path").alias("_path"))
    joined = nodes.join(further, F.col("up") == F.col("_node"), "left")
    longer = F.concat("path", F.coalesce("_path", F.lit(b"")))
    return joined.withColumns({"path": longer, "up": F.col("_up")}).drop("_node", "_up", "_path")


def prove(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, bytes | None]:
    """``rows`` with ``path``, their proof, and the root (None without rows).

    ``digest`` holds the leaves; groups ascend by ``group``, rows in them by ``order``, null
    first.  Rows equal in these columns follow each other by digest.  The columns ``tree``, ``position``,
    ``size``, ``top`` and ``up`` are replaced or dropped.  :func:`follow` reads a path.
    """
    rows = rows.drop("tree", "position", "size", "top", "up", "path", "node")
    top_of = F.struct(F.lit(GROUPS).alias("height"), "tree", F.lit(0).cast("bigint").alias("position"))
    leaves, *inner = raised(numbered(rows, group, *order, "digest"), 0, top_of)
    ended = F.col("size") <= BLOCK
    marked = F.when(ended, F.concat("path", F.lit(bytes([SUBROOT])), "top")).otherwise(F.col("path"))
    leaves, *inner = [f.withColumn("path", marked) for f in (leaves, *inner)]
    tops = [
        f.where(ended & (F.col("position") == 0)).select(F.lit(0).alias("all"), F.col("tree").alias("of"), F.col("top").alias("digest"))
        for f in (leaves, *inner)
    ]
    groups = numbered(reduce(DataFrame.unionByName, tops), "all", "of")
    groups = groups.select(top_of_group().alias("node"), "tree", "position", "size", "digest")
    upper = raised(groups, GROUPS, F.lit(None).cast(NODE))
    last = upper[-1].select("top").first()
    ancestors = written(reduce(DataFrame.unionByName, [f.select("node", "up", "path") for f in (*inner, *upper)]), JOB)
    while True:
        near = F.broadcast(ancestors) if ancestors.count() <= BROADCAST_ROWS else ancestors
        leaves = jumped(leaves, near)
        if ancestors.where("up is not null").isEmpty():
            break
        ancestors = written(jumped(ancestors, near), JOB)
    return leaves.drop("tree", "position", "size", "top", "up"), last and bytes(last.top)


def top_of_group() -> Column:
    """The node of a group's top among the tops of all groups."""
    return F.struct(F.lit(GROUPS).alias("height"), F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("position"))


def follow(leaf: bytes, path: bytes) -> tuple[str, str | None, str]:
    """Root by ``leaf`` and its path, the group's subroot, and a digest of all siblings."""
    node, subroot, siblings, at = leaf.hex(), None, [], 0
    while at < len(path):
        code = path[at]
        count = 1 if code == SUBROOT else sum(divmod(code, FANOUT))
        digests = [path[i : i + 32].hex() for i in range(at + 1, at + 1 + 32 * count, 32)]
        at += 1 + 32 * count
        if code == SUBROOT:
            subroot = digests[0]
        else:
            siblings += digests
            left = code // FANOUT
            node = hashlib.sha256("".join([*digests[:left], node, *digests[left:]]).encode()).hexdigest()
    return node, subroot, hashlib.sha256("".join(siblings).encode()).hexdigest()


def followed(leaf: str, path: str) -> Column:
    """:func:`follow` for two columns, as a struct."""

    @F.arrow_udf("struct<root:string,subroot:string,siblings:string>")
    def ends(leaves: pa.Array, paths: pa.Array) -> pa.Array:
        found = [follow(*pair) for pair in zip(leaves.to_pylist(), paths.to_pylist(), strict=True)]
        names = ["root", "subroot", "siblings"]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(3)], names)

    return ends(leaf, path)


def audit(docs: DataFrame, received: Column) -> DataFrame:
    """Checks the texts that were ``received`` against a manifest of ``docs``.

    Leaves are made of doc_id, source, lang, n_chars and text, nulls included, and grouped by
    source.  Returns for each document ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` (by the received text and the proof) and ``verified``.  Repeated rows are leaves
    of their own, no rows give no rows, and further columns are not read.
    """
    columns = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    rows = docs.select(
        "doc_id", "source", row_digest(columns).alias("digest"), row_digest(columns | {"text": received}).alias("received")
    )
    proved, root = prove(written(rows, JOB), "source", "doc_id")
    root_text = F.lit(root.hex() if root else None).cast("string")
    checked = proved.withColumn("found", followed("received", "path"))
    return checked.select(
        "doc_id",
        F.lower(F.hex("digest")).alias("leaf"),
        "found.subroot",
        root_text.alias("root"),
        F.col("found.siblings").alias("proof_sha256"),
        F.col("found.root").alias("folded_root"),
        (F.col("found.root") == root_text).alias("verified"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, tried on a copy of the texts that lost line breaks in every other one."""
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return audit(read_table(spark, data_dir, "documents"), copy)
