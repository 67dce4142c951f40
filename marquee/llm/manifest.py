"""Merkle manifest of a dataset: digests that prove which rows it holds.

Every row is hashed to a leaf.  Leaves of one group (a language, say) form a
tree in which ``FANOUT`` neighbouring nodes hash to one; the groups' roots form
one more tree above them.  Whoever keeps only the root can check a single row
with its proof: the nodes beside the row's path.

Leaves are cut into aligned blocks.  A block hashes its own subtree.  Then the
blocks exchange roots like the wings of a butterfly: in round r a block meets
one partner in each neighbouring run of ``FANOUT ** r`` blocks, and all of them
hash the same ancestor.  After the last round every block knows the root and its
whole upper proof, so nothing has to travel back down the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import stored
from marquee.operators.ranking import number_within

FANOUT = 8
# Levels of the tree inside a block: 8 ** 4 leaves are hashed in one piece.
BLOCK_LEVELS = 4

STEPS = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when its ancestors are hashed along ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all nodes of a proof, from the leaf's neighbours up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _levels(leaves: list[str], count: int | None) -> list[list[str]]:
    """The leaves and ``count`` levels of nodes above them, or as many as lead to a single node."""
    levels = [leaves]
    while len(levels[-1]) > 1 if count is None else len(levels) <= count:
        nodes = levels[-1]
        levels.append([hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest()
                       for i in range(0, len(nodes), FANOUT)])
    return levels


def _block_roots(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Per block: its root, and the root it has if its group holds no other block."""

    def fold(block: pa.Table) -> pa.Table:
        nodes = block.sort_by("place")["leaf"].to_pylist()
        return pa.table({"group": block["group"][:1], "block": block["block"][:1],
                         "node": _levels(nodes, block_levels)[-1], "top": _levels(nodes, None)[-1]})

    return (leaves.select("group", "block", "place", "leaf").groupBy("group", "block")
            .applyInArrow(fold, "group string, block long, node string, top string"))


def _siblings(run: Column, width: int, total: Column) -> Column:
    """The runs of ``width`` members that share a parent with ``run``, itself included."""
    first = F.floor(run / F.lit(FANOUT)) * FANOUT
    last = F.least(first + FANOUT - 1, F.floor((total - 1) / F.lit(width)))
    return F.sequence(first.cast("long"), last.cast("long"))


def _inside(other: Column, mine: Column, width: int, total: Column) -> Column:
    """The member of run ``other`` that speaks with member ``mine``: the one at the same place, if there is one."""
    return other * width + (mine % width) % F.least(F.lit(width), total - other * width)


def _exchange(blocks: DataFrame, asks: DataFrame, own_run: Column, takes_part: Column) -> DataFrame:
    """One round: every block hears the nodes it asks for and hashes them to their parent.

    ``asks``: nr, at, run, to_nr, to_at.  Blocks that do not take part keep their node.
    """
    told = blocks.select(F.col("nr").alias("to_nr"), F.col("at").alias("to_at"), F.col("node").alias("told"))
    heard = (asks.join(told, ["to_nr", "to_at"]).groupBy("nr", "at")
             .agg(F.sort_array(F.collect_list(F.struct("run", "told"))).alias("heard")))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("heard", keep), lambda h: h["told"]), "")

    step = F.struct(joined(lambda h: h["run"] < own_run).alias("before"), joined(lambda h: h["run"] > own_run).alias("after"))
    parent = F.sha2(joined(lambda h: F.lit(True)), 256)
    return stored(blocks.join(heard, ["nr", "at"])
                  .withColumn("steps", F.when(takes_part, F.concat("steps", F.array(step))).otherwise(F.col("steps")))
                  .withColumn("node", F.when(takes_part, parent).otherwise(F.col("node"))).drop("heard"), "manifest-blocks")


def _upper_proofs(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Per block (group, block): alone, subroot, root and the steps of its proof above the block."""
    roots = stored(_block_roots(leaves, block_levels), "manifest-roots")
    # One row per group passes through one task here: groups are languages or sources, not rows.
    groups = stored(roots.groupBy("group").agg(F.count("*").alias("blocks"))
                    .withColumn("nr", F.row_number().over(Window.orderBy("group")).cast("long") - 1), "manifest-groups")
    most, total = groups.agg(F.coalesce(F.max("blocks"), F.lit(0)), F.count("*")).first()
    blocks = stored(roots.join(groups, "group").select(
        "group", "nr", F.col("block").alias("at"), "blocks", (F.col("blocks") == 1).alias("alone"),
        F.when(F.col("blocks") == 1, F.col("top")).otherwise(F.col("node")).alias("node"),
        F.array().cast(STEPS).alias("steps")), "manifest-blocks")
    width = 1
    while width < most:
        run = F.floor(F.col("at") / F.lit(width))
        asks = blocks.select("nr", "at", "blocks", F.explode(_siblings(run, width, F.col("blocks"))).alias("run")).select(
            "nr", "at", "run", F.col("nr").alias("to_nr"), _inside(F.col("run"), F.col("at"), width, F.col("blocks")).alias("to_at"))
        blocks = _exchange(blocks, asks, run, F.col("blocks") > width)
        width *= FANOUT
    blocks = blocks.withColumn("subroot", F.col("node"))
    sizes = groups.select(F.col("nr").alias("to_nr"), F.col("blocks").alias("to_blocks"))
    width = 1
    while width < total:
        run = F.floor(F.col("nr") / F.lit(width))
        asks = (blocks.select("nr", "at", F.explode(_siblings(run, width, F.lit(total))).alias("run"))
                .withColumn("to_nr", _inside(F.col("run"), F.col("nr"), width, F.lit(total))).join(sizes, "to_nr")
                .select("nr", "at", "run", "to_nr", (F.col("at") % F.col("to_blocks")).alias("to_at")))
        blocks = _exchange(blocks, asks, run, F.lit(True))
        width *= FANOUT
    return blocks.select("group", F.col("at").alias("block"), "alone", "subroot", F.col("node").alias("root"), "steps")


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     group: str = "lang", order: str = "doc_id", keep: Sequence[str] = (),
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``docs``: ``order``, the ``keep`` columns, leaf, subroot, root and proof.

    ``leaf`` is the ``row_digest`` of ``fields``.  Leaves of one ``group`` ascend by
    ``order`` (null first; equal ones by leaf) and lead to its ``subroot``, groups
    ascend by name (null first) and lead to the ``root``.  ``FANOUT`` neighbours
    hash to one node; the last run of a level may be shorter, down to one node,
    which is hashed too.  A single leaf is its own subroot, and a single subroot
    the root.  ``proof`` lists the nodes before and after the path on every level;
    ``folded_root`` follows it.  Repeated rows are leaves of their own; an empty
    table gives no rows.  Texts are hashed where they are read and not moved.
    """
    rows = docs.select(F.struct(order, *keep).alias("row"), docs[order].alias("rank"),
                       F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit("")).alias("group"),
                       row_digest(*[docs[f] for f in fields]).alias("leaf"))
    numbered = number_within(rows, ["group"], ["rank", "leaf"], "place", "long")
    leaves = stored(numbered.select("group", F.floor((F.col("place") - 1) / F.lit(FANOUT ** block_levels)).alias("block"),
                                    "place", "leaf", "row"), "manifest-leaves")

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, above = block.sort_by("place"), upper.to_pylist()[0]
        levels = _levels(block["leaf"].to_pylist(), None if above["alone"] else block_levels)
        proofs = []
        for at in range(block.num_rows):
            steps = []
            for nodes in levels[:-1]:
                first = at - at % FANOUT
                steps.append({"before": "".join(nodes[first:at]), "after": "".join(nodes[at + 1:first + FANOUT])})
                at //= FANOUT
            proofs.append(steps + above["steps"])
        count = block.num_rows
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"row": block["row"], "leaf": block["leaf"], "subroot": [above["subroot"]] * count,
                         "root": [above["root"]] * count, "proof": pa.array(proofs, kind)})

    proof = T.StructType.fromDDL(f"leaf string, subroot string, root string, proof {STEPS}")
    result = T.StructType([leaves.schema["row"], *proof.fields])
    proven = (leaves.groupBy("group", "block").cogroup(_upper_proofs(leaves, block_levels).groupBy("group", "block"))
              .applyInArrow(prove, result))
    return proven.select("row.*", "leaf", "subroot", "root", "proof")
