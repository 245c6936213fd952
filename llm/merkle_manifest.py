"""A Merkle manifest of a table: one digest that commits to every row, and for
each row a proof that ties it to that digest.

Rows of a tree stand in their order and every ``FANOUT`` neighbours become one
node, until one node is left.  Rows are numbered over the whole cluster and cut
into aligned blocks of ``FANOUT ** LOCAL_LEVELS``, whose inner nodes need no
other block.  Blocks then exchange roots in a butterfly: in round r, a block
meets the blocks whose number differs from its own in digit r only, so groups
of ``FANOUT ** r`` blocks swap their roots.  Each block hashes the common
ancestor itself and keeps the siblings, so after the last round it holds its
upper proof and the root, and nothing has to be sent down again.  A last group
that is not full lacks partners for some blocks; its blocks stand in for them.

Trees of any size stand side by side; the trees' roots can be rows of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.tables import written

FANOUT = 16
LOCAL_LEVELS = 3
HEX = 64  # characters of a digest
PROOF = "array<struct<place:int,siblings:string>>"


def joined_digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon
    and its text, or as a dash if null."""
    one = lambda f: F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
    return F.sha2(F.concat(*[one(f.cast("string")) for f in fields]), 256)


def step(run: Column, place: Column) -> Column:
    """One level of a proof: how many siblings stand before the node, and all
    the run's digests but its own."""
    others = F.concat(F.slice(run, F.lit(1), place), F.slice(run, place + 2, F.lit(FANOUT)))
    return F.struct(place.cast("int").alias("place"), F.array_join(others, "").alias("siblings"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    def up(node: Column, level: Column) -> Column:
        cut = level["place"] * HEX
        return F.sha2(F.concat(F.substring(level["siblings"], F.lit(1), cut), node,
                               F.substring(level["siblings"], cut + 1, F.length(level["siblings"]))), 256)
    return F.aggregate(proof, leaf, up)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` (from 0) and the tree's
    ``size``.  Rows are sorted over the cluster, so a large tree is spread."""
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ranged = written(ranged.withColumn("part", F.shiftright("row", 33)), "merkle_rows")
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).withColumn("position", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def local_blocks(rows: DataFrame) -> DataFrame:
    """One row per block: its ``rows`` in order, the levels of its tree
    (``level0`` holds the leaves) and its root ``node``."""
    width = FANOUT ** LOCAL_LEVELS
    others = [c for c in rows.columns if c not in ("tree", "size", "position")]
    blocks = rows.groupBy("tree", "size", F.floor(F.col("position") / width).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", *others))).alias("rows"))
    blocks = blocks.withColumn("level0", F.col("rows.leaf"))
    for k in range(LOCAL_LEVELS):
        nodes = F.col(f"level{k}")
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
        parents = F.transform(runs, lambda i: joined_digest(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))))
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > FANOUT ** k, parents).otherwise(nodes))
    return blocks.withColumn("node", F.col(f"level{LOCAL_LEVELS}")[0])


def exchanged(blocks: DataFrame) -> DataFrame:
    """``tree``, ``block``, the tree's ``root`` and the block's ``upper`` proof,
    by one exchange per level above the blocks."""
    width = FANOUT ** LOCAL_LEVELS
    state = blocks.select("tree", "block", "node", F.ceil(F.col("size") / width).alias("blocks"), F.array().cast(PROOF).alias("upper"))
    most = state.agg(F.max("blocks")).first()[0] or 0
    group = 1  # blocks that share their node
    while group < most:
        open_ = F.col("blocks") > group
        low = F.col("block") % group
        present = F.least(F.lit(group), F.col("blocks") - (F.col("block") - low))  # blocks of this group
        served = F.when(open_, F.sequence(low, F.lit(group - 1).cast("long"), present)).otherwise(F.array(low))
        sent = state.withColumn("low", F.explode(served))
        met = sent.groupBy("tree", "blocks", "low", F.floor(F.col("block") / (group * FANOUT)).alias("high")).agg(
            F.array_sort(F.collect_list(F.struct("block", "node", "upper"))).alias("run"))
        nodes = F.col("run.node")
        met = met.withColumn("parent", joined_digest(nodes)).withColumn("nodes", nodes)
        own = F.filter("run", lambda x: x["block"] % group == F.col("low"))
        up = lambda x: F.struct(
            x["block"].alias("block"), F.when(open_, F.col("parent")).otherwise(x["node"]).alias("node"),
            F.when(open_, F.concat(x["upper"], F.array(step(F.col("nodes"), (F.floor(x["block"] / group) % FANOUT).cast("int")))))
            .otherwise(x["upper"]).alias("upper"))
        state = written(met.select("tree", "blocks", F.inline(F.transform(own, up))), "merkle_exchange")
        group *= FANOUT
    return state.select("tree", "block", F.col("node").alias("root"), "upper")


def with_proofs(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the ``root`` of their tree and their ``proof``.

    ``rows`` has ``tree`` (not null), ``leaf`` (a digest in hexadecimal), the
    columns of ``order`` and any others, which are passed on.  Nulls stand
    first; rows that are equal in ``order`` stand by their digest.  A tree of
    one row has that row's digest as its root and an empty proof."""
    blocks = written(local_blocks(numbered(rows, [*order, "leaf"])), "merkle_blocks")
    upper = exchanged(blocks)

    def proof(row: Column, k: Column) -> Column:
        levels, at = [], k
        for level in range(LOCAL_LEVELS):
            run = F.slice(f"level{level}", F.floor(at / FANOUT).cast("int") * FANOUT + 1, F.lit(FANOUT))
            levels.append(F.when(F.col("size") > FANOUT ** level, step(run, at % FANOUT)))
            at = F.floor(at / FANOUT).cast("int")
        return F.struct(*[row[c].alias(c) for c in rows.columns if c != "tree"],
                        F.array_compact(F.array(*levels)).cast(PROOF).alias("lower"))

    proved = blocks.join(upper, ["tree", "block"]).select("tree", "root", "upper", F.inline(F.transform("rows", proof)))
    return proved.select(*rows.columns, "root", F.concat("lower", "upper").alias("proof"))


def manifest(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """A tree for each value of ``group`` and one tree over their roots.

    Returns ``rows`` (with ``leaf``) and each row's ``subroot``, the ``root``
    of the whole table and the ``proof`` from leaf to root.  Null is a group
    of its own and stands first; groups stand in the order of their bytes."""
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    first = written(with_proofs(named, order).withColumnRenamed("root", "subroot"), "merkle_proofs")
    groups = first.groupBy("tree").agg(F.any_value("subroot").alias("leaf")).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf")
    above = with_proofs(groups, ["name"]).select(F.col("name").alias("tree"), "root", F.col("proof").alias("above"))
    return first.join(above, "tree").select(*rows.columns, "subroot", "root", F.concat("proof", "above").alias("proof"))
