"""A Merkle manifest of a dataset: one hash that stands for all rows, and a short proof for each.

Every row has a digest, its leaf. The leaves of a group (a language, say) stand in the
order of their ids; every ``fanout`` consecutive nodes are hashed into their parent until
one is left, the group's subroot. The subroots are hashed in the same way into the root.
Whoever holds the root can check a single row with the digests beside its way up.

A level of the tree is one string of hex digests, cut into aligned blocks that are worked
on apart. Substrings of a fixed width are hashed into the next level, and the substrings
on either side of a node are its siblings. The top digests of the blocks are the
leaves of a far smaller tree, which is built in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import keep
from streamtally.llm.words import let
from streamtally.operators.ranking import rank_by_range

#: Hex digits of a digest.
WIDTH = 64
#: A block holds so many leaves at most, whatever the fan-out.
BLOCK_LEAVES = 256


def record_digest(*values: Column | str) -> Column:
    """The SHA-256 of some values as hex. A value is written as its length in UTF-8
    bytes, a colon and its text, a null as a hyphen, so no two rows are written alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` among those of their ``tree``, from 0, and the ``total`` of these."""
    return rank_by_range(rows, ["tree"], [F.col(c) for c in order], "place", "total").withColumn("place", F.col("place") - 1)


def _parents(level: Column, fanout: int) -> Column:
    run = WIDTH * fanout
    starts = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "").cast("binary")


def _siblings(level: Column, node: Column, fanout: int) -> Column:
    """What stands left and right of a node in its run of ``fanout``; the last run may be short."""
    first = node - node % fanout
    left = F.substring(level, first * WIDTH + 1, (node - first) * WIDTH)
    right = F.substring(level, (node + 1) * WIDTH + 1, (first + fanout - 1 - node) * WIDTH)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def _grown(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``nodes`` (``tree, place, total, digest, item``).

    Returns ``(tree, digest, item, path)`` for each node and ``(tree, root)`` for each tree.
    """
    steps = 1
    while fanout ** (steps + 1) <= BLOCK_LEAVES:
        steps += 1
    size = fanout**steps
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / size).cast("long").alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes")
    )
    # A level has to be hashed while the whole tree, not just the block, has several nodes on it.
    heights = F.array(*(F.lit(fanout**i) for i in range(steps)))
    rising = F.filter(heights, lambda width: F.col("total") > width)
    leaves = F.array_join(F.transform("nodes", lambda n: n["digest"]), "").cast("binary")
    levels = F.aggregate(rising, F.array(leaves), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), fanout))))
    blocks = keep(blocks.withColumn("levels", levels).withColumn("widths", rising), "manifest-blocks")
    tops = blocks.select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"),
        F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("int").alias("item"),
    )

    def path(at: Column) -> Column:
        return F.transform("widths", lambda width, i: let(F.floor(at / width), lambda node: _siblings(F.get("levels", i), node, fanout)))

    each = F.transform("nodes", lambda n, i: F.struct(n["digest"].alias("digest"), n["item"].alias("item"), path(i).alias("path")))
    if (tops.agg(F.max("total")).first()[0] or 1) == 1:
        found = blocks.select("tree", F.inline(each))
        return found, tops.select("tree", F.col("digest").alias("root"))
    above, roots = _grown(tops.withColumn("item", F.col("place")), fanout)
    above = above.select("tree", F.col("item").alias("block"), F.col("path").alias("above"))
    found = blocks.join(above, ["tree", "block"]).select("tree", "above", F.inline(each))
    return found.withColumn("path", F.concat("path", "above")).drop("above"), roots


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and the ``path`` that proves them.

    ``rows`` has a digest per row in the column ``leaf``; texts need not come along. ``path``
    lists, from the leaf to the root, the digests ``left`` and ``right`` of the node in its run.
    Groups are ordered by their text in UTF-8 bytes; rows without a group form the first one.
    Rows of a group are ordered by ``order``, nulls first, and by their digest where it is equal,
    so repeated rows are leaves of their own and the order of the input doesn't matter. Other
    columns are kept, and ``subroot``, ``root`` and ``path`` replaced. An empty table gives an empty table.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), F.struct(*kept).alias("item"))
    leaves = keep(leaves, "manifest-digests")  # hashing long texts happens once, not again to sample ranges
    found, subroots = _grown(_placed(leaves, ["rank", "digest"]), fanout)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("root").alias("digest"), F.col("tree").alias("item"))
    tops, roots = _grown(_placed(groups, ["rank"]), fanout)
    tops = tops.join(roots, "tree").select(
        F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above")
    )
    tops = keep(tops, "manifest-groups")
    joined = found.join(tops, "tree")
    return joined.select("item.*", "subroot", "root", F.concat("path", "above").alias("path"))
