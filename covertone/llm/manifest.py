"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Rows are leaves, ordered by id within their group. Where a leaf lies is found
without sorting: bitmaps of the ids, one for each stretch of 32,768 possible
ids, are merged by group, and a leaf's place is the number of ids in all
stretches before its own plus the number of bits set before its bit. Places then
key the slots of parent nodes, three levels of which are worked out at a time.

Rows of a group that share an id each have their own leaf; they follow one
another by digest. Null ids come first, and null is a group of its own.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertone.session import cut_lineage
from covertone.sources.tables import read_table

FAN_OUT = 16
LEVELS = 3
# Leaves below one node three levels up: what a task holds at a time.
BLOCK = FAN_OUT ** LEVELS

STRETCH_BITS = 15
# Sorts before the number of any stretch.
NO_ID = -(1 << 60)

PATH = "path array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """Sha256 of the values as text: ``-`` for null, else the number of bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ places


def _id_directory(leaves: DataFrame) -> DataFrame:
    """For each group and stretch: the bitmap of its ids, its rows, the rows before it and the group's rows.

    Stretches are summed up in a tree of number prefixes, so that no window holds more than 2**17 rows.
    """
    stretches = leaves.groupBy("group", "stretch").agg(
        F.bitmap_construct_agg("bit").alias("bits"), F.count(F.lit(1)).alias("rows"))
    level = stretches = cut_lineage(stretches)
    before = F.lit(0)
    for step in range(3):
        above = F.shiftright("stretch", 16 * (step + 1)) if step < 2 else F.lit(0)
        earlier = Window.partitionBy("group", "above").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
        number = F.shiftright("stretch", 16 * step)
        sums = level.groupBy("group", number.alias("number"), above.alias("above")).agg(F.sum("rows").alias("n")) \
            .select("group", F.col("number").alias(f"number{step}"),
                    F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"before{step}"))
        stretches = stretches.withColumn(f"number{step}", number).join(sums, ["group", f"number{step}"])
        before = before + F.col(f"before{step}")
    totals = level.groupBy("group").agg(F.sum("rows").alias("total"))
    return stretches.join(totals, "group").select("group", "stretch", "bits", "rows", before.alias("before"), "total")


def _bits_before(bits: Column, bit: Column) -> Column:
    whole = F.floor(bit / 8).cast("int")
    byte = F.conv(F.hex(F.substr(bits, whole + 1, F.lit(1))), 16, 10).cast("int")
    last = byte.bitwiseAND((F.pow(F.lit(2), bit % 8) - 1).cast("int"))
    return F.bitmap_count(F.substr(bits, F.lit(1), whole)) + F.bit_count(last)


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, by ``id`` in the ``group``) and ``total`` (rows of the group)."""
    leaves = leaves.withColumns({
        "stretch": F.coalesce(F.shiftright("id", STRETCH_BITS), F.lit(NO_ID)),
        "bit": F.col("id").bitwiseAND((1 << STRETCH_BITS) - 1)})
    directory = cut_lineage(_id_directory(leaves))
    columns = [c for c in leaves.columns if c not in ("stretch", "bit")]
    crowded = F.bitmap_count("bits") < F.col("rows")
    found = leaves.join(directory.where(~crowded), ["group", "stretch"])
    placed = found.select(*columns, (F.col("before") + _bits_before(F.col("bits"), F.col("bit"))).alias("place"), "total")
    crowds = directory.where(crowded).select("group", "stretch", "before", "total")
    if crowds.isEmpty():
        return placed
    # Some ids occur more than once here: count the rows of each id instead of its bit.
    rows = leaves.join(crowds, ["group", "stretch"])
    earlier = Window.partitionBy("group", "stretch").orderBy("bit").rowsBetween(Window.unboundedPreceding, -1)
    ids = rows.groupBy("group", "stretch", "bit").agg(F.count(F.lit(1)).alias("n")) \
        .select("group", "stretch", F.coalesce("bit", F.lit(-1)).alias("bit"),
                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("smaller"))
    copies = Window.partitionBy("group", "stretch", "bit").orderBy("digest")
    rows = rows.withColumn("bit", F.coalesce("bit", F.lit(-1))).withColumn("copy", F.row_number().over(copies) - 1)
    return placed.unionByName(rows.join(ids, ["group", "stretch", "bit"]).select(
        *columns, (F.col("before") + F.col("smaller") + F.col("copy")).alias("place"), "total"))


def number_groups(groups: DataFrame) -> DataFrame:
    """Add ``place``, the position of each ``group`` in ascending order, without one task sorting them all."""
    ordered = cut_lineage(groups.repartitionByRange("group").sortWithinPartitions("group")
                          .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ordered.withColumn("part", part).join(F.broadcast(parts), "part") \
        .withColumn("place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "before", "at")


# ------------------------------------------------------------------ the tree


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of a block and those above them: three levels, or up to the root of a group that fits in a block."""
    levels = [nodes]
    while len(levels[-1]) > 1 if total <= BLOCK else len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([_digest("".join(last[i:i + FAN_OUT])) for i in range(0, len(last), FAN_OUT)])
    return levels


def _slots(block: pa.Table, column: str) -> list:
    """A column of a block with each value in the slot that its place names."""
    found = [None] * len(block)
    for place, value in zip(block["place"].to_pylist(), block[column].to_pylist()):
        found[place % BLOCK] = value
    return found


def _siblings(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """What stands before and after the node on its way up, level by level."""
    path = []
    for level in levels[:-1]:
        first = at - at % FAN_OUT
        path.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1:first + FAN_OUT])})
        at //= FAN_OUT
    return path


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes three levels up."""
    def top(block: pa.Table) -> pa.Table:
        total = block["total"][0].as_py()
        digest = _levels(_slots(block, "digest"), total)[-1][0]
        return pa.table({"group": block["group"][:1], "place": block["block"][:1], "total": [-(-total // BLOCK)],
                         "digest": [digest]})

    return _in_blocks(nodes.select("group", "place", "total", "digest")).groupBy("group", "block") \
        .applyInArrow(top, "group string, place long, total long, digest string")


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of each node up to its root, from those of the nodes three levels up."""
    def expand(block: pa.Table, parent: pa.Table) -> pa.Table:
        levels, rest = _levels(_slots(block, "digest"), block["total"][0].as_py()), parent["path"][0].as_py()
        places = block["place"].to_pylist()
        paths = [_siblings(levels, p % BLOCK) + rest for p in places]
        return pa.table([block["group"], block["place"], pa.array(paths, parent["path"].type)], ["group", "place", "path"])

    return _in_blocks(nodes).groupBy("group", "block") \
        .cogroup(above.withColumnRenamed("place", "block").groupBy("group", "block")) \
        .applyInArrow(expand, f"group string, place long, {PATH}")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """All stored rounds of a tree, from its leaves to one root for each group."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(cut_lineage(_parents(rounds[-1])))
    return rounds


def _descend(rounds: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes one round above the leaves, from the roots' paths."""
    for nodes in reversed(rounds[1:-1]):
        paths = cut_lineage(_paths(nodes, paths))
    return paths


def prove(leaves: DataFrame) -> DataFrame:
    """Build the tree over all leaves and prove each of them.

    ``leaves`` has ``group`` (string), ``id`` (long), ``digest`` and ``altered``, a
    digest to put in the leaf's place when folding its proof, null for its own.
    Returns ``id``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof`` (digest
    of all siblings on the way up) and ``folded_root``, one row for each leaf.
    """
    # Null sorts first, and as an empty text it can be joined like any other.
    named = leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    placed = cut_lineage(place_leaves(cut_lineage(named)))
    rounds = _grow(placed)
    subroots = rounds[-1].select("group", F.col("digest").alias("subroot"))
    numbered = cut_lineage(number_groups(subroots))
    groups = numbered.select(F.lit("").alias("group"), "place", F.lit(numbered.count()).alias("total"),
                             F.col("subroot").alias("digest"))
    trunk = _grow(groups)
    start = trunk[-1].select("group", "place", F.array().cast(PATH.split(" ", 1)[1]).alias("path"))
    if len(trunk) > 1:
        start = _paths(groups, _descend(trunk, start))
    root = trunk[-1].select(F.col("digest").alias("root"))
    # The tree has one root, so this adds a value to each group, not rows.
    above = cut_lineage(start.select("place", "path").join(numbered, "place").join(F.broadcast(root)))
    paths = above.select("group", F.lit(0).cast("long").alias("place"), "path")
    if len(rounds) > 1:
        paths = _descend(rounds, paths)
        last = paths.join(above.select("group", "subroot", "root"), "group")
        return _proofs(placed, last)
    return _proofs(placed, above.withColumn("place", F.lit(0).cast("long")))


def _proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    def fold(block: pa.Table, parent: pa.Table) -> pa.Table:
        nodes, changed = _slots(block, "digest"), _slots(block, "altered")
        levels, rest = _levels(nodes, block["total"][0].as_py()), parent["path"][0].as_py()
        proofs, folded = [], []
        for at, node in enumerate(nodes):
            path = _siblings(levels, at) + rest
            proofs.append(_digest("".join([s for p in path for s in (p["before"], p["after"])])))
            node = changed[at] or node
            for siblings in path:
                node = _digest(siblings["before"] + node + siblings["after"])
            folded.append(node)
        same = [[parent[c][0].as_py()] * len(nodes) for c in ("subroot", "root")]
        return pa.table([pa.array(_slots(block, "id"), pa.int64()), nodes, *same, proofs, folded],
                        ["id", "leaf", "subroot", "root", "proof", "folded_root"])

    return _in_blocks(leaves).groupBy("group", "block") \
        .cogroup(above.withColumnRenamed("place", "block").groupBy("group", "block")) \
        .applyInArrow(fold, "id long, leaf string, subroot string, root string, proof string, folded_root string")


# Letters that the tampering check puts in small.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents`` by source, checked against texts of which a fifth were tampered with."""
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"),
        row_digest(*map(F.col, [*columns, "text"])).alias("digest"),
        F.when(tampered, row_digest(*map(F.col, columns), F.translate("text", CAPITALS, CAPITALS.lower()))).alias("altered"))
    return prove(leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
