"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of one tree for each group, and the groups' roots are leaves of a
tree above them.  On every level each node is joined with its siblings, whose
numbers follow from its own: the last bit flipped in a binary tree, or else the
other slots of its run.  The first node of each run then gives the parent.  On the
way back down, nodes hand their siblings to their children, which gives each row
its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import free_name, numbered, stored

_PROOF = "array<struct<before: binary, after: binary>>"
#: Levels that one job hands proofs down.
_LEVELS_AT_ONCE = 4


def record_digest(columns: list[str]) -> Column:
    """Lowercase hex SHA-256 of a row's values: each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _digest(*parts: Column) -> Column:
    """SHA-256 of digests written one after another in hex."""
    return F.unhex(F.sha2(F.concat(*map(_hex, parts)), 256))


def folded(leaf: Column, proof: Column) -> Column:
    """The root, in hex, that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(_hex(step["before"]), below, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256, in hex, of a proof's digests in hex, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add the digests of the nodes ``before`` and ``after`` each node in its run of ``fanout``."""
    slot = F.col("number") % fanout
    before, after = [F.lit(b"")], [F.lit(b"")]
    for shift in range(1, fanout):
        if fanout == 2:
            sibling = F.col("number").bitwiseXOR(F.lit(1))
        else:
            sibling = F.col("number") - slot + (slot + shift) % fanout
        others = nodes.select(
            F.col("tree").alias("_tree"), F.col("number").alias("_number"), F.col("digest").alias(f"_digest{shift}"))
        nodes = nodes.withColumn("_sibling", sibling).join(
            others, (F.col("tree") == F.col("_tree")) & (F.col("_sibling") == F.col("_number")), "left"
        ).drop("_tree", "_number", "_sibling")
        digest, wraps = F.coalesce(f"_digest{shift}", F.lit(b"")), slot + shift >= fanout
        before.append(F.when(wraps, digest).otherwise(F.lit(b"")))
        after.append(F.when(wraps, F.lit(b"")).otherwise(digest))
    return nodes.select("tree", "number", "size", "digest", "row", F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _grown(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of each tree below its root, and the roots with the ``height`` they stand at."""
    nodes, levels, roots = leaves, [], None
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        top = nodes.where("size = 1").withColumn("height", F.lit(len(levels)))
        roots = top if roots is None else roots.unionByName(top)
        if largest <= 1:
            return levels, stored(roots, "manifest-roots")
        level = stored(_with_siblings(nodes.where("size > 1"), fanout), "manifest-level")
        levels.append(level)
        nodes = level.where(F.col("number") % fanout == 0).select(
            "tree", (F.col("number") / fanout).cast("bigint").alias("number"),
            F.ceil(F.col("size") / fanout).alias("size"), _digest(F.col("digest"), F.col("after")).alias("digest"),
            F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        largest = -(-largest // fanout)


def _proven(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """The leaves' ``row`` and ``proof``, from roots that have a proof in the tree above, and their tree's root ``top``."""
    columns = ["tree", "number", "row", "proof", "top"]

    def roots_at(height: int) -> DataFrame:
        return roots.where(F.col("height") == height).withColumn("top", F.col("digest")).select(*columns)

    known = roots_at(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        above = known.select(F.col("tree").alias("_tree"), F.col("number").alias("_number"), "proof", "top")
        parent = (F.col("number") / fanout).cast("bigint")
        step = F.struct("before", "after")
        below = levels[height].join(above, (F.col("tree") == F.col("_tree")) & (parent == F.col("_number"))).withColumn(
            "proof", F.concat(F.array(step), "proof").cast(_PROOF))
        known = below.select(*columns).unionByName(roots_at(height))
        if height and height % _LEVELS_AT_ONCE == 0:
            known = stored(known, "manifest-proofs")
    return known


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", identity: str = "doc_id", fanout: int = 2) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to rows that have a digest in hex in the column ``leaf``.

    Leaves of a group are ordered by ``identity``, null first, and by digest
    where identities are equal.  As long as a level has several nodes, runs of
    ``fanout`` nodes become the digest of their digests; the last run may be
    shorter, even a single node.  Groups are ordered by the bytes of their name,
    null first.  Columns called ``proof``, ``subroot`` or ``root`` are replaced.
    An empty table gives an empty table.
    """
    kept = [c for c in rows.columns if c.lower() not in ("proof", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # in the order of groups, and not null
    named = stored(rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(identity).alias("id"),
                               F.unhex(leaf).alias("digest")), "manifest-rows")
    node = ["tree", F.col("position").alias("number"), F.col("group_rows").alias("size"), "digest"]
    levels, subroots = _grown(numbered(named, ["tree"], ["id", "digest"], "manifest-leaves").select(*node, "row"), fanout)
    groups = numbered(subroots.select("tree", "digest", "height"), [], ["tree"], "manifest-groups").withColumn(
        "row", F.struct("tree", "height"))
    upper, tops = _grown(groups.withColumn("tree", F.lit("")).select(*node, "row"), fanout)
    whole = _proven(upper, tops.withColumn("proof", F.array().cast(_PROOF)), fanout).select(
        "row.tree", "proof", F.col("top").alias("root"))
    lower = _proven(levels, subroots.join(stored(whole, "manifest-tops").drop("root"), "tree"), fanout)
    found = tops.select(_hex(F.col("digest"))).first()  # one root for all
    return lower.select("row.*", "proof", _hex(F.col("top")).alias("subroot"), F.lit(found and found[0]).cast("string").alias("root"))


def verified(rows: DataFrame, recorded: list[str], present: list[str], group: str = "lang", identity: str = "doc_id",
             fanout: int = 2) -> DataFrame:
    """Build the manifest of the ``recorded`` columns and check each row's ``present`` ones against it.

    Returns ``identity``, ``leaf``, ``subroot``, ``root``, ``proof``, the
    ``folded_root`` that the present values and the proof lead to, and
    ``verified``, whether that is the root.
    """
    now = free_name([identity, group, "leaf"], "present_leaf")
    leaves = rows.select(identity, F.col(group).alias("_group"), record_digest(recorded).alias("leaf"), record_digest(present).alias(now))
    return with_proofs(leaves, "leaf", "_group", identity, fanout).withColumn(
        "folded_root", folded(F.col(now), F.col("proof"))).select(
        identity, "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
