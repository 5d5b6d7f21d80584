"""A hash tree over all documents, and documents checked against it one by one.

Each document is a leaf.  In every language, leaves stand by ascending id, and
runs of eight neighbours are hashed to their parent, level by level, up to the
language's root; the languages' roots form the top of the tree in the same way.

A parent keeps a copy of its hash state from before each child.  To fold a
changed leaf into the root, the state before its place is resumed with the new
digest and the siblings to its right; what stands to the left isn't hashed again.

Trees are built in tiers of four levels.  One task holds one piece of a tier, at
most 4,096 nodes, whatever the size of the collection.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.tables import staged

ARITY = 8
TIER_LEVELS = 4
_PIECE = ARITY ** TIER_LEVELS
#: Of one level above a piece: digests left and right of the piece's ancestor.
_ABOVE = "array<struct<left:string,right:string>>"


def framed(value: Column) -> Column:
    """A value with its length in bytes before it, or ``-`` for null, so that joined fields stay apart."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column) -> Column:
    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


@dataclass
class HashedLevels:
    """Some levels of a tree over ``nodes``, with the hash states that each parent keeps."""

    nodes: list[bytes]
    levels: int
    digests: list[list[bytes]] = field(init=False)
    states: list[list] = field(init=False)

    def __post_init__(self) -> None:
        self.digests, self.states = [self.nodes], []
        for _ in range(self.levels):
            parents, before = [], []
            for first in range(0, len(self.digests[-1]), ARITY):
                state = hashlib.sha256()
                for child in self.digests[-1][first:first + ARITY]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(before)
            self.digests.append(parents)

    def siblings(self, at: int, level: int) -> tuple[bytes, bytes]:
        """Digests left and right of node ``at`` in its run."""
        first = at - at % ARITY
        return b"".join(self.digests[level][first:at]), b"".join(self.digests[level][at + 1:first + ARITY])

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top node's digest if node ``at`` had ``digest``."""
        for level, before in enumerate(self.states):
            state = before[at].copy()
            state.update(digest + self.siblings(at, level)[1])
            digest, at = state.hexdigest().encode(), at // ARITY
        return digest


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, each one's place in its tree from 0, and ``size``, the rows of the tree.

    Rows are sorted over all partitions; only the number of rows in each
    partition and tree is summed up, so a large tree needs no task of its own.
    """
    rows = staged(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                  .withColumn("_id", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("_id", 33).alias("_part")
    runs = rows.groupBy(tree, part).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    runs = runs.select(tree, "_part", (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(whole).alias("size"))
    return (rows.withColumn("_part", part).join(runs, [tree, "_part"])
            .withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift"))


def _levels(size: Column, tier: int) -> Column:
    """Levels of a tree of ``size`` leaves that lie in a tier; 0 above its root."""
    height = sum((size > ARITY ** k).cast("int") for k in range(21))
    return F.greatest(F.lit(0), F.least(F.lit(TIER_LEVELS), height - TIER_LEVELS * tier))


def _tops(nodes: DataFrame, tier: int) -> DataFrame:
    """The nodes (tree, size, at, digest) above each piece of a tier."""
    def hash_piece(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        top = HashedLevels([d.encode() for d in table["digest"].to_pylist()], table["levels"][0].as_py()).digests[-1][0]
        first = table.slice(0, 1)
        return pa.table({"tree": first["tree"], "size": first["size"], "at": first["piece"], "digest": [top.decode()]})

    return (nodes.select("tree", "size", "at", "digest", _levels(F.col("size"), tier).alias("levels"),
                         F.floor(F.col("at") / _PIECE).alias("piece"))
            .groupBy("tree", "piece").applyInArrow(hash_piece, "tree string, size long, at long, digest string"))


def _paths(nodes: DataFrame, above: DataFrame, tier: int) -> DataFrame:
    """(tree, at, above) of every node in a tier, from what stands above each piece."""
    def extend(piece: pa.Table, top: pa.Table) -> pa.Table:
        piece = piece.sort_by("at")
        tree = HashedLevels([d.encode() for d in piece["digest"].to_pylist()], piece["levels"][0].as_py())
        rest, paths = top["above"][0].as_py(), []
        for at in range(piece.num_rows):
            path = []
            for level in range(tree.levels):
                left, right = tree.siblings(at, level)
                path.append({"left": left.decode(), "right": right.decode()})
                at //= ARITY
            paths.append(path + rest)
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": piece["tree"], "at": piece["at"], "above": pa.array(paths, kind)})

    return (nodes.select("tree", "at", "digest", _levels(F.col("size"), tier).alias("levels"), F.floor(F.col("at") / _PIECE).alias("piece"))
            .groupBy("tree", "piece").cogroup(above.groupBy("tree", "at")).applyInArrow(extend, f"tree string, at long, above {_ABOVE}"))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of each tier, and the roots of all trees last."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    tiers = [leaves]
    while True:
        tiers.append(staged(_tops(tiers[-1], len(tiers) - 1), "tree-tier"))
        largest = -(-largest // _PIECE)
        if largest <= 1:
            return tiers


def check_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Check what was received of every document against the hash tree of all documents.

    ``docs`` has doc_id, source, lang, n_chars and text, and in the column
    ``received`` the text to check.  Returns doc_id, ``leaf``, its language's
    ``subroot``, the ``root``, ``proof_sha256`` (digest of all siblings on the way
    up, from left to right in each level), ``folded_root`` (the root if the received
    text stood in the document's place) and ``verified``, whether both roots are equal.

    Null fields differ from empty ones; the null language is one of its own and
    comes first; repeated ids stand by their digests.  A tree of one leaf is that leaf.
    """
    digest = lambda text: leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col(text))
    leaves = staged(docs.select("doc_id", "lang", framed(F.col("lang")).alias("tree"), digest("text").alias("digest"),
                                digest(received).alias("received")), "leaves")
    nodes = staged(numbered(leaves, "tree", ["doc_id", "digest"]), "numbered-leaves")
    tiers = _tiers(nodes)
    languages = leaves.select("tree", "lang").distinct()
    subroots = (tiers[-1].join(languages, "tree")
                .select(F.lit("").alias("tree"), "lang", F.col("tree").alias("language"), "digest"))
    subroots = staged(numbered(subroots, "tree", ["lang"]), "subroots")
    top_tiers = _tiers(subroots)
    above = top_tiers[-1].select("tree", "at", F.array().cast(_ABOVE).alias("above"))
    for tier in reversed(range(len(top_tiers) - 1)):
        above = staged(_paths(top_tiers[tier], above, tier), "paths")
    above = (subroots.select("at", "language").join(above, "at")
             .select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"), "above"))
    for tier in reversed(range(1, len(tiers) - 1)):
        above = staged(_paths(tiers[tier], above, tier), "paths")
    roots = tiers[-1].select("tree", F.col("digest").alias("subroot"), top_tiers[-1].select("digest").scalar().alias("root"))
    return _fold(nodes, above).join(roots, "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _fold(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """(doc_id, tree, leaf, proof_sha256, folded_root) of every leaf with its ``received`` digest."""
    def fold(piece: pa.Table, top: pa.Table) -> pa.Table:
        piece = piece.sort_by("at")
        tree = HashedLevels([d.encode() for d in piece["digest"].to_pylist()], piece["levels"][0].as_py())
        upper = []
        for level in top["above"][0].as_py():
            upper.append((hashlib.sha256(level["left"].encode()), level["right"].encode()))
        upper_siblings = "".join(s["left"] + s["right"] for s in top["above"][0].as_py()).encode()
        proofs, folded = [], []
        for at, digest in enumerate(piece["received"].to_pylist()):
            digest = tree.fold(at, digest.encode())
            for before, right in upper:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
            proof = hashlib.sha256()
            for level in range(tree.levels):
                proof.update(b"".join(tree.siblings(at, level)))
                at //= ARITY
            proof.update(upper_siblings)
            proofs.append(proof.hexdigest())
        return pa.table({"doc_id": piece["doc_id"], "tree": piece["tree"], "leaf": piece["digest"],
                         "proof_sha256": proofs, "folded_root": folded})

    leaves = leaves.select("doc_id", "tree", "at", "digest", "received", _levels(F.col("size"), 0).alias("levels"),
                           F.floor(F.col("at") / _PIECE).alias("piece"))
    return (leaves.groupBy("tree", "piece").cogroup(above.groupBy("tree", "at"))
            .applyInArrow(fold, "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string"))
