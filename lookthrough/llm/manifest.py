"""A dataset's manifest as a tree of SHA-256 digests, so that any row can be proved unaltered.

Every row is a leaf.  Up to ``FANOUT`` consecutive digests are hashed into one,
level by level, until each source has one digest, and those of all sources are
joined likewise into the root.  Digests are hashed as lower-case hex.

A parent keeps a copy of its hash state before each child's slot.  To see what
the root would be with another leaf, the matching state goes on with the
replacement and the digests to its right; what stands left of it is never
hashed again.

Blocks of ``BLOCK`` nodes, whole levels each, are built and folded in one task;
their digests form the blocks of the next round, so a source of any size is
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.llm.common import stored

FANOUT = 16
BLOCK = FANOUT**3
NODE = "part string, place long, digest string"
#: For each level above a node, from below: the digests left and right of it, joined.
PATH = "array<struct<left: string, right: string>>"


def field(value: Column) -> Column:
    """A value as the leaf hashes it: ``-`` if null, else its length in bytes, a colon and the text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values in the given order."""
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


class Run:
    """Up to ``FANOUT`` digests under one parent, with the parent's hash states before each."""

    def __init__(self, digests: list[str]):
        self.digests, self.joined, self.states = digests, "".join(digests).encode(), []
        state = sha256()
        for digest in digests:
            self.states.append(state.copy())
            state.update(digest.encode())
        self.parent = state.hexdigest()

    def sides(self, slot: int) -> dict[str, str]:
        return {"left": "".join(self.digests[:slot]), "right": "".join(self.digests[slot + 1 :])}

    def fold(self, slot: int, replacement: str) -> str:
        """The parent's digest with another digest in a slot."""
        state = self.states[slot].copy()
        state.update(replacement.encode() + self.joined[64 * slot + 64 :])
        return state.hexdigest()


def build(digests: list[str], first_block: bool) -> list[list[Run]]:
    """The levels above a block's nodes: three, or in a part with fewer nodes than a block as many as it takes to one node."""
    levels: list[list[Run]] = []
    while len(digests) > 1 or (not first_block and len(levels) < 3):
        levels.append([Run(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [run.parent for run in levels[-1]]
    return levels


def way_up(levels: list[list[Run]], place: int) -> Iterator[tuple[Run, int]]:
    """The run and slot of a node, then those of each of its ancestors in the block."""
    for level in levels:
        place, slot = divmod(place, FANOUT)
        yield level[place], slot


def read_block(table: pa.Table) -> tuple[pa.Table, list[list[Run]]]:
    """A block's nodes in order, and the levels above them."""
    table = table.sort_by("place")
    return table, build(table["digest"].to_pylist(), table["place"][0].as_py() < BLOCK)


def block_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).alias("block")


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, a row's number from 0 among those with its ``part``, in the given order.

    Rows are sorted over all tasks, so a part's rows lie in neighbouring tasks and
    each task only has to know how many of them the tasks before it have.
    """
    keys = ["part", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    at = stored(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "sorted-nodes")
    earlier = Window.partitionBy("part").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = at.groupBy("part", "task").agg(F.count("*").alias("length"), F.min("at").alias("first"))
    shifts = runs.select("part", "task", (F.coalesce(F.sum("length").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return stored(at.join(shifts, ["part", "task"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place")), "numbered-nodes")


def rounds_of(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the digests of their blocks, and so on until every part has one digest."""

    def top(key: tuple, table: pa.Table) -> pa.Table:
        table, levels = read_block(table)
        digest = levels[-1][0].parent if levels else table["digest"][0].as_py()
        return pa.table({"part": [key[0].as_py()], "place": pa.array([key[1].as_py()], pa.int64()), "digest": [digest]})

    rounds = [nodes.select("part", "place", "digest")]
    while len(rounds) == 1 or rounds[-1].where("place > 0").limit(1).count():
        rounds.append(stored(rounds[-1].groupBy("part", block_of()).applyInArrow(top, NODE), "blocks"))
    return rounds


def paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """How the first of the rounds' nodes lead to the root: part, place, subroot, path.

    ``above`` has the same columns for the last round's nodes.
    """
    sides = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def extend(table: pa.Table, over: pa.Table) -> pa.Table:
        table, levels = read_block(table)
        rest, places = over["path"][0].as_py(), table["place"].to_pylist()
        found = [[run.sides(slot) for run, slot in way_up(levels, p % BLOCK)] + rest for p in places]
        subroot = pa.array(over["subroot"].to_pylist() * len(places), pa.string())
        return pa.table({"part": table["part"], "place": table["place"], "subroot": subroot, "path": pa.array(found, sides)})

    for nodes in rounds[-2::-1]:
        joined = nodes.groupBy("part", block_of()).cogroup(above.groupBy("part", "place"))
        above = stored(joined.applyInArrow(extend, f"part string, place long, subroot string, path {PATH}"), "paths")
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Digests and proofs: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaves`` has doc_id, source, leaf, and ``changed``: the leaf as found
    now, or null if it is as before.  A source's leaves are ordered by doc_id,
    nulls first, then by digest; sources by their bytes, null first.  Repeated
    rows are leaves of their own, and without rows there is no result.

    ``subroot`` is the digest of the source.  ``proof_sha256`` is the digest of
    the leaf's siblings on all levels, from below, left to right.
    ``folded_root`` is the root with the leaf as found now; the row is
    ``verified`` if that is still the root.
    """
    part = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    own = numbered(leaves.select(part.alias("part"), "doc_id", F.col("leaf").alias("digest"), "changed"), "doc_id", "digest")
    rounds = rounds_of(own)
    sources = numbered(rounds[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), "name")
    over = rounds_of(sources)
    root = over[-1].select("digest").first()
    root = root and root.digest
    top = over[-1].select("part", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    above = sources.select("place", "name", "digest").join(paths(over, top).select("place", "path"), "place")
    blocks = paths(rounds[1:], above.select(F.col("name").alias("part"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path"))

    def prove(table: pa.Table, over: pa.Table) -> pa.Table:
        table, levels = read_block(table)
        rest = over["path"][0].as_py()
        beside = "".join(side["left"] + side["right"] for side in rest).encode()
        further = [(sha256(side["left"].encode()), side["right"]) for side in rest]
        known: dict[tuple, str] = {}

        def folded(place: int, digest: str) -> str:
            for level, (run, slot) in enumerate(way_up(levels, place)):
                place //= FANOUT
                key = (level, place, slot, digest)
                if level == 0 or key not in known:
                    known[key] = run.fold(slot, digest)
                digest = known[key]
            if digest not in known:
                value = digest
                for state, right in further:
                    state = state.copy()
                    state.update((value + right).encode())
                    value = state.hexdigest()
                known[digest] = value
            return known[digest]

        def proof(place: int) -> str:
            state = sha256()
            for run, slot in way_up(levels, place):
                state.update(run.joined[: 64 * slot])
                state.update(run.joined[64 * slot + 64 :])
            state.update(beside)
            return state.hexdigest()

        digests, places = table["digest"].to_pylist(), [p % BLOCK for p in table["place"].to_pylist()]
        found = [folded(p, changed or digest) for p, digest, changed in zip(places, digests, table["changed"].to_pylist())]
        columns = {"leaf": digests, "subroot": over["subroot"].to_pylist() * len(places), "root": [root] * len(places), "proof_sha256": [proof(p) for p in places], "folded_root": found}
        return pa.table({"doc_id": table["doc_id"], **{c: pa.array(v, pa.string()) for c, v in columns.items()}, "verified": pa.array([f == root for f in found], pa.bool_())})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    proved = own.groupBy("part", block_of()).cogroup(blocks.groupBy("part", "place"))
    return proved.applyInArrow(prove, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
