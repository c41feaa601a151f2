"""Near-duplicate documents by Jaccard similarity of their word shingles.

An exact similarity join in four steps, none of which lists pairs of a group:

1. Documents with equal shingle sets form a class; the rest works on classes.
2. Shingles are dealt out by value and counted.  Shingles of one class only
   can't lie in any intersection, so a class keeps its shared shingles and its
   full size, and most classes end here: too little of them is shared.
3. With shingles ordered from rare to common, two similar sets must have one in
   common among the first few of each.  Classes joined by such shingles are a
   family; similar classes are always in one family.
4. Within a family, the sets lie in a prefix tree.  Each set walks the tree,
   adding up its overlap once for all sets below a node, and leaves a subtree
   when the lengths that remain can't reach the threshold, or when all of it is
   already in the set's own component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.storage import written
from stationflow.llm.words import mixed, shingle_sets, slices

#: Two sets are similar when 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
#: Shared shingles of a family that are compared in one task; larger families are cut into blocks.
BLOCK_SHINGLES = 4_000_000
#: A shingle in so many classes of one slice is common: its entries are spread over all parts.
COMMON_IN_SLICE = 64
#: The count given to every common shingle; they come last in the order from rare to common.
COMMON = np.iinfo(np.int32).max

MEMBERS = "doc_id bigint, n_shingles bigint, class bigint"
DEALT = "part int, classes binary, sizes binary, shingles binary, counts binary"
SETS = "class bigint, size bigint, shingles binary, leading array<bigint>"
LINKS = "a bigint, b bigint"


def _class_of(shingles: np.ndarray) -> int:
    """A 63-bit number for a shingle set, equal for equal sets."""
    total = int(shingles.sum(dtype=np.uint64)) + 3 * int(mixed(shingles).sum(dtype=np.uint64)) + len(shingles)
    return int(mixed(np.array([total & 0xFFFFFFFFFFFFFFFF], np.uint64))[0] >> np.uint64(1))


def _dealt(parts: int, by: np.ndarray, classes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """Entries packed into one row per part; ``by`` says which part an entry belongs to."""
    part = (mixed(by) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
    full = np.flatnonzero(np.diff(ends))

    def packed(x: np.ndarray | None) -> pa.Array:
        if x is None:
            return pa.nulls(len(full), pa.binary())
        x = x[order]
        return pa.array([x[ends[p] : ends[p + 1]].tobytes() for p in full], pa.binary())

    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), *map(packed, (classes, sizes, shingles, counts))],
        names=["part", "classes", "sizes", "shingles", "counts"],
    )


def _entries(batches: list[pa.RecordBatch], **dtypes: str) -> list[np.ndarray]:
    """The packed columns named by ``dtypes``, each as one array."""
    return [np.concatenate([np.zeros(0, t), *(np.frombuffer(row.as_buffer(), t) for b in batches for row in b.column(c))]) for c, t in dtypes.items()]


def _spread(classes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, ...]:
    """What decides the part of each entry of a slice, then its class, size and shingle.

    Entries of a shingle meet in one part, but those of a common shingle are
    spread by class, with their size negated.  One entry of size 0 tells the
    part where the others of that shingle meet that it is common.
    """
    ordered = np.sort(shingles)
    cuts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    common = ordered[cuts[np.diff(np.append(cuts, len(ordered))) >= COMMON_IN_SLICE]]
    if not len(common):
        return shingles, classes, sizes, shingles
    spread = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    none = np.zeros(len(common), np.int64)
    return (
        np.concatenate([np.where(spread, shingles + mixed(classes), shingles), common]),
        np.concatenate([classes, none]),
        np.concatenate([np.where(spread, -sizes, sizes), none.astype(np.int32)]),
        np.concatenate([shingles, common]),
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            sets = shingle_sets(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "class"],
            )


def shared_sets(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Classes that may have a partner, with the shingles they share with any other class.

    ``leading`` holds those among the first shingles, from rare to common, of
    which similar sets must have one in common.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                sets = {_class_of(s): s for s in shingle_sets(piece.column("text")) if len(s)}
                if sets:
                    n = [len(s) for s in sets.values()]
                    shingles = np.concatenate(list(sets.values()))
                    yield _dealt(parts, *_spread(np.repeat(np.array(list(sets), np.int64), n), np.repeat(np.array(n, np.int32), n), shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, sizes, shingles = _entries(list(batches), classes="<i8", sizes="<i4", shingles="<u8")
        if not len(shingles):
            return
        order = np.lexsort((classes, shingles))
        classes, sizes, shingles = classes[order], sizes[order], shingles[order]
        # Each class once per shingle; what only says that a shingle is common is not counted.
        first = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (classes[1:] != classes[:-1])]) & (sizes != 0)
        cuts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        counts = np.where(np.minimum.reduceat(sizes, cuts) <= 0, COMMON, np.add.reduceat(first, cuts, dtype=np.int32))
        counts = np.repeat(counts, np.diff(np.append(cuts, len(shingles)))).astype(np.int32)
        kept = first & (counts > 1)
        if kept.any():
            classes = classes[kept]
            yield _dealt(parts, classes.astype(np.uint64), classes, np.abs(sizes[kept]), shingles[kept], counts[kept])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, sizes, shingles, counts = _entries(list(batches), classes="<i8", sizes="<i4", shingles="<u8", counts="<i4")
        if not len(classes):
            return
        order = np.lexsort((shingles, counts, classes))
        order = order[np.concatenate([[True], (np.diff(shingles[order]) != 0) | (np.diff(classes[order]) != 0)])]
        classes, sizes, shingles = classes[order], sizes[order], shingles[order]
        cuts = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]]))
        rows = []
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(classes)]):
            size = int(sizes[a])
            needed = -(-percent * size // 100)  # a similar set has at least so many of these shingles
            if b - a >= needed:
                lead = (b - a) - needed + 1
                rows.append((int(classes[a]), size, shingles[a:b].tobytes(), shingles[a : a + lead].view(np.int64)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                names=["class", "size", "shingles", "leading"],
            )

    # One part is one partition, so a task holds one part and needs no sort before it.
    dealt = documents.select("text").mapInArrow(deal, DEALT).repartitionById(parts, "part")
    return dealt.mapInArrow(count, DEALT).repartitionById(parts, "part").mapInArrow(gather, SETS)


class PrefixTree:
    """Sets of one family in a prefix tree, and the components that similar sets form.

    The tree is a sorted list of sequences and what neighbours have in common; a
    node is a range of it and is opened when a walk first gets there.
    """

    def __init__(self, sets: list[np.ndarray], sizes: list[int], labels: list[int], percent: int):
        values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        common = int((counts > 1).sum())  # values of one set only come last and are left out
        ranked = [np.sort(x[x < common]) for x in np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1])]
        order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
        self.order, self.percent, self.common = order, percent, common
        self.sequences = [ranked[i] for i in order]
        self.sizes = np.array(sizes, np.int64)[order]
        self.labels = np.unique(np.array(labels, np.int64)[order], return_inverse=True)[1]
        self.shared = np.zeros(len(sets), np.int64)
        for i in range(1, len(sets)):
            a, b = self.sequences[i - 1], self.sequences[i]
            n = min(len(a), len(b))
            differs = a[:n] != b[:n]
            self.shared[i] = differs.argmax() if differs.any() else n
        self.lengths = np.array([len(s) for s in self.sequences], np.int64)
        self.opened: dict[tuple[int, int], tuple] = {}

    def _node(self, low: int, high: int, depth: int) -> tuple:
        """The node's own values, its depth, smallest size, greatest length and children."""
        if (low, high) not in self.opened:
            inner = self.shared[low + 1 : high]
            end = int(inner.min()) if len(inner) else len(self.sequences[low])
            cuts = [low, *(np.flatnonzero(inner == end) + low + 1).tolist(), high] if len(inner) else []
            self.opened[low, high] = (
                self.sequences[low][depth:end], end, int(self.sizes[low:high].min()), int(self.lengths[low:high].max()), list(zip(cuts, cuts[1:])),
            )
        return self.opened[low, high]

    def join(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets, by their place in the input, enough to connect each component."""
        mine = np.zeros(self.common, bool)
        for i, own in enumerate(self.sequences):
            mine[:] = False
            mine[own] = True
            size = int(self.sizes[i])
            walk = [(0, len(self.sequences), 0, 0)]
            while walk:
                low, high, depth, overlap = walk.pop()
                if high <= i + 1 or (self.labels[max(low, i + 1) : high] == self.labels[i]).all():
                    continue
                values, end, smallest, longest, children = self._node(low, high, depth)
                overlap += int(np.count_nonzero(mine[values]))
                left = len(own) - int(np.searchsorted(own, values[-1], side="right")) if len(values) else len(own) - overlap
                best = overlap + min(left, longest - end)
                if (100 + self.percent) * best < self.percent * (size + smallest):
                    continue
                if children:
                    walk += [(a, b, end, overlap) for a, b in children]
                else:
                    yield self.order[i], self.order[low]
                    self.labels[self.labels == self.labels[low]] = self.labels[i]


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each group; ``rows`` has ``group``, ``class``, ``size``, ``shingles`` and ``label``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(sorted_rows, key=lambda row: row["group"]):
            members = list({row["class"]: row for row in members}.values())
            if len(members) > 1:
                sets = [np.frombuffer(row["shingles"], "<u8") for row in members]
                tree = PrefixTree(sets, [row["size"] for row in members], [row["label"] for row in members], percent)
                links = [(members[i]["class"], members[j]["class"]) for i, j in tree.join()]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(walk, LINKS)


def similar_classes(sets: DataFrame, percent: int = SIMILAR_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (``a``, ``b``) that connect the components of similar classes.

    A family larger than a block is compared block by block, then each block
    with the leader of the largest component, and at last all sets outside that
    component with every block.
    """
    leading = sets.select("class", F.explode("leading").alias("shingle"))
    hubs = leading.groupBy("shingle").agg(F.min("class").alias("hub"))
    families = connected_components(leading.join(hubs, "shingle").select(F.col("class").alias("a"), F.col("hub").alias("b")))
    rows = sets.drop("leading").join(families.select(F.col("node").alias("class"), F.col("component").alias("family")), "class")
    blocks = rows.groupBy("family").agg(F.ceil(F.sum(F.length("shingles") / 8) / block_shingles).alias("blocks"))
    rows = written(
        rows.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks"))).withColumn("label", F.col("class")), "families"
    )
    group = F.struct("family", "block").alias("group")
    links = written(_compare(rows.select(group, "class", "size", "shingles", "label"), percent), "links")
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links

    def labelled(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows of large families with their component so far, and each family's largest component."""
        found = connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("found"))
        now = large.join(found, "class", "left").withColumn("label", F.coalesce("found", "class")).drop("found")
        most = now.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
        return now, most

    def spread(chosen: DataFrame, chunk) -> DataFrame:
        """``chosen`` rows once for every block of their family."""
        return chosen.withColumn("chunk", chunk).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))

    columns = ["class", "size", "shingles", "label"]
    now, most = labelled(links)
    leaders = spread(now.join(most, "family").where("class = main"), F.lit(0))
    links = written(links.union(_compare(now.select(group, *columns).union(leaders.select(group, *columns)), percent)), "links")

    now, most = labelled(links)
    apart = now.join(most, "family").where("label <> main")
    chunks = apart.groupBy("family").agg(F.ceil(F.sum(F.length("shingles") / 8) / block_shingles).alias("chunks"))
    outside = spread(apart.join(chunks, "family"), F.pmod(F.xxhash64("class", F.lit(1)), F.col("chunks")))
    inside = now.join(chunks, "family").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    group = F.struct("family", "block", "chunk").alias("group")
    return links.union(_compare(inside.select(group, *columns).union(outside.select(group, *columns)), percent))


def near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the smallest ``doc_id`` among all documents that links of
    similar documents lead to.  Needs ``doc_id`` and ``text``; other columns are
    ignored.  NULL and empty texts have no shingles and are linked with nothing;
    repeated rows are all returned.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    members = written(documents.mapInArrow(_members, MEMBERS), "shingle-classes")
    sets = written(shared_sets(documents, percent), "shared-shingles")
    found = connected_components(similar_classes(sets, percent, block_shingles))
    groups = members.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = groups.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return groups.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
