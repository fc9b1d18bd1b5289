"""A trie of conversations: one node for each distinct run of opening turns.

Every turn becomes a digest of its role and text, and every conversation the run of its
digests. In sorted order, conversations with a common opening are neighbours. The turns that
neighbours share link them; the links are joined from the deepest up with union-find, and
each join closes the nodes below and makes a node where branches meet.

Each task does so for a range of the sorted runs. Nodes on its first and last run may go on in
other tasks, so they stay open: a task hands them on as two contracted runs that carry what
hangs from them. These are merged like conversations, until one task holds the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import written

DIGEST = 16
#: Turns whose nodes one task holds.
TURNS_PER_TASK = 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

_STATS = pa.struct([("depth", pa.int32()), ("n", pa.int64()), ("low", pa.int64()), ("children", pa.int64()),
                    ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
_FOREST = pa.schema([
    ("name", pa.binary()), ("parent_name", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("run", pa.binary()), ("sizes", pa.list_(pa.int32())), ("stats", pa.list_(_STATS))])
_STATS_SQL = "array<struct<depth:int,n:long,low:long,children:long,leaves:long,saved:long,ends:string>>"
_FOREST_SQL = ("name binary, parent_name binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
               f"n_leaves long, saved_tokens long, ends_sha256 string, run binary, sizes array<int>, stats {_STATS_SQL}")


class Node:
    """What is known of a node: conversations below it, and sums over its finished children."""

    __slots__ = ("n", "low", "children", "leaves", "saved", "ends", "depth", "parent", "same", "name")

    def __init__(self, n=0, low=None, children=0, leaves=0, saved=0, ends=None):
        self.n, self.low, self.children, self.leaves, self.saved, self.ends = n, low, children, leaves, saved, ends
        self.depth = self.parent = self.same = self.name = None

    def hang(self, child: Node) -> None:
        """Count a finished child."""
        self.add(Node(child.n, child.low, 1, child.leaves, child.saved))

    def add(self, other: Node) -> None:
        """Take in what another task or branch knows of the same node."""
        self.n += other.n
        if self.low is None or other.low is not None and other.low < self.low:
            self.low = other.low
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends

    def found(self) -> Node:
        """The node that this one was joined with."""
        node = self
        while node.same is not None:
            node = node.same
        return node


def shared_turns(a: bytes, b: bytes) -> int:
    """Opening turns that two runs of digests have in common."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * DIGEST] == b[:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_names(run: bytes) -> list[bytes]:
    """A digest of each opening of a run, from the empty one on."""
    digest = hashlib.md5()
    names = [digest.digest()]
    for at in range(0, len(run), DIGEST):
        digest.update(run[at:at + DIGEST])
        names.append(digest.digest())
    return names


class Forest:
    """Union-find over sorted, distinct runs; ``whole`` if no other task holds a part of the trie."""

    def __init__(self, runs: list[bytes], sizes: list[list[int]], stats: list[dict[int, Node]], whole: bool, named: bool):
        self.runs, self.sizes, self.chains, self.whole = runs, sizes, stats, whole
        self.names = [prefix_names(r) for r in runs] if named else None
        self.top = [len(r) // DIGEST for r in runs]
        self.link = list(range(len(runs)))
        self.last = list(range(len(runs)))
        self.closed: list[Node] = []
        self.first_open: dict[int, Node] = {}
        self.last_open: dict[int, Node] = {}
        shared = [shared_turns(a, b) for a, b in zip(runs, runs[1:])]
        for at in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            self.join(self.head(at), self.head(at + 1), shared[at])
        if whole:
            self.finish(0, 0)
            self.close(0, 0, self.chains[0].get(0) or Node())
        else:
            self.first_open.update(self.chains[0])

    def head(self, at: int) -> int:
        while self.link[at] != at:
            self.link[at] = at = self.link[self.link[at]]
        return at

    def join(self, a: int, b: int, depth: int) -> None:
        """Two neighbours with ``depth`` turns in common become one, with a node at that depth."""
        self.finish(a, depth)
        self.finish(b, depth)
        own = self.chains[a]
        for at, node in self.chains[b].items():
            if at in own:
                own[at].add(node)
                node.same = own[at]
            else:
                own[at] = node
        self.chains[b] = {}
        self.link[b] = a
        self.last[a] = self.last[b]

    def finish(self, at: int, depth: int) -> None:
        """Close the nodes of ``at`` below ``depth``, or set them aside if they go on elsewhere."""
        chain = self.chains[at]
        edge = None if self.whole else self.first_open if at == 0 else self.last_open if self.last[at] == len(self.runs) - 1 else None
        if edge is not None:
            for d in [d for d in chain if d > depth]:
                edge[d] = chain.pop(d)
        else:
            for d in range(self.top[at], depth, -1):
                node = chain.pop(d)
                self.close(at, d, node)
                above = chain.get(d - 1)
                if above is None:
                    above = chain[d - 1] = Node()
                above.hang(node)
                node.parent = above
        self.top[at] = depth

    def close(self, at: int, depth: int, node: Node) -> None:
        if not node.children:
            node.leaves = 1
        if depth:
            node.saved += (node.n - 1) * self.sizes[at][depth - 1]
        node.depth = depth
        node.name = self.names[at][depth] if self.names else None
        self.closed.append(node)

    def open_runs(self) -> list[tuple[bytes, list[int], dict[int, Node]]]:
        """The first and the last run with their open nodes, for the task that goes on with them."""
        if self.whole:
            return []
        ends = [(0, self.first_open), (-1, self.last_open)][:len(self.runs)]
        for at, nodes in ends:
            names = prefix_names(self.runs[at])
            for depth, node in nodes.items():
                node.name = names[depth]
        return [(self.runs[at], self.sizes[at], nodes) for at, nodes in ends]

    def rows(self) -> pa.RecordBatch:
        """Closed nodes and open runs. Where a parent is open, the row names it instead."""
        runs = self.open_runs()
        parents = [None if node.parent is None else node.parent.found() for node in self.closed]
        done = [p is not None and p.depth is not None for p in parents]
        blank, more = [None] * len(runs), [None] * len(self.closed)
        stats = [[{"depth": d, "n": x.n, "low": x.low, "children": x.children, "leaves": x.leaves, "saved": x.saved, "ends": x.ends}
                  for d, x in nodes.items()] for _, _, nodes in runs]
        columns = [
            [x.name for x in self.closed] + blank,
            [None if p is None or ok else p.name for p, ok in zip(parents, done)] + blank,
            [x.low for x in self.closed] + blank, [x.depth for x in self.closed] + blank,
            [p.low if ok else None for p, ok in zip(parents, done)] + blank,
            *([getattr(x, key) for x in self.closed] + blank for key in ("n", "children", "leaves", "saved")),
            [x.ends or NO_ENDS for x in self.closed] + blank,
            more + [r for r, _, _ in runs], more + [s for _, s, _ in runs], more + stats]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _FOREST)], schema=_FOREST)


def _grow(whole: bool, named: bool):
    """A forest from all runs of a task, which come in sorted order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, sizes, stats = [], [], []
        for batch in batches:
            runs += batch.column("run").to_pylist()
            sizes += batch.column("sizes").to_pylist()
            stats += [{s.pop("depth"): Node(**s) for s in row} for row in batch.column("stats").to_pylist()]
        if runs:
            yield Forest(runs, sizes, stats, whole, named).rows()
    return run


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and hash the sorted ids of each run of equal names, however long it is."""
    name, digest, n, low, rows = None, None, 0, None, []
    for batch in batches:
        for own, conv in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()):
            if own != name:
                if n:
                    rows.append({"name": name, "n": n, "low": low, "ends": digest.hexdigest()})
                name, digest, n, low = own, hashlib.sha256(str(conv).encode()), 1, conv
            else:
                digest.update(b",%d" % conv)
                n += 1
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ENDS)
            rows = []
    if n:
        yield pa.RecordBatch.from_pylist([{"name": name, "n": n, "low": low, "ends": digest.hexdigest()}], _ENDS)


_ENDS = pa.schema([("name", pa.binary()), ("n", pa.int64()), ("low", pa.int64()), ("ends", pa.string())])


def _distinct_runs(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """run, sizes and stats of each distinct conversation, with the ids that it belongs to."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.select("conv_id", F.struct("turn", F.md5(F.concat(F.md5(role), text)).alias("code"), F.char_length(text).alias("size")).alias("t"))
    runs = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.code", "")).alias("run"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
        runs = runs.unionByName(silent.select("conv_id", F.lit(b"").alias("run"), F.array().cast("array<int>").alias("sizes")))
    runs = written(runs.withColumn("name", F.unhex(F.md5("run"))), "conversation-runs")
    # Ids alone are sorted, so a conversation with many copies moves a few bytes for each.
    ends = (runs.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
            .mapInArrow(_ends, "name binary, n long, low long, ends string"))
    own = F.struct((F.length("run") / DIGEST).cast("int").alias("depth"), "n", "low", F.lit(0).cast("long").alias("children"),
                   F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), "ends")
    return runs.drop("conv_id").dropDuplicates(["name"]).join(ends, "name").select("run", "sizes", F.array(own).cast(_STATS_SQL).alias("stats"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row for each distinct run of opening turns (role, text), from the empty one at depth 0.

    ``turns`` has conv_id (long), turn, role and text; ``conversations`` may list further conv_id
    without turns. Returns, for each node: conv_id (smallest member; members are the
    conversations that open this way), depth, parent_conv_id (the parent node's conv_id, null for
    the root), n_convs (members), n_children, n_leaves (nodes without children in the subtree, itself
    included), saved_tokens (characters that a cache of openings saves in the subtree: each node's
    last text for every member but one) and ends_sha256 (SHA-256 of the comma-joined ids, ascending,
    of members that end here).

    Turns are ordered by ``turn``, null first; turns with equal numbers, repeated rows included, by a
    digest of role and text. Null roles and texts are empty. Turns without conv_id are left out. Other
    columns are ignored. No conversations at all give an empty table. A task holds whole
    conversations, as 20 bytes for each turn, whatever the length of its text.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    conversations = None if conversations is None else conversations.select("conv_id")
    runs = written(_distinct_runs(turns, conversations), "distinct-runs")
    volume, count = runs.agg(F.sum(F.size("sizes") + 1), F.count("*")).first()
    tasks = 1 + (volume or 0) // turns_per_task
    if count:
        tasks = max(tasks, min(runs.sparkSession.sparkContext.defaultParallelism, count // 1000))
    levels = []
    while True:
        whole = tasks <= 1
        ordered = runs.coalesce(1) if whole else runs.repartitionByRange(tasks, "run")
        forest = written(ordered.sortWithinPartitions("run").mapInArrow(_grow(whole, bool(levels)), _FOREST_SQL), "forest")
        levels.append(forest.filter("run is null").drop("run", "sizes", "stats"))
        if whole:
            break
        runs = forest.filter("run is not null").select("run", "sizes", "stats")
        # Each task left two runs at most, so half as many tasks hold few runs each.
        tasks = min(tasks // 2, 1 + runs.agg(F.sum(F.size("sizes") + 1)).first()[0] // turns_per_task)
    nodes = levels[0]
    if len(levels) > 1:
        upper = levels[1]
        for level in levels[2:]:
            upper = upper.unionByName(level)
        everything = nodes.unionByName(upper)
        parents = upper.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("found"))
        open_parent = F.col("parent_name").isNotNull()
        nodes = everything.filter(~open_parent).unionByName(
            everything.filter(open_parent).join(parents, "parent_name").withColumn("parent_conv_id", F.col("found")).drop("found"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
