"""Prefix trie of conversations: which beginnings they share, and how many words that saves.

Conversations are sorted by their turns, so that those with a common beginning are neighbours. An
edge joins each pair of neighbours at the depth to which they agree. Taking the edges from the
deepest up, union-find merges components, and every merge makes a branching node.

Each sorted range of the table grows its own trie. Only prefixes of its first and last conversation
can go on in other ranges. They are contracted to one small forest per range, and the forests are
merged by the same procedure, with one edge across each boundary.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakegate.session import run_folder

DIGEST = 16  # bytes that stand for a turn
NOTHING = sha256().hexdigest()
LONG, INT, TEXT = pa.int64(), pa.int32(), pa.string()
COUNTS = [(name, LONG) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
OPEN_NODE = pa.struct([("up", INT), *((name, LONG) for name in ("depth", "n", "conv", "children", "leaves", "saved", "words")), ("ends", TEXT)])
# What a range writes: finished nodes (conv_id is set), its forest (first is set), and ids of open nodes (ids is set).
STORED = pa.schema(
    [("part", INT), ("conv_id", LONG), ("depth", LONG), ("parent_conv_id", LONG), ("parent_item", INT), *COUNTS, ("ends_sha256", TEXT)]
    + [("item", INT), ("ids", TEXT), ("first", pa.binary()), ("last", pa.binary()), ("forest", pa.list_(OPEN_NODE))]
)
# Nodes of the merged forests, one row for each place in a forest.
MERGED = pa.schema([("node", INT), ("conv_id", LONG), ("depth", LONG), ("parent_conv_id", LONG), *COUNTS, ("ends_sha256", TEXT), ("part", INT), ("item", INT)])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    most = min(len(a), len(b)) // DIGEST
    return bisect_left(range(1, most + 1), True, key=lambda n: a[: n * DIGEST] != b[: n * DIGEST])


class Trie:
    """Nodes that grow from items by merging components of items, the deepest first.

    An item is a node with what is known of it: ``n`` conversations with the smallest ``conv``,
    ``children`` with ``leaves`` and ``saved`` words below them, and the ``words`` of its last text.
    """

    def __init__(self):
        self.depth, self.n, self.conv, self.children = [], [], [], []
        self.leaves, self.saved, self.words = [], [], []
        self.parent, self.same = [], []

    def add(self, depth: int, words: int, n: int = 0, conv: int | None = None, children: int = 0, leaves: int = 0, saved: int = 0) -> int:
        values = (depth, n, conv, children, leaves, saved, words, None, len(self.same))
        for column, value in zip((self.depth, self.n, self.conv, self.children, self.leaves, self.saved, self.words, self.parent, self.same), values, strict=True):
            column.append(value)
        return len(self.same) - 1

    def find(self, node: int) -> int:
        """The node that ``node`` was merged into."""
        while self.same[node] != node:
            self.same[node] = node = self.same[self.same[node]]
        return node

    def _take(self, node: int, other: int) -> None:
        self.n[node] += self.n[other]
        self.conv[node] = self.conv[other] if self.conv[node] is None else min(self.conv[node], self.conv[other])
        self.leaves[node] += self.leaves[other]
        self.saved[node] += self.saved[other]

    def _close(self, node: int) -> None:
        """Nothing joins this node any more."""
        self.leaves[node] = self.leaves[node] if self.children[node] else 1
        self.saved[node] += (self.n[node] - 1) * self.words[node]

    def _hang(self, child: int, parent: int) -> None:
        self._close(child)
        self.parent[child] = parent
        self.children[parent] += 1
        self._take(parent, child)

    def _raise(self, top: int, depth: int, path_words: list[int]) -> int:
        """The node at ``depth`` above a component's top, with all nodes between them."""
        while self.depth[top] > depth:
            above = self.depth[top] - 1
            node = self.add(above, path_words[above - 1] if above else 0)
            self._hang(top, node)
            top = node
        return top

    def grow(self, edges: list[tuple[int, int, int]], path_words: list[list[int]]) -> int:
        """Merge the items along ``edges`` (depth, item, item), which connect them all; returns the root.

        ``path_words`` holds, per item, the words of every text on its path.
        """
        component = list(range(len(self.same)))
        top = list(component)

        def of(item: int) -> int:
            while component[item] != item:
                component[item] = item = component[component[item]]
            return item

        for depth, a, b in sorted(edges, key=lambda edge: -edge[0]):
            one, other = of(a), of(b)
            if self.depth[top[one]] > depth:
                one, other = other, one
            node = self._raise(top[one], depth, path_words[one])
            if self.depth[top[other]] > depth:
                self._hang(self._raise(top[other], depth + 1, path_words[other]), node)
            else:  # both are the same prefix
                self.children[node] += self.children[top[other]]
                self._take(node, top[other])
                self.same[top[other]] = node
            component[other], top[one] = one, node
        root = self._raise(top[of(0)], 0, path_words[of(0)])
        self._close(root)
        return root


def _runs(batches):
    """Distinct paths of a sorted range: path, words, and the ids of its conversations in order."""
    path, words, ids = None, None, []
    for batch in batches:
        for own, own_words, conv in zip(batch["path"].to_pylist(), batch["words"], batch["conv_id"].to_pylist(), strict=True):
            if own != path:
                if ids:
                    yield path, words, ids
                path, words, ids = own, own_words.as_py(), []
            ids.append(conv)
    if ids:
        yield path, words, ids


def _grow_range(batches):
    """What a sorted range writes, see STORED."""
    part, trie, paths, path_words, ends, joined = TaskContext.get().partitionId(), Trie(), [], [], [], {}
    for path, words, ids in _runs(batches):
        item = trie.add(len(words), words[-1] if words else 0, len(ids), ids[0])
        text = ",".join(map(str, ids))
        ends.append(sha256(text.encode()).hexdigest())
        joined = {0: joined.get(0, text), item: text}
        paths.append(path)
        path_words.append(words)
    if not paths:
        return
    items = len(paths)
    trie.grow([(shared_turns(a, b), n, n + 1) for n, (a, b) in enumerate(zip(paths, paths[1:], strict=False))], path_words)

    # Prefixes of the first conversation from the root down, then those that only the last one has.
    place, order = {}, []
    for end in (0, items - 1):
        spine, node = [], trie.find(end)
        while node is not None and node not in place:
            spine.append(node)
            node = None if trie.parent[node] is None else trie.find(trie.parent[node])
        for node in reversed(spine):
            place[node] = len(order)
            order.append(node)
    own_ends = {trie.find(n): digest for n, digest in enumerate(ends)}
    up = lambda node: None if trie.parent[node] is None else trie.find(trie.parent[node])
    forest = []
    for node in order:
        values = {"n": trie.n[node], "children": trie.children[node], "leaves": trie.leaves[node] if trie.children[node] else 0, "saved": trie.saved[node] - (trie.n[node] - 1) * trie.words[node]}
        forest.append({"up": place.get(up(node)), "depth": trie.depth[node], "conv": trie.conv[node], "words": trie.words[node], "ends": own_ends.get(node), **values})
    for node, entry in zip(order, forest, strict=True):  # what is open below a node is counted there
        if entry["up"] is not None:
            above = forest[entry["up"]]
            above["n"], above["children"] = above["n"] - trie.n[node], above["children"] - 1
            above["leaves"], above["saved"] = above["leaves"] - trie.leaves[node], above["saved"] - trie.saved[node]
    for end in joined:
        forest[place[trie.find(end)]]["ends"] = None

    rows = [{"part": part, "first": paths[0], "last": paths[-1], "forest": forest}]
    rows += [{"part": part, "item": place[trie.find(end)], "ids": text} for end, text in joined.items()]
    for node in range(len(trie.same)):
        if trie.same[node] == node and node not in place:
            above = up(node)
            known = {"parent_item": place[above]} if above in place else {"parent_conv_id": trie.conv[above]}
            counts = {"n_convs": trie.n[node], "n_children": trie.children[node], "n_leaves": trie.leaves[node], "saved_tokens": trie.saved[node]}
            rows.append({"part": part, "conv_id": trie.conv[node], "depth": trie.depth[node], **known, **counts, "ends_sha256": own_ends.get(node, NOTHING)})
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows, STORED)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, STORED)


def _merge_forests(batches):
    """Rows of MERGED: every open node with its totals, once per place that it has in a forest."""
    trie, edges, places, ends, last = Trie(), [], [], [], None
    for batch in batches:
        for row in batch.to_pylist():
            base = len(places)
            for item, entry in enumerate(row["forest"]):
                trie.add(entry["depth"], entry["words"], entry["n"], entry["conv"], entry["children"], entry["leaves"], entry["saved"])
                places.append((row["part"], item))
                ends.append(entry["ends"])
                if entry["up"] is not None:
                    edges.append((entry["depth"] - 1, base + entry["up"], base + item))
            if last is not None:
                depth, node = shared_turns(last[0], row["first"]), last[1]
                while trie.depth[node] > depth:  # up the last conversation of the range before
                    node = last[2][node]
                edges.append((depth, node, base + depth))
            above = {base + item: base + entry["up"] for item, entry in enumerate(row["forest"]) if entry["up"] is not None}
            last = (row["last"], len(places) - 1, above)
    if not places:
        return
    trie.grow(edges, [[]] * len(places))
    known = {trie.find(item): digest for item, digest in enumerate(ends) if digest}
    rows = []
    for item, (part, place) in enumerate(places):
        node = trie.find(item)
        above = None if trie.parent[node] is None else trie.conv[trie.find(trie.parent[node])]
        rows.append((node, trie.conv[node], trie.depth[node], above, trie.n[node], trie.children[node], trie.leaves[node], trie.saved[node], known.get(node), part, place))
    yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*rows, strict=True), MERGED, strict=True)], schema=MERGED)


def _digest_ids(batches):
    """SHA-256 of each node's ids, which come in order and in as many parts as ranges hold them."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if own != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], INT), pa.array([d[1] for d in done])], names=["node", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], INT), pa.array([digest.hexdigest()])], names=["node", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    Returns conv_id (the smallest of the conversations that begin so), depth (its number of turns),
    parent_conv_id (conv_id of the beginning one turn shorter, null for the empty one), n_convs,
    n_children, n_leaves (beginnings in its subtree that no conversation goes beyond), saved_tokens
    (words that need not be read again where conversations share them, over its subtree) and
    ends_sha256 (SHA-256 of the ids, in order and joined by commas, of those that end there).

    Needs conv_id, turn, role and text; other columns are ignored. Turns are ordered by ``turn``
    (null first), then role and text; null roles and texts are empty, and repeated rows are turns of
    their own. ``conversations`` may name (conv_id) more conversations, which have no turns. Null ids
    name no conversation and are left out. An empty table gives no rows. Turns are told apart by
    128-bit digests; one conversation's digests, not its texts, are held by one task.
    """
    spark, text = turns.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    own = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), own.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).alias("own")))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    path = F.unhex(F.array_join(F.transform("own", lambda t: t["digest"]), ""))
    chats = chats.select("conv_id", path.alias("path"), F.transform("own", lambda t: t["words"]).alias("words"))

    def written(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    # Equal conversations are told apart by their ids, so that many copies fill many ranges.
    ranges = chats.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    stored = written(ranges.mapInArrow(_grow_range, from_arrow_schema(STORED)), "trie-ranges")
    forests = stored.where("first is not null").select("part", "first", "last", "forest")
    # One row per range, with the turns of two conversations at most.
    merged = written(forests.repartition(1).sortWithinPartitions("part").mapInArrow(_merge_forests, from_arrow_schema(MERGED)), "trie-top")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    places = merged.select("part", F.col("item").alias("parent_item"), F.col("conv_id").alias("above"), "node")
    closed = stored.where("conv_id is not null")
    below = closed.where("parent_item is not null").join(places, ["part", "parent_item"]).withColumn("parent_conv_id", F.col("above"))
    ids = stored.where("ids is not null").select("part", F.col("item").alias("parent_item"), "ids").join(places, ["part", "parent_item"])
    digests = ids.select("node", "part", "ids").repartition("node").sortWithinPartitions("node", "part").mapInArrow(_digest_ids, "node int, digest string")
    top = merged.dropDuplicates(["node"]).join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("digest", "ends_sha256", F.lit(NOTHING)))
    return closed.where("parent_item is null").select(*columns).union(below.select(*columns)).union(top.select(*columns))
