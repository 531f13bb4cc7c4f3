"""The tree of shared conversation beginnings: who starts alike, how far, and what sharing saves.

A node is a distinct sequence of first turns. Workers insert conversations into z-fast
tries: runs of turns without a branch are one compacted node, found in a hash table by its
handle, the depth within the run that the highest power of two divides. Binary search over
such depths finds where a conversation leaves the trie in as many look-ups as its length has
binary digits. A trie holds each beginning once, however many conversations share it, so it
is also what shrinks the data before the shuffle: its runs are expanded into one row per
depth, and rows of equal nodes from all tries are summed. A turn's place is known by the
chained digest of all turns up to it; texts themselves are not shuffled here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import run_dir

ROOT = bytes(16)  # the place before any turn
TRIE_TURNS = 500_000  # turns in a worker's trie before it is emptied into the shuffle
WORD = r"[^\x20\x09-\x0D]+"


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class Node:
    """A run of turns without a branch: depths above ``low`` up to ``high`` of ``path``."""

    __slots__ = ("path", "words", "low", "high", "parent", "children", "members", "smallest")

    def __init__(self, path: list[bytes], words: list[int], low: int, high: int, parent: Node | None):
        self.path, self.words, self.low, self.high, self.parent = path, words, low, high, parent
        self.children: dict[bytes, Node] = {}
        self.members, self.smallest = 0, None

    def add(self, members: int, smallest: int) -> None:
        self.members += members
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


class ZFastTrie:
    """Paths that begin at one place; ``path[k]`` is the digest of the place ``k`` turns on."""

    def __init__(self, place: bytes):
        self.root = Node([place], [0], 0, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.nodes = [self.root]

    def _handle(self, node: Node) -> bytes:
        return node.path[fattest(node.low, node.high)]

    def exit_node(self, path: list[bytes]) -> Node:
        """The node in whose run ``path`` ends or leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.high
        if node.high < len(path) - 1 and node.path[node.high] == path[node.high]:
            return node.children.get(path[node.high + 1], node)  # may leave the child's run before its handle
        return node

    def insert(self, path: list[bytes], words: list[int], members: int, smallest: int) -> None:
        """Add ``members`` equal paths, the smallest of their ids being ``smallest``."""
        node = self.exit_node(path)
        shared, limit = node.low, min(node.high, len(path) - 1)
        while shared < limit:  # the last common depth
            middle = (shared + limit + 1) // 2
            if node.path[middle] == path[middle]:
                shared = middle
            else:
                limit = middle - 1
        if shared < node.high:
            node = self._split(node, shared)
        if shared < len(path) - 1:
            leaf = Node(path, words, shared, len(path) - 1, node)
            node.children[path[shared + 1]] = leaf
            self.handles[self._handle(leaf)] = leaf
            self.nodes.append(leaf)
            node = leaf
        node.add(members, smallest)

    def _split(self, node: Node, depth: int) -> Node:
        """Cut a run in two; the new upper part is returned."""
        upper = Node(node.path, node.words, node.low, depth, node.parent)
        node.parent.children[node.path[node.low + 1]] = upper
        del self.handles[self._handle(node)]
        node.low, node.parent = depth, upper
        upper.children[node.path[depth + 1]] = node
        for own in (upper, node):
            self.handles[self._handle(own)] = own
        self.nodes.append(upper)
        return upper

    def expanded(self, start: int) -> Iterator[tuple]:
        """A row per depth: place, the place before, depth, members, smallest member, words of the last turn."""
        for node in sorted(self.nodes, key=lambda n: n.high, reverse=True):
            if node.parent is not None:
                node.parent.add(node.members, node.smallest)
            for k in range(node.low + 1, node.high + 1):
                yield node.path[k], node.path[k - 1], start + k, node.members, node.smallest, node.words[k]
        if start == 0 and self.root.members:
            yield ROOT, None, 0, self.root.members, self.root.smallest, 0


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chain the digests of sorted turns. A conversation that crosses a batch goes on in a
    further row, from the place that it had reached, if it has further turns. Rows without a
    turn come last of a conversation's, so that only its first row begins at the root."""
    conversation, place, depth = None, ROOT, 0
    for batch in batches:
        out = []
        for own, turns in batch.groupby("conv_id", sort=False):
            begins = own != conversation
            if begins:
                conversation, place, depth = own, ROOT, 0
            path, words = [place], [0]
            for digest, n in zip(turns["digest"], turns["words"]):
                if digest is not None:
                    place = hashlib.blake2b(place + digest, digest_size=16).digest()
                    path.append(place)
                    words.append(int(n))
            if begins or len(path) > 1:
                out.append((own, depth, path, words))
            depth += len(path) - 1
        yield pd.DataFrame(out, columns=["conv_id", "start", "path", "words"])


def _tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Insert paths batch by batch, equal ones together; expand the tries when they are full."""
    tries: dict[tuple[int, bytes], ZFastTrie] = {}
    size = 0

    def emptied() -> pd.DataFrame:
        rows = [row for (start, _), trie in tries.items() for row in trie.expanded(start)]
        return pd.DataFrame(rows, columns=["place", "before", "depth", "members", "smallest", "words"])

    for batch in batches:
        equal: dict[tuple, list] = {}
        for conv, start, path, words in zip(batch["conv_id"], batch["start"], batch["path"], batch["words"]):
            path = list(path)
            known = equal.setdefault((start, path[0], path[-1]), [path, words.tolist(), 0, conv])
            known[2:] = known[2] + 1, min(known[3], conv)
        for (start, place, _), (path, words, members, smallest) in equal.items():
            tries.setdefault((start, place), ZFastTrie(place)).insert(path, words, members, smallest)
            size += len(path)
        if size > TRIE_TURNS:
            yield emptied()
            tries, size = {}, 0
    if tries:
        yield emptied()


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each place's sorted ids, joined by commas, read as a stream."""
    place, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for own, rows in batch.groupby("place", sort=False):
            text = ",".join(map(str, rows["conv_id"]))
            if own == place:
                digest.update(f",{text}".encode())
                continue
            if place is not None:
                out.append((place, digest.hexdigest()))
            place, digest = own, hashlib.sha256(text.encode())
        yield pd.DataFrame(out, columns=["place", "ends_sha256"])
    if place is not None:
        yield pd.DataFrame({"place": [place], "ends_sha256": [digest.hexdigest()]})


def _turn_digest() -> Column:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns a row per node: ``conv_id``, its smallest member; ``depth``, its number of turns;
    ``parent_conv_id``, null for the root; ``n_convs`` members; ``n_children``; ``n_leaves``,
    nodes without children in its subtree; ``saved_tokens``, the words that need not be read
    again if each shared turn of the subtree is read once; ``ends_sha256``, the SHA-256 of the
    sorted ids of the conversations that end here, joined by commas.

    Turns go by ``turn``, null first, and at equal ``turn`` by a digest of role and text. A null
    role or text is empty. Rows without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` adds the ids of conversations that may have no turn; they end at the root.
    Without any conversation there is no node. Other columns are not read.

    Each conversation is chained in order by one task, in bounded memory. Paths and nodes are
    stored in the shared folder, as several joins read them.
    """
    spark, root = turns.sparkSession, run_dir(turns.sparkSession, "prefixes")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", _turn_digest().alias("digest"),
                        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    (rows.where(F.col("conv_id").isNotNull()).repartition("conv_id")
     .sortWithinPartitions("conv_id", F.col("digest").isNull(), F.col("turn").asc_nulls_first(), "digest")
     .mapInPandas(_paths, "conv_id long, start long, path array<binary>, words array<int>")
     .write.parquet(f"{root}/paths"))
    paths = spark.read.schema("conv_id long, start long, path array<binary>, words array<int>").parquet(f"{root}/paths")
    (paths.mapInPandas(_tries, "place binary, before binary, depth long, members long, smallest long, words long")
     .groupBy("place").agg(F.min("before").alias("before"), F.min("depth").alias("depth"), F.sum("members").alias("n_convs"),
                           F.min("smallest").alias("conv_id"), F.min("words").alias("words"))
     .write.parquet(f"{root}/nodes"))
    nodes = spark.read.schema("place binary, before binary, depth long, n_convs long, conv_id long, words long").parquet(f"{root}/nodes")
    return _described(nodes, paths)


def _described(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add parents, children and the sums over subtrees.

    A node belongs to its smallest member, so each conversation owns a run at the end of its
    path. A subtree's sum is that of the owned run from the node on, and of the whole runs that
    other conversations own below the node; each of those passes through the node.
    """
    children = nodes.where(F.col("before").isNotNull()).groupBy(F.col("before").alias("place")).agg(F.count("*").alias("n_children"))
    own = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    weighed = (nodes.join(children, "place", "left").fillna(0, ["n_children"])
               .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("words")).over(own))
               .withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(own)))
    runs = (weighed.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("saved").alias("saved"), F.max("leaves").alias("leaves"))
            .where((F.col("top") > 0) & (F.col("saved") + F.col("leaves") > 0)))
    above = (paths.join(runs, "conv_id")
             # A further row begins with the place at which the row before it stopped.
             .withColumn("skip", (F.col("start") > 0).cast("long"))
             .withColumn("n", F.least(F.size("path").cast("long"), F.col("top") - F.col("start")) - F.col("skip")).where("n > 0")
             .select(F.explode(F.slice("path", F.col("skip").cast("int") + 1, F.col("n").cast("int"))).alias("place"), "saved", "leaves")
             .groupBy("place").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves")))
    last = F.max(F.struct((F.col("start") + F.size("path")).alias("end"), F.element_at("path", -1).alias("place")))
    ends = (paths.groupBy("conv_id").agg(last.alias("last")).select("last.place", "conv_id")
            .repartition("place").sortWithinPartitions("place", "conv_id")
            .mapInPandas(_id_digests, "place binary, ends_sha256 string"))
    parents = nodes.select(F.col("place").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    return (weighed.join(above, "place", "left").join(ends, "place", "left").join(parents, "before", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
