"""Near-duplicate documents by SimHash, found with BK-trees.

A document's 64-bit fingerprint holds, bit by bit, what most of its word
shingles' hashes say, so similar texts differ in few bits. Fingerprints within a
small distance are found with BK-trees, whose children are keyed by their
distance to the parent: a search follows only the edges within the radius.

One tree over everything would have to visit most of its nodes for random
fingerprints, so the trees are built per shard. Two fingerprints that differ in
at most r bits agree in one of r + 1 bit blocks, and each block value is a
shard of its own. Trees and searches meet through a shuffle instead of a
broadcast, because the trees of a large corpus together have no bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.session import materialize, read_table, run_dir

_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and spaces only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(len(words) - shingle + 1, 1)
    first, last = starts[:count], ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _BLOCK):
        spans = zip(first[at : at + _BLOCK].tolist(), last[at : at + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, *keep: str) -> DataFrame:
    """(doc_id, the columns ``keep``, fingerprint) per row of ``docs``."""

    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", *keep, simhash("text").alias("fingerprint"))


def tree_links(points: list[int], nodes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all ``points`` within ``radius`` bits of each other, one fewer than each group has members.

    Every point first searches the BK-tree of those before it, then joins it.
    """
    children: dict[int, dict[int, int]] = {}
    group = {p: p for p in points}
    node_of = dict(zip(points, nodes))
    links = []

    def root(p: int) -> int:
        while group[p] != p:
            group[p] = p = group[group[p]]
        return p

    for point in group:
        stack = [next(iter(children))] if children else []
        while stack:
            other = stack.pop()
            distance = (point ^ other).bit_count()
            if distance <= radius and root(point) != root(other):
                links.append((node_of[point], node_of[other]))
                group[root(point)] = root(other)
            stack += [c for d, c in children[other].items() if abs(d - distance) <= radius]
        if children:
            at = next(iter(children))
            while (nearer := children[at].get(distance := (point ^ at).bit_count())) is not None:
                at = nearer
            children[at][distance] = point
        children[point] = {}
    return links


def _masks(bits: int) -> list[int]:
    """All 64-bit patterns with at most ``bits`` ones, as signed numbers."""
    patterns = [sum(1 << b for b in chosen) for k in range(bits + 1) for chosen in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in patterns]


def _shards(points: DataFrame, radius: int, most: int) -> DataFrame:
    """Shards (points, nodes) such that any two fingerprints within ``radius`` bits share one.

    A block value shared by more than ``most`` fingerprints, as in a large
    group of near copies, is dealt out again by the patterns halfway: two
    fingerprints within the radius are both within half of it of some pattern,
    and few fingerprints are that near to any one pattern.
    """
    folder = run_dir(points.sparkSession, "shards")
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1) if high - low < 64 else F.lit(-1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    keyed = points.select("fingerprint", "node", F.explode(F.array(*blocks)).alias("key"))
    shared = materialize(keyed.groupBy(F.col("key").alias("_key")).count().where("count > 1"), f"{folder}/sizes")
    inside = materialize(keyed.join(shared, F.col("key") == F.col("_key")).drop("_key"), f"{folder}/shared")
    halfway = inside.where(F.col("count") > most).select("fingerprint", "node").distinct().select(
        "fingerprint", "node", F.explode(F.array(*map(F.lit, _masks((radius + 1) // 2)))).alias("mask")
    )
    member = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    return inside.where(F.col("count") <= most).groupBy("key").agg(member).select("members").unionByName(
        halfway.groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask"))).agg(member).select("members").where(F.size("members") > 1)
    )


def near_links(points: DataFrame, radius: int, most: int = 2000) -> DataFrame:
    """Links (a, b) that join the nodes of all fingerprints within ``radius`` bits of each other.

    ``points`` has distinct fingerprints with their node. Links are enough to
    connect every group; they are not all of its pairs.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for points, nodes in zip(batch["points"], batch["nodes"]):
                found += tree_links(np.asarray(points, dtype="int64").view("uint64").tolist(), list(nodes), radius)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    shards = _shards(points, radius, most)
    columns = shards.select(F.col("members.fingerprint").alias("points"), F.col("members.node").alias("nodes"))
    return columns.mapInPandas(search, "a bigint, b bigint")


def _with_first(marked: DataFrame, key: Column, radius: int) -> DataFrame:
    """``marked`` (doc_id, fingerprint) with ``first``, the smallest ``key`` in the group of each row.

    Groups are joined by fingerprint, never by id, so an id that stands on
    different texts does not link them. Rows without an id have no group.
    """
    folder = run_dir(marked.sparkSession, "simhash-groups")
    points = marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min(key).alias("least"))
    points = materialize(points, f"{folder}/points")
    links = near_links(points.select("fingerprint", F.col("fingerprint").alias("node")), radius)
    linked = connected_components(links).join(points, F.col("node") == F.col("fingerprint")).select("node", "component", "least")
    linked = materialize(linked, f"{folder}/linked")
    # Stored, so that Spark can split a component with very many fingerprints.
    heads = materialize(linked.groupBy(F.col("component").alias("_component")).agg(F.min("least").alias("head")), f"{folder}/heads")
    named = linked.join(heads, F.col("component") == F.col("_component")).select("node", "head")
    groups = points.join(named, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("head", "least").alias("first")
    )
    groups = materialize(groups, f"{folder}/groups")
    same = (F.col("fingerprint") == F.col("_print")) & F.col("doc_id").isNotNull()
    return marked.join(groups, same, "left").drop("_print")


def near_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links, per row of ``docs``.

    Case is ignored for A to Z. A text shorter than a shingle is one shingle;
    null texts and texts without words have fingerprint 0 and are linked like
    any other. Rows without an id stay alone, with a null component. Other
    columns are ignored, and an empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle), run_dir(docs.sparkSession, "fingerprints"))
    return _with_first(marked, F.col("doc_id"), radius).withColumnRenamed("first", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with one row of every group, one with its smallest doc_id, and all rows without an id."""
    folder = run_dir(docs.sparkSession, "near-copies")
    # Ids may repeat, so rows get a number of their own; it is stored with them, as another reading could number them anew.
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    rows = materialize(docs.select(whole, F.monotonically_increasing_id().alias("row")), f"{folder}/rows")
    marked = materialize(fingerprints(rows.select("doc.doc_id", "doc.text", "row"), shingle, "row"), f"{folder}/fingerprints")
    copies = _with_first(marked, F.struct("doc_id", "row"), radius).where("row <> first.row").select(F.col("row").alias("_copy"))
    copies = materialize(copies, f"{folder}/copies")
    return rows.join(copies, F.col("row") == F.col("_copy"), "left_anti").select("doc.*")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``folder``: 3-word shingles, up to 2 bits apart."""
    groups = near_groups(read_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
