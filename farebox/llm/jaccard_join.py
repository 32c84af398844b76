"""Groups of documents that share most of their word n-grams, by a prefix-tree join.

Exact: every pair of documents at or above the threshold ends in one group.

1. Each text becomes a set of n-gram hashes.  All sets are ordered alike: first
   the n-grams with a hash below a limit, rarest first, then the others by
   hash.  Two sets over the threshold share one of their first few n-grams.
   Since n-grams of one document alone come first, few documents share any.
2. Documents that share one of them, directly or through others, form a family.
   All links lie within families, so a text travels only if it has one, and once.
3. A family's sets are stored in a prefix tree.  One walk over the tree counts,
   for all members at once, what they share with the path so far, and drops a
   member where the rest of the branch can't bring it to the threshold.

A family too large for one task is dealt out in blocks, and every pair of its
blocks is joined by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.shingles import mix, shingle_set
from farebox.llm.storage import keep, values

#: N-grams of a family that one task holds.
BLOCK_SHINGLES = 2_000_000


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents link when ``100 * shared >= percent * united`` over their
    sets of ``width``-word runs; ``component_id`` is the smallest ``doc_id``
    that links reach.  Equal texts link.  A null text, or one without words,
    has no n-grams and links with nothing; one with fewer words than
    ``width`` has its whole sequence as one n-gram.  Repeated ids keep a row
    each.  Other columns are ignored.  An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    limit = int(min(1.0, 0.015 * (100 - percent)) * (1 << 63))
    sets = keep(documents.mapInArrow(
        lambda batches: _describe(batches, width, percent, limit),
        "doc_id long, n_shingles long, digest binary, node long, needed int, counted int, shingles array<long>",
    ))
    families = keep(connected_components(_shared_beginnings(sets.where("n_shingles > 0"), limit)))
    ids = sets.where("n_shingles > 0").groupBy("digest", "node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"))
    members = keep(ids.join(families, "node").select(F.col("first_id").alias("doc_id"), "size", F.col("component").alias("family")))
    # Links are followed between different sets only; copies take their set's group afterwards.
    groups = connected_components(_join_families(documents, members, width, percent)).withColumnRenamed("node", "first_id")
    named = ids.join(groups, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size and digest, and the n-grams that may come first in its set.

    ``node`` is half of the digest and names the set in the search for
    families.  ``needed`` is how many of the set's first n-grams count, and
    ``counted`` how many n-grams lie below the hash limit.
    """
    for batch in batches:
        rows = []
        for text in values(batch.column(1)):
            shingles = shingle_set(text, width)
            size = len(shingles)
            needed = size + percent * size // -100 + 1 if size else 0
            counted = int(np.searchsorted(shingles, np.uint64(2 * limit)))
            digest = np.array([shingles.sum(), mix(shingles).sum()], np.uint64)
            rows.append((size, digest.tobytes(), int(digest.view(np.int64)[0]), needed, counted, (shingles[: max(needed, counted)] >> np.uint64(1)).view(np.int64)))
        columns = zip(*rows, strict=True) if rows else [()] * 6
        types = pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())
        yield pa.record_batch(
            [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types, strict=True))],
            ["doc_id", "n_shingles", "digest", "node", "needed", "counted", "shingles"],
        )


def _shared_beginnings(sets: DataFrame, limit: int) -> DataFrame:
    """Edges ``(a, b)`` between sets that share an n-gram among the first ones of both."""
    postings = sets.select("node", F.explode("shingles").alias("shingle")).repartition("shingle")
    shared = (
        postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("often"))
        .where("low < high").select("shingle", "often")
    )
    held = postings.join(shared, "shingle").distinct().withColumn("ranked", F.col("shingle") < limit)
    order = Window.partitionBy("node", "ranked")
    lengths = sets.groupBy("node").agg(F.first("needed").alias("needed"), F.first("counted").alias("counted"))
    first = (
        held.withColumn("place", F.row_number().over(order.orderBy("often", "shingle")))
        .withColumn("common", F.count("*").over(order))
        .join(lengths, "node")
        .where(~F.col("ranked") | (F.col("counted") - F.col("common") + F.col("place") <= F.col("needed")))
        .select("node", "shingle")
    )
    return first.select(F.min("node").over(Window.partitionBy("shingle")).alias("a"), F.col("node").alias("b"))


def _join_families(documents: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is similar within each family of ``members(doc_id, size, family)``."""
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "family").join(documents, "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        found = tree_links([shingle_set(text, width) for text in group["text"]], percent)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return dealt.groupBy("family", "low", "high").applyInPandas(join, "a long, b long")


def tree_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of positions in ``sets`` that span every group of similar sets.

    The sets are walked as the branches of a prefix tree: sorted under one
    order, a set shares with the one before it the nodes of their common
    beginning, and the counts kept at its last shared node are used again.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.lexsort((values, -counts))] = np.arange(len(values))
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens = rank[inverse]
    by_token = np.lexsort((owners, tokens))
    holders = np.split(owners[by_token], np.cumsum(np.bincount(tokens))[:-1])
    paths = [np.sort(tokens[end - size : end]) for end, size in zip(np.cumsum(sizes), sizes, strict=True)]

    root = np.arange(len(sets))
    pairs: list[tuple[int, int]] = []
    stack = [(0, np.zeros(len(sets), np.int64))]
    before = np.empty(0, np.int64)
    for own in sorted(range(len(sets)), key=lambda k: paths[k].tolist()):
        path = paths[own]
        least = min(len(path), len(before))
        differs = np.flatnonzero(path[:least] != before[:least])
        common = int(differs[0]) if len(differs) else least
        while stack[-1][0] > common:
            stack.pop()
        depth, shared = stack[-1]
        before = path
        needed = -(-percent * (sizes + sizes[own]) // (100 + percent))
        for end in sorted({common, *range(common + 16, len(path), 64), len(path)}):
            if end > depth:
                shared = shared + np.bincount(np.concatenate([holders[t] for t in path[depth:end]]), minlength=len(sets))
                depth = end
                stack.append((depth, shared))
            open_ = (shared + np.minimum(len(path) - depth, sizes - shared) >= needed) & (root != root[own])
            if not open_.any():
                break
        else:
            for other in np.flatnonzero(open_ & (shared >= needed)):
                if root[other] != root[own]:
                    pairs.append((own, other))
                    root[root == root[other]] = root[own]
    return np.array(pairs, np.int64).reshape(-1, 2)
