"""Self-join documents on the Jaccard similarity of their word shingle sets.

Exact duplicates are collapsed first, so the *nodes* of the join are the distinct texts. Nodes with
an identical MinHash band share an LSH *bucket*. Their signatures are then compared incrementally,
and a pair is pruned once it is unlikely to reach the threshold (see :mod:`spokehouse.llm.minhash`).
The remaining pairs are verified by computing their exact similarity from the words.

Candidate pairs are never shuffled. Nodes are partitioned into *blocks* of bounded size, and each
task processes *tiles*: the members of one block or of a pair of blocks. A very large cluster of
near-duplicates has a quadratic number of links and takes quadratic work, but that work is spread
over as many tasks as the cluster has tiles.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    xxhash64,
)

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import RaggedArray, run_offsets
from spokehouse.llm.bounded import BloomFilter
from spokehouse.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from spokehouse.llm.texts import DEFAULT_KEEP_COLS, TextBlock, Columns
from spokehouse.operators.components import connected_components
from spokehouse.operators.skew import HOT_KEY_MIN_SHARE, lookup, salted_join
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.parquet import StagingArea, materialize

DEFAULT_SIMILARITY = SimilarityConfig()

NODES_PER_BLOCK = 256
TEXT_BYTES_PER_BLOCK = 1 << 21

# Signatures are much smaller than texts, so blocks within a bucket hold this many times more nodes.
_SIGNATURES_PER_TEXT = 4

# Batch sizes for processing within a task.
_PAIR_BATCH_SIZE = 1 << 16
_BATCH_BYTES = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
    block_size: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Add each document's cluster id (``class_id``) and number of similar documents (``n_links``).

    A cluster is a connected component of the similarity graph. Its id is its lowest ``doc_id``,
    null only if all are null. Exact duplicates and repeated rows are linked to each other, as are
    all texts with no words. ``is_first`` marks the document with the lowest key in each cluster.
    """
    clusters = _compute_clusters(docs, similarity, block_size)
    passthrough_cols = texts.carried(keep, ["class_id", "n_links", "is_first"])
    keyed_docs = docs.select(passthrough_cols, texts.document_key(), _text_digest())
    canonical_key = coalesce("first", "key")
    # Reuse the duplicate counts to find the hot keys without scanning the texts again.
    hot_keys = [
        row.digest
        for row in clusters.orderBy(desc("n_copies")).head(round(1 / HOT_KEY_MIN_SHARE))
    ]
    return salted_join(
        keyed_docs, clusters, "digest", hot_keys, "left", spread_by="key"
    ).select(
        "carried.*",
        canonical_key["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest ``doc_id``, even if it repeats."""
    keyed_docs = docs.select("doc_id", "text", texts.document_key())
    clusters = cluster_near_duplicates(keyed_docs, similarity, keep=["key"])
    canonical_keys = clusters.filter("is_first").select("key")
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    numbered = docs.select(
        texts.document_key(), texts.carried(docs.columns)
    ).withColumn("copy", row_num)
    return (
        numbered.filter(col("copy") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("carried.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    block_size: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return similar pairs of distinct texts: ``doc_id``, ``other_id`` and their exact ``jaccard``.

    Each text is represented by its lowest id, and each pair appears once, with the lower id first.
    """

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in _rebatch_by_tile(batches):
            ids = tiles["key"].field("doc_id")
            left, right, jaccard = _verify_pairs(similarity, tiles)
            yield {"left": ids.take(left), "right": ids.take(right), "jaccard": jaccard}

    with StagingArea() as staging:
        nodes = staging.store(_nodes(docs, similarity), "nodes")
        tiles = _build_candidate_tiles(docs, nodes, similarity, block_size, staging)
        links = texts.map_batches(
            tiles, iter_links, "left long, right long, jaccard double"
        )
        ids = array_sort(array("left", "right"))
        ordered_links = links.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"
        )
        return materialize(ordered_links, "links")


def _text_digest() -> Column:
    return substring(sha2(texts.text_or_empty(), 256), 1, 32).alias("digest")


def _min_document_key(key: str) -> Column:
    return F.min(struct(isnull(f"{key}.doc_id"), key))[key]


def _nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signatures(block: TextBlock) -> Columns:
        return {
            "n_bytes": block.texts.lengths,
            "signature": similarity.sign(block.rows["text"]),
        }

    keyed_docs = docs.select(texts.document_key(), _text_digest(), "text")
    return (
        texts.map_texts(
            keyed_docs,
            compute_signatures,
            "n_bytes long, signature binary",
            ["key", "digest"],
        )
        .groupBy("digest", "n_bytes", "signature")
        .agg(_min_document_key("key").alias("key"), count("*").alias("n_copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``n_links`` and the cluster's canonical key (``first``) for each linked ``digest``."""
    with StagingArea() as staging:
        nodes = staging.store(_nodes(docs, similarity), "nodes")
        tiles = _build_candidate_tiles(docs, nodes, similarity, block_size, staging)
        summarize = partial(_summarize_links, similarity)
        edges = staging.store(
            texts.map_batches(
                tiles, summarize, "node long, linked_to long, n_links long"
            ),
            "linked",
        )
        n_links = coalesce("n_near", lit(0)) + col("n_copies") - 1
        members = (
            nodes.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_near")),
                "node",
                "left",
            )
            .filter(n_links > 0)
            .join(connected_components(edges, "node", "linked_to"), "node", "left")
            .withColumns({"n_links": n_links, "root": coalesce("root", "node")})
            .select("digest", "key", "n_copies", "n_links", "root")
        )
        members = staging.store(members, "members")
        canonical_keys = members.groupBy("root").agg(
            _min_document_key("key").alias("first")
        )
        clusters = lookup(members, canonical_keys, "root", spread_by="digest")
        return materialize(
            clusters.select("digest", "first", "n_copies", "n_links"), "classes"
        )


def _build_candidate_tiles(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    staging: StagingArea,
) -> DataFrame:
    """Replicate each node and its text to every tile in which it has a candidate match."""
    assigned_nodes = staging.store(
        _assign_blocks(nodes, similarity, block_size, staging), "placed"
    )

    n_blocks = ceil(col("size") / (_SIGNATURES_PER_TEXT * block_size))
    own_block = xxhash64("bucket", pmod(xxhash64("node"), n_blocks))
    other_block = xxhash64("bucket", "part")
    bucket_tiles = (
        assigned_nodes.select("node", "home", "signature", inline("buckets"))
        .withColumn("part", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "block": own_block,
                "low": least(own_block, other_block),
                "high": greatest(own_block, other_block),
            }
        )
        .select("low", "high", "block", "node", "home", "signature")
    )
    prefilter = partial(_iter_candidate_members, similarity)
    candidates = texts.map_batches(
        _repartition_by_tile(bucket_tiles), prefilter, "node long, partners array<long>"
    )
    partners = array_distinct(flatten(collect_set("partners"))).alias("partners")
    members = staging.store(
        candidates.groupBy("node").agg(partners).join(assigned_nodes, "node"), "members"
    )

    keyed_docs = docs.select(texts.document_key(), "text")
    key_hash = xxhash64("key")
    candidate_docs = (
        BloomFilter.of(members, key_hash)
        .screen(keyed_docs, key_hash)
        .dropDuplicates(["key"])
    )
    tile_cols = {"low": least("home", "partner"), "high": greatest("home", "partner")}
    return _repartition_by_tile(
        members.join(candidate_docs, "key")
        .withColumn("partner", explode("partners"))
        .withColumns({**tile_cols, "block": col("home"), "text": texts.valid_text()})
        .select("low", "high", "block", "node", "key", "n_copies", "signature", "text")
    )


def _assign_blocks(
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    staging: StagingArea,
) -> DataFrame:
    """Return the nodes that share an LSH bucket, with those ``buckets`` and a ``home`` block.

    Nodes are grouped by the lowest node id in their buckets, and each group is hashed into a few
    blocks. This tends to co-locate similar texts, so each is replicated to few tiles.
    """
    node_buckets = nodes.select(
        "node", explode(similarity.buckets("signature")).alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("mate")
    )
    shared_buckets = staging.store(buckets.filter(col("size") > 1), "buckets")
    colliding_nodes = (
        lookup(node_buckets, shared_buckets, "bucket", spread_by="node")
        .groupBy("node")
        .agg(
            F.min("mate").alias("mate"),
            array_agg(struct("bucket", "size")).alias("buckets"),
        )
        .join(nodes.drop("digest"), "node")
    )
    colliding_nodes = staging.store(colliding_nodes, "social")
    blocks_needed = greatest(
        count("*") / block_size, F.sum("n_bytes") / TEXT_BYTES_PER_BLOCK
    )
    block_counts = colliding_nodes.groupBy("mate").agg(
        ceil(blocks_needed).alias("n_homes")
    )
    home_block = xxhash64("mate", pmod(xxhash64("node"), "n_homes")).alias("home")
    return lookup(colliding_nodes, block_counts, "mate", spread_by="node").select(
        "node", "key", "n_copies", "signature", "buckets", home_block
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    # Set the partition count explicitly: AQE coalesces partitions by byte size, which
    # underestimates the compute cost of a tile.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    tile_cols = ("low", "high")
    return members.repartition(n_partitions, *tile_cols).sortWithinPartitions(
        *tile_cols, "block", "node"
    )


def _tile_offsets(rows: pa.RecordBatch, *extra_cols: str) -> np.ndarray:
    return run_offsets(
        *(rows[name].to_numpy() for name in ("low", "high", *extra_cols))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into small batches aligned to tile boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = _tile_offsets(rows)[:-1]
        split_points = starts[
            run_offsets(starts * (rows.nbytes // len(rows)) // _BATCH_BYTES)[:-1]
        ]
        yield from (
            rows[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = [rows[split_points[-1] :]]
    yield from pending


def _iter_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the row index pairs that survive pruning, as (2, n) arrays in ascending order."""
    rows = np.arange(len(tiles))
    tile_end, block_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (_tile_offsets(tiles), _tile_offsets(tiles, "block"))
    )
    is_single_block = texts.to_numpy_mask(pc.equal(tiles["low"], tiles["high"]))
    first_partner = np.where(is_single_block, rows + 1, block_end)
    n_partners = tile_end - first_partner
    signatures = (
        RaggedArray.from_binary(tiles["signature"])
        .values.view(SIGNATURE_DTYPE)
        .reshape(len(rows), -1)
    )
    for chunk in np.split(
        rows, run_offsets(np.cumsum(n_partners) // _PAIR_BATCH_SIZE)[1:-1]
    ):
        left = np.repeat(chunk, n_partners[chunk])
        right = arrays.concat_ranges(first_partner[chunk], n_partners[chunk])
        yield similarity.prune(signatures, np.stack([left, right]))


def _iter_candidate_members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each node with the home blocks of its candidate matches."""
    for tiles in _rebatch_by_tile(batches):
        node_codes, nodes = arrays.factorize(tiles["node"])
        home_codes, home_blocks = arrays.factorize(tiles["home"])
        packed_pairs = [
            pc.unique(
                (node_codes[pairs] * len(home_blocks) + home_codes[pairs[::-1]]).ravel()
            )
            for pairs in _iter_candidate_pairs(similarity, tiles)
        ]
        node_idx, home_idx = np.divmod(
            np.unique(np.concatenate(packed_pairs)), len(home_blocks)
        )
        node_offsets = run_offsets(node_idx)
        partners = arrays.make_list_array(node_offsets, home_blocks.take(home_idx))
        yield {"node": nodes.take(node_idx[node_offsets[:-1]]), "partners": partners}


def _verify_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index pairs that meet the threshold and their exact Jaccard similarity."""
    left, right = np.concatenate(list(_iter_candidate_pairs(similarity, tiles)), axis=1)
    shingles = similarity.shingle_sets(tiles["text"])
    n_common = np.zeros(len(left), np.int64)
    in_left_set = np.zeros(len(shingles.values), bool)
    left_offsets = run_offsets(left)
    for start, end in zip(left_offsets, left_offsets[1:]):
        partners = right[start:end]
        bounds = shingles.offsets[partners[0] : partners[-1] + 2]
        in_left_set[shingles[left[start]]] = True
        is_common = in_left_set[shingles.values[bounds[0] : bounds[-1]]]
        common_per_row = np.add.reduceat(
            is_common, bounds[:-1] - bounds[0], dtype=np.int32
        )
        n_common[start:end] = common_per_row[partners - partners[0]]
        in_left_set[shingles[left[start]]] = False
    jaccard = n_common / (shingles.lengths[left] + shingles.lengths[right] - n_common)
    is_similar = jaccard >= similarity.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _summarize_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each node's similar-document count and an edge to its component root, per tile."""
    for tiles in _rebatch_by_tile(batches):
        left, right, _ = _verify_pairs(similarity, tiles)
        nodes = tiles["node"].to_numpy()
        n_copies = tiles["n_copies"].to_numpy()
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, np.append(left, right), n_copies[np.append(right, left)])
        has_links = n_links > 0
        roots = _find_component_roots(len(nodes), left, right)
        yield {
            "node": nodes[has_links],
            "linked_to": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
