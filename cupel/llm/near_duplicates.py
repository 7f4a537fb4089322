"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Identical texts are deduplicated into one *node*, so exact copies never form candidate pairs.
2. Nodes that match on a signature band share a *bucket*, which is split into *blocks* of bounded
   size. The bucket's lowest node is replicated to every block to connect near duplicates across
   blocks.
3. Within a block, signatures are compared batch by batch and unlikely pairs are pruned. Texts are
   fetched only for the remaining candidates, which are verified on their full shingle sets.
4. Pairs that span the blocks of an oversized bucket are compared the same way, two blocks at a
   time, unless step 3 already connected them. A large group of near duplicates therefore takes
   linear time, and no bucket is truncated.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm import tiles
from cupel.llm.batches import encode_utf8, slice_texts_by_size
from cupel.llm.frames import BloomKeyFilter, whole_text
from cupel.llm.minhash import MinHash
from cupel.operators.components import connected_components
from cupel.operators.joins import join_dimension
from cupel.operators.ranking import top_per_key
from cupel.operators.shapes import record
from cupel.sources.scratch import materialize

# A text occupies one block slot per this many shingles, which bounds the memory used by a tile.
_SHINGLES_PER_SLOT = 2048
_BLOCK_SIZE = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash | None = None,
    *,
    block_size: int = _BLOCK_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ID, ``digest``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their Jaccard similarity meets the ``minhash`` threshold, by default 0.8
    on five-word shingles. Each connected component is identified by its lowest document ID, and
    that document is kept.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Rows with a
    null ID are excluded from matching: they have no component and are kept. Duplicate rows all get
    the same result. Rows with the same ID but different texts are evaluated separately. No other
    columns are read. Empty input returns no rows.
    """
    doc_digests, components = _find_components(
        docs, minhash or MinHash(), block_size, doc_id, text
    )
    component_id = F.expr("if(id IS NULL, NULL, coalesce(least_id, id))")
    return join_dimension(doc_digests, components, ["digest"]).select(
        F.col("id").alias(doc_id),
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with their columns unchanged.

    Rows with the same ID and text are deduplicated to one. Rows without duplicates skip the
    shuffle.
    """
    doc_digests, components = _find_components(
        docs, minhash or MinHash(), _BLOCK_SIZE, doc_id, text
    )
    row_counts = (
        doc_digests.filter("id IS NOT NULL").groupBy(*doc_digests.columns).count()
    )
    # Include the ID in the join key so that many copies of one text do not cause skew.
    canonical_docs = components.selectExpr(
        "least_id AS id", "digest", "true AS is_first"
    )
    flagged = row_counts.join(canonical_docs, ["id", "digest"], "left").selectExpr(
        "id", "digest", "count", "n_shingles = 0 OR is_first IS NOT NULL AS kept"
    )
    duplicates = materialize(flagged.filter("NOT kept OR count > 1"))
    wrapped = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.struct("*").alias("row")
    )
    candidates, passthrough = BloomKeyFilter(duplicates, "id").split(
        wrapped, F.col("id")
    )
    keyed = candidates.select("*", _text_digest(whole_text(f"row.{text}")))
    deduplicated = top_per_key(
        keyed, ["id", "digest"], [F.xxhash64(F.to_json("row"))], 1
    )
    retained = deduplicated.join(
        duplicates.filter("NOT kept"), ["id", "digest"], "left_anti"
    )
    return passthrough.select("row.*").union(retained.select("row.*"))


def _find_components(
    docs: DataFrame, minhash: MinHash, block_size: int, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row ``id``, ``digest`` and ``n_shingles``, and a digest-to-``least_id`` lookup."""
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), whole_text(text).alias("text")
    )
    sketches = texts.select(
        "id", _text_digest(F.col("text")), _compute_signature(minhash).alias("sketch")
    )
    signatures = materialize(sketches.select("id", "digest", "sketch.*"))
    distinct_docs = top_per_key(
        signatures.filter("id IS NOT NULL AND n_shingles > 0"), ["digest"], ["id"], 1
    )
    nodes = materialize(
        distinct_docs.drop("row_no").withColumn("node", F.monotonically_increasing_id())
    )

    bucket_members = _assign_lsh_buckets(nodes, minhash, block_size)
    edges = _find_duplicate_edges(
        _build_intra_block_tiles(bucket_members), nodes, texts, minhash
    )
    roots = connected_components(edges, "one", "other")
    oversized = bucket_members.filter("blocks > 1")
    if not oversized.isEmpty():
        edges = _find_duplicate_edges(
            _build_cross_block_tiles(oversized, roots, block_size),
            nodes,
            texts,
            minhash,
        )
        if not edges.isEmpty():
            roots = connected_components(edges.union(roots), "one", "other")

    nodes_with_roots = _with_component_root(nodes.select("digest", "id", "node"), roots)
    components = nodes_with_roots.selectExpr(
        "digest", "coalesce(root.id, id) AS least_id"
    )
    return signatures.drop("signature"), components


def _text_digest(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32))).alias("digest")


def _compute_signature(minhash: MinHash) -> Column:
    @F.arrow_udf("n_shingles long, signature binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        shingle_counts, signatures = [], []
        for chunk in slice_texts_by_size(texts):
            shingle_sets = [
                minhash.shingles(text) for text in encode_utf8(texts[chunk])
            ]
            shingle_counts += map(len, shingle_sets)
            signatures += map(bytes, minhash.signatures(shingle_sets))
        fields = [
            pa.array(shingle_counts, pa.int64()),
            pa.array(signatures, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "signature"])

    return signature_udf("text")


def _assign_lsh_buckets(
    nodes: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return one row per node and band, excluding singleton buckets."""
    band_bytes = minhash.band_bytes
    banded = nodes.select(
        "*", F.explode(F.expr(f"sequence(0, {minhash.bands - 1})")).alias("band")
    )
    entries = banded.selectExpr(
        "node",
        "band",
        f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS places",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    # Nearly all buckets are singletons, so count on the bucket key alone to keep the shuffle small.
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    entries = materialize(
        BloomKeyFilter(shared_buckets, "bucket").split(entries, F.col("bucket"))[0]
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("node").alias("leader"),
            F.count("*").alias("n"),
            F.sum("places").alias("load"),
        )
        .filter("n > 1")
        .select(
            "bucket", "leader", _num_blocks(F.col("load"), block_size).alias("blocks")
        )
    )
    return materialize(
        join_dimension(entries, materialize(buckets), ["bucket"], "inner")
    )


def _build_intra_block_tiles(bucket_members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's leader to every block."""
    assigned_block = F.array(_assign_block(F.col("blocks")))
    block_ids = F.when(
        F.expr("node = leader"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(assigned_block)
    block_members = bucket_members.withColumn("block", F.explode(block_ids))
    return block_members.selectExpr(
        "*", "block AS low", "block AS high", "node AS label"
    )


def _build_cross_block_tiles(
    bucket_members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component."""
    labelled = _with_component_root(bucket_members, roots).withColumn(
        "label", F.coalesce("root.node", "node")
    )
    labelled = materialize(labelled.drop("root"))
    component_sizes = labelled.groupBy("bucket", "label").agg(
        F.sum("places").alias("load")
    )
    block_plans = component_sizes.groupBy("bucket").agg(
        F.max_by("label", F.struct("load", "label")).alias("main"),
        _num_blocks(F.max("load"), block_size).alias("inner"),
        _num_blocks(F.sum("load") - F.max("load"), block_size).alias("outer"),
    )
    is_main = F.expr("label = main")
    main_blocks = F.col("inner")
    other_blocks = F.col("outer")
    block = F.when(is_main, other_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        join_dimension(
            labelled,
            materialize(block_plans.filter(other_blocks > 0)),
            ["bucket"],
            "inner",
        )
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("met"))
        .selectExpr("*", "least(block, met) AS low", "greatest(block, met) AS high")
    )


def _find_duplicate_edges(
    tile_rows: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prune each tile's pairs by signature, then verify the remaining candidates on full text."""
    tile_rows = tile_rows.select(*tiles.TILE_KEYS, "block", "band", "node", "label")
    with_signatures = join_dimension(
        tile_rows, nodes.select("node", "signature"), ["node"], "inner"
    )
    candidates = materialize(
        with_signatures.repartition(*tiles.TILE_KEYS)
        .sortWithinPartitions(*tiles.TILE_KEYS, "block", "node")
        .mapInArrow(
            lambda batches: tiles.screen_candidates(batches, minhash),
            tiles.CANDIDATE_SCHEMA,
        )
    )
    candidate_nodes = nodes.select("node", "id", "digest").join(
        candidates.select("node").distinct(), "node"
    )
    candidate_nodes = materialize(candidate_nodes)
    prefiltered, _ = BloomKeyFilter(candidate_nodes, "id").split(texts, F.col("id"))
    deduplicated = top_per_key(
        prefiltered.select("*", _text_digest(F.col("text"))),
        ["id", "digest"],
        ["id"],
        1,
    )
    candidate_texts = deduplicated.join(candidate_nodes, ["id", "digest"]).select(
        "node", "id", "text"
    )
    return materialize(
        join_dimension(candidates, candidate_texts, ["node"], "inner")
        .repartition(*tiles.TILE_KEYS)
        .sortWithinPartitions(*tiles.TILE_KEYS, "id")
        .mapInArrow(
            lambda batches: tiles.verify_candidates(batches, minhash), tiles.LINK_SCHEMA
        )
        .select(
            record(id="id", node="node").alias("one"),
            record(id="other_id", node="other_node").alias("other"),
        )
    )


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the lowest (id, node) in each node's component; null for the root itself."""
    return join_dimension(df, roots.select("node.node", "root"), ["node"])


def _num_blocks(num_slots: Column, block_size: int) -> Column:
    return F.ceil(num_slots / block_size).cast("int")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("node", "bucket"), num_blocks)
