"""Cluster near-duplicate documents using MinHash locality-sensitive hashing (LSH).

Identical shingle sets are deduplicated into one *node*. Nodes whose signatures match in a band share a *bucket*.
The algorithm avoids enumerating all pairs in a bucket, without missing any that would merge two components:

1. Compare each member only with the bucket's *hub*, first by signature and then on the full shingle sets. The
   hub is the member with the largest total bucket size, which in a cluster of edited copies is the original.
2. Skip buckets whose members now all belong to one component. In the rest, prune members that share too few
   shingles with other components to reach the similarity threshold. This eliminates buckets whose members
   only have a passage in common.
3. Compare the remaining candidates exactly, in bounded-size *tiles* (block pairs) that emit only edges
   between components.

The first two steps are linear in the corpus size. The third is quadratic, but only in the number of texts that
are near the threshold and not yet connected, and it is parallelised across tiles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_text,
    filter_by_report,
    prepare_for_skew_join,
    stored,
)
from tallyhouse.llm.minhash import SHINGLES_SCHEMA, SIGNATURE_SCHEMA, MinHash


def _document_sort_key() -> Column:
    """Return a struct that identifies a document and sorts by id, nulls last."""
    return struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, materialised to keep the ``node`` ids stable."""
    set_aggs = [first(name).alias(name) for name in ("n_shingles", "signature")]
    distinct_sets = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(F.min(_document_sort_key()).alias("document"), *set_aggs)
    )
    return stored(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "distinct-sets"
    )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of all multi-node buckets, with the bucket ``size`` and each node's ``centrality``."""
    node_buckets = nodes.select(
        "node", explode(minhash.buckets(col("signature"))).alias("bucket")
    )
    bucket_sizes = prepare_for_skew_join(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return stored(
        node_buckets.join(bucket_sizes, "bucket").withColumn("centrality", centrality),
        "bucket-members",
    )


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Rescan the corpus to compute shingle sets for the nodes that share a bucket."""
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    # Cast to the exact type of the stored join key so the deduplication and the join share one shuffle.
    document_key = (
        _document_sort_key()
        .cast(candidate_nodes.schema["document"].dataType)
        .alias("document")
    )
    deduplicated = texts.select(document_key, "text").dropDuplicates(["document"])
    shingled = with_computed_columns(
        deduplicated.join(candidate_nodes, "document"),
        col("text"),
        SHINGLES_SCHEMA,
        minhash.shingler,
    )
    return stored(
        shingled.select("node", "n_shingles", "signature", "shingles"), "candidate-sets"
    )


def _links_to_hubs(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column_name: str) -> DataFrame:
        values = shingle_sets.select("node", column_name)
        return pairs.join(values.toDF("node", "own"), "node").join(
            values.toDF("hub", "other"), "hub"
        )

    hubs = members.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("hub")
    )
    pairs = (
        members.join(prepare_for_skew_join(hubs), "bucket")
        .filter(col("node") != col("hub"))
        .select("node", "hub")
    )
    node_values = col("own")
    hub_values = col("other")
    candidate_pairs = (
        join_pair_values(pairs.distinct(), "signature")
        .filter(minhash.may_be_alike(node_values, hub_values))
        .select("node", "hub")
    )
    sizes = (
        size(column).cast("bigint")
        for column in (
            array_intersect(node_values, hub_values),
            node_values,
            hub_values,
        )
    )
    return (
        join_pair_values(candidate_pairs, "shingles")
        .filter(minhash.are_alike(*sizes))
        .select("node", "hub")
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the bucket members that could still match a member of another component."""
    spans_components = (F.min("root") != F.max("root")).alias("is_mixed")
    # Skip buckets of size 2: their only pair was already checked in the hub comparison.
    members_with_root = _with_root(members.filter(col("size") > 2), components).join(
        shingle_sets.select("node", "n_shingles"), "node"
    )
    members_with_root = stored(
        members_with_root.select("bucket", "node", "root", "n_shingles"),
        "placed-members",
    )
    mixed_buckets = (
        members_with_root.groupBy("bucket")
        .agg(spans_components, F.min("n_shingles").alias("smallest"))
        .filter("is_mixed")
    )
    candidates = members_with_root.join(
        stored(mixed_buckets, "mixed-buckets"), "bucket"
    )

    candidate_nodes = stored(
        candidates.select("node", "root").distinct(), "doubtful-nodes"
    )
    shingles = shingle_sets.join(candidate_nodes, "node").select(
        "node", "root", explode("shingles").alias("shingle")
    )
    shared_shingles = stored(
        shingles.groupBy("shingle").agg(spans_components).filter("is_mixed"),
        "shared-shingles",
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .agg(count("*").alias("n_shared"))
    )
    can_reach_threshold = minhash.are_alike(
        col("n_shared"), col("n_shingles"), greatest("smallest", "n_shared")
    )
    unresolved = candidates.join(shared_counts, "node").filter(can_reach_threshold)
    return stored(
        unresolved.select("bucket", "node", "root", "n_shingles"), "unsettled-members"
    )


def _find_links_blockwise(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Split each bucket into blocks and compare them pairwise, skipping pairs within its largest component."""
    weight = col("weight")
    block_layouts = (
        unresolved.groupBy("bucket", "root")
        .agg(F.sum("n_shingles").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("root", weight).alias("major"),
            ceil(F.max(weight) / block_shingles).alias("major_blocks"),
            ceil((F.sum(weight) - F.max(weight)) / block_shingles).alias(
                "minor_blocks"
            ),
        )
        .filter(col("minor_blocks") > 0)
    )
    # Blocks of the largest component get negative ids; the other block ids start at 0.
    is_major = col("root") == col("major")
    node_hash = xxhash64("node")
    block_id = when(is_major, -1 - pmod(node_hash, "major_blocks")).otherwise(
        pmod(node_hash, "minor_blocks")
    )
    target_blocks = sequence(
        when(is_major, 0).otherwise(-col("major_blocks")), col("minor_blocks") - 1
    )
    replicated = (
        unresolved.join(prepare_for_skew_join(block_layouts), "bucket")
        .join(shingle_sets.select("node", "shingles"), "node")
        .select(
            "*",
            block_id.alias("own"),
            explode(array_remove(target_blocks, block_id)).alias("to"),
        )
        .withColumns({"low": least("own", "to"), "high": greatest("own", "to")})
        .select(
            "bucket",
            "low",
            "high",
            "root",
            "shingles",
            (col("own") > col("to")).alias("is_probe"),
        )
    )
    tiles = replicated.groupBy("bucket", "low", "high")
    return tiles.applyInArrow(
        lambda tile: minhash.spanning_links(tile), "node bigint, root bigint"
    )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 50_000
) -> DataFrame:
    """Return a report with ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Two documents are linked if their full shingle sets meet the ``minhash`` similarity threshold. Each connected
    component is identified by its smallest ``doc_id``, and that document is kept. A tile holds about
    2 * ``block_shingles`` shingles; this setting affects memory use but not the results.

    Null, empty or blank text has no shingles and is never linked. Long text is not truncated. The threshold
    is inclusive. Rows with the same id and text get the same result. If different texts share an id,
    the text hash is the tie-breaker for which one is kept. Null ids sort last.
    Empty input produces empty output. Other columns are not read.
    """
    texts = select_keyed_text(docs)
    signatures = stored(
        with_computed_columns(
            texts, col("text"), SIGNATURE_SCHEMA, minhash.signer
        ).drop("text"),
        "signatures",
    )
    nodes = _build_nodes(signatures)
    members = _bucket_members(nodes, minhash)
    shingle_sets = _load_shingle_sets(texts, nodes, members, minhash)
    components = connected_components(_links_to_hubs(members, shingle_sets, minhash))
    blockwise_edges = _find_links_blockwise(
        _find_unresolved_members(members, components, shingle_sets, minhash),
        shingle_sets,
        minhash,
        block_shingles,
    )
    components = connected_components(components.union(blockwise_edges))

    nodes_with_root = _with_root(nodes, components)
    canonical_docs = prepare_for_skew_join(
        nodes_with_root.groupBy("root").agg(F.min("document").alias("keeper"))
    )
    canonical_key = coalesce("keeper", _document_sort_key())
    return signatures.join(
        nodes_with_root.join(canonical_docs, "root").select("set_id", "keeper"),
        "set_id",
        "left",
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == _document_sort_key()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Keep exactly one row per component in the ``find_near_duplicates`` report, preserving all columns."""
    return filter_by_report(docs, report.filter("kept"), once=True)
