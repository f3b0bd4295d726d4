"""Near-duplicate detection with bottom-k MinHash, avoiding all-pairs comparison within a group.

1. Sketch each text with a single hash function. Texts with equal shingle sets become one *node*.
2. Build an inverted index from sketch values to posting lists of nodes. Prefix filtering indexes
   only a node's rarer values, which is enough to find every match and excludes most boilerplate.
3. Compare each member of a posting list with the list's representative: first using the estimate
   from their union sketch, then on the full sets. This connects a group of duplicates with a few
   edges per member.
4. If a posting list still spans several components, reindex its members on their full sets. Exact
   bounds prune most of them. Compare the rest in blocks, with one matrix product per block pair,
   until every list is resolved. Tasks emit only edges that merge components.

Candidates are never capped. A pair is skipped only if it is already connected or pruned by a bound.
Sketch-based bounds have the false negative rate ``miss_rate`` of :class:`SimilarityConfig`; all
other bounds are exact.
"""

from collections.abc import Callable
from itertools import count
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reelbase.llm.shingles import SimilarityConfig, shingle_set
from reelbase.llm.steps import run_with_shuffle_cleanup, unique_column_name
from reelbase.plans.components import find_connected_components
from reelbase.plans.joins import fan_out_join, lookup
from reelbase.sources.scratch import materialise

# Factor by which the number of probe nodes grows on each pass over the unresolved posting lists.
_GROWTH = 512
_BLOCK_VALUES = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a group of directly or transitively similar texts.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the group), ``kept`` (whether that is the row's own id) and ``text_hash``, which
    distinguishes rows that share an id. Each such row is evaluated on its own text, so exact
    duplicate rows get the same result.

    Rows with no words or a null id are never matched and always kept. Other columns are ignored,
    and empty input gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    return run_with_shuffle_cleanup(
        docs.sparkSession, lambda: _assign_groups(texts, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    key_col = unique_column_name(docs, "row")
    canonical_docs = find_near_duplicate_groups(docs, config).filter("kept")
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    keys = canonical_docs.select(
        struct("doc_id", "text_hash").alias(key_col)
    ).distinct()
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(keys, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = shingle_set("text", config.shingle_words, config.sketch_size).alias("set")
    sketches = texts.select("doc_id", xxhash64("text").alias("text_hash"), sketch)
    sketches = materialise(sketches.select("doc_id", "text_hash", "set.*"))
    is_eligible = (col("size") > 0) & isnotnull("doc_id")
    sketch_aggs = (first(name).alias(name) for name in ("size", "values"))
    by_digest = sketches.filter(is_eligible).groupBy("digest")
    nodes = by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    nodes = materialise(nodes.withColumn("node", monotonically_increasing_id()))

    edges = _find_connected_components(texts, nodes, config)
    members = _with_component(nodes.select("node", "digest", "doc_id"), edges)
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    min_ids = lookup(members, min_ids, "component").select("digest", "first_id")
    component_id = when(is_eligible, col("first_id")).otherwise(col("doc_id"))
    return lookup(sketches, min_ids, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from each matched node to the smallest node in its component."""
    min_overlap = least(config.least_overlap(col("size")), lit(config.least_agreement))
    postings = materialise(_build_inverted_index(nodes, F.count("*"), min_overlap))
    sets = materialise(
        _recompute_shingle_sets(
            texts, nodes.join(postings, "node", "left_semi"), config
        )
    )

    candidates = materialise(
        _with_representative(postings, config).filter(col("node") != col("other"))
    )
    high = greatest("node", "other")
    low = least("node", "other")
    pairs = candidates.select(high.alias("high"), low.alias("low")).distinct()
    sketches = sets.withColumn("values", F.slice("values", 1, config.sketch_size))
    likely_pairs = _passing(pairs, sketches, config.is_likely)
    edges = find_connected_components(_passing(likely_pairs, sets, config.is_linked))

    unresolved = (
        _filter_multi_component_lists(_with_component(candidates, edges))
        .select("node", "component")
        .distinct()
    )
    return _add_remaining_edges(
        materialise(sets.join(unresolved, "node")), edges, config
    )


def _add_remaining_edges(
    sets: DataFrame, edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Extend ``edges`` with all remaining matches among ``sets``, which must have ``component``."""
    min_overlap = config.least_overlap(col("size"))
    postings = materialise(
        _build_inverted_index(sets, count_distinct("component"), min_overlap)
    )
    postings = _apply_overlap_bound(postings, config)
    sets = sets.select("node", "values")
    for iteration in count(1):
        members = materialise(
            _filter_multi_component_lists(_with_component(postings, edges))
        )
        if members.isEmpty():
            return edges
        members = materialise(_mark_probe_nodes(members, _GROWTH**iteration))
        new_edges = materialise(_find_probe_edges(members, sets, config))
        if not new_edges.isEmpty():
            edges = find_connected_components(edges.union(new_edges))
        postings = members.filter(~col("visits")).select(*postings.columns)


def _build_inverted_index(
    sets: DataFrame, frequency: Column, min_overlap: Column
) -> DataFrame:
    """Build posting lists such that any two nodes sharing ``min_overlap`` values co-occur in one.

    Values with ``frequency`` 1 cannot produce an edge and are dropped. The rest are ordered by
    frequency, and ``reach`` is a value's rank within its node, most frequent first. The rank of two
    nodes' rarest shared value is an upper bound on their overlap, so entries with ``reach`` below
    ``min_overlap`` are not indexed (prefix filtering). Values with identical members, such as those
    from one passage, are merged into a single posting list.
    """
    entries = sets.withColumn("value", explode("values")).drop("values")
    shared_values = (
        entries.groupBy("value")
        .agg(frequency.alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "value")
    rank = row_number().over(frequency_window).cast("bigint").alias("reach")
    entries = lookup(entries, shared_values, "value").select(
        "value", "node", "size", rank
    )
    entries = materialise(entries.filter(col("reach") >= min_overlap))

    list_ids = entries.groupBy("value").agg(
        F.count("*").alias("members"), bit_xor(xxhash64("node")).alias("list")
    )
    postings = lookup(entries, list_ids.filter("members > 1"), "value")
    return postings.groupBy("list", "node", "size").agg(F.max("reach").alias("reach"))


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute full shingle sets for the few given nodes, to avoid storing them for every text."""
    node_texts = lookup(texts, nodes.select("doc_id", "node", "digest"), "doc_id")
    sets = node_texts.select(
        "node", "digest", shingle_set("text", config.shingle_words).alias("set")
    )
    matching_sets = sets.filter(col("set.digest") == col("digest"))
    return matching_sets.select("node", "set.size", "set.values").dropDuplicates(
        ["node"]
    )


def _with_representative(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add ``other``, each posting list's representative: the member with the least unique text."""
    shared_fraction = col("reach") / least("size", lit(config.sketch_size))
    # Break ties consistently across posting lists so that each group has few representatives.
    score = floor(shared_fraction * 1000) + pmod(xxhash64("node"), lit(2**32)) / 2**32
    return lookup(
        postings,
        postings.groupBy("list").agg(max_by("node", score).alias("other")),
        "list",
    )


def _passing(
    pairs: DataFrame, sets: DataFrame, test: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the node pairs whose values satisfy the predicate ``test``."""
    for endpoint in ("high", "low"):
        values = sets.select(
            col("node").alias(endpoint), col("values").alias(f"{endpoint}_values")
        )
        pairs = lookup(pairs, values, endpoint)
    return pairs.filter(test(col("high_values"), col("low_values"))).select(
        "high", "low"
    )


def _with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    joined = lookup(
        rows, edges.select(col("high").alias("node"), "low"), "node", "left"
    )
    return joined.select(*rows.columns, coalesce("low", "node").alias("component"))


def _filter_multi_component_lists(members: DataFrame) -> DataFrame:
    """Return the members of posting lists that span more than one component."""
    is_multi_component = (F.min("component") != F.max("component")).alias("spans")
    return lookup(
        members,
        members.groupBy("list").agg(is_multi_component).filter("spans"),
        "list",
        "left_semi",
    )


def _apply_overlap_bound(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep postings whose overlap bound (``reach``) suffices for the smallest set in their list."""
    with_min_size = lookup(
        postings, postings.groupBy("list").agg(F.min("size").alias("least")), "list"
    )
    return with_min_size.filter(
        config.suffices(*map(col, ("reach", "size", "least")))
    ).drop("least")


def _mark_probe_nodes(members: DataFrame, num_probes: int) -> DataFrame:
    """Set ``visits`` on about ``num_probes`` nodes per list, outside its largest component."""
    component_sizes = members.groupBy("list", "component").count()
    num_eligible = (F.sum("count") - F.max("count")).alias("outsiders")
    list_stats = component_sizes.groupBy("list").agg(
        max_by("component", "count").alias("main"), num_eligible
    )
    hash_bucket = pmod(xxhash64("node", lit(num_probes)), "outsiders")
    is_probe = (col("component") != col("main")) & (hash_bucket < num_probes)
    return lookup(members, list_stats, "list").select(
        *members.columns, is_probe.alias("visits")
    )


def _find_probe_edges(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing blocks of probe nodes with blocks of members."""
    member_index, member_blocks = _assign_blocks(members, sets, "host")
    probe_index, probe_blocks = _assign_blocks(members.filter("visits"), sets, "guest")
    block_pairs = (
        fan_out_join(probe_index, member_index, "list")
        .select("guest", "host")
        .distinct()
    )
    paired_sets = lookup(
        lookup(block_pairs, member_blocks, "host"), probe_blocks, "guest"
    )
    return paired_sets.select(
        inline(config.ties_between("guest_sets", "host_sets"))
    ).distinct()


def _assign_blocks(
    members: DataFrame, sets: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each node to one block of bounded size, grouping nodes by their longest posting list.

    Returns the mapping from posting lists to their members' blocks, and the sets in each block.
    """
    with_list_size = lookup(members, members.groupBy("list").count(), "list")
    longest_list = max_by("list", struct("count", "list")).alias("home")
    nodes = with_list_size.groupBy("node", "component", "size").agg(longest_list)
    # Pad each set's size so that the number of sets per block is also bounded.
    num_blocks = ceil(F.sum(col("size") + isqrt(_BLOCK_VALUES)) / _BLOCK_VALUES).alias(
        "blocks"
    )
    block_id = struct("home", pmod(xxhash64("node"), "blocks").alias("number")).alias(
        name
    )
    assignments = lookup(nodes, nodes.groupBy("home").agg(num_blocks), "home")
    assignments = materialise(assignments.select("node", "component", block_id))
    block_sets = collect_list(struct("component", "values")).alias(f"{name}_sets")
    block_index = (
        lookup(members.select("list", "node"), assignments, "node")
        .select("list", name)
        .distinct()
    )
    return materialise(block_index), assignments.join(sets, "node").groupBy(name).agg(
        block_sets
    )
