"""Block-wise aggregation and scoring of links between nodes (``mover``) and communities.

Each partition of casts pre-aggregates its links and serialises one payload per destination node
block for scoring. Spark therefore shuffles one row per pair of blocks instead of one row per link.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_SUM_COLUMNS = ("links", "nominated", "inside", "unweighed")
_LINK_SCHEMA = pa.schema(
    [("mover", pa.string()), ("target", pa.string()), ("stays", pa.bool_())]
    + [
        (name, pa.int64())
        for name in ("strength", "target_volume", "lot", *_SUM_COLUMNS)
    ]
)
_PAYLOAD_SCHEMA = "block int, meetings binary"
_CANDIDATE_SCHEMA = (
    "mover string, strength long, community string, volume long, inside long, "
    "target string, target_volume long, links long, chosen boolean"
)


def score_candidate_targets(
    small_cast_credits: DataFrame,
    large_cast_links: DataFrame | None,
    *,
    blocks: int,
    total_strength: int,
    nominees: int,
    shortlist: int,
) -> DataFrame:
    """Select each node's ``chosen`` target from its current community and shortlisted candidates.

    ``small_cast_credits`` covers casts small enough for pairwise expansion. ``large_cast_links``
    holds the links from nodes to candidate communities in all other casts. For a node with such
    links, no target is chosen yet: all its candidates are returned with their small-cast ``links``.
    """
    block = pmod(F.hash("mover"), lit(blocks)).alias("block")

    def aggregate_partition(batches: Batches) -> Batches:
        if credit_batches := list(batches):
            yield from _serialize_blocks(
                _aggregate_links(
                    pa.Table.from_batches(credit_batches).combine_chunks(), nominees
                )
            )

    def serialize_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from _serialize_blocks(
                pa.Table.from_batches([batch]).sort_by("block")
            )

    def score_partition(batches: Batches) -> Batches:
        buffers = (
            payload.as_buffer() for batch in batches for payload in batch["meetings"]
        )
        if tables := [pa.ipc.open_stream(buffer).read_all() for buffer in buffers]:
            link_table = pa.concat_tables(tables).combine_chunks()
            del tables
            yield from _score_block_candidates(
                link_table, total_strength, shortlist
            ).to_batches()

    credits = small_cast_credits.repartition(blocks, "movie_id")
    credits = credits.select(
        "movie_id", "mover", "strength", "community", "volume", "lot", block
    )
    payloads = credits.mapInArrow(aggregate_partition, _PAYLOAD_SCHEMA)
    if large_cast_links is not None:
        payloads = payloads.union(
            large_cast_links.select(*_LINK_SCHEMA.names, block).mapInArrow(
                serialize_partition, _PAYLOAD_SCHEMA
            )
        )
    return payloads.repartitionById(blocks, "block").mapInArrow(
        score_partition, _CANDIDATE_SCHEMA
    )


def _aggregate_links(credits: pa.Table, nominees: int) -> pa.Table:
    """Sum the links in complete casts by node and target community, sorted by node block."""
    movie, node, community = (
        _factorize(credits[name]) for name in ("movie_id", "mover", "community")
    )
    num_rows = len(credits)
    tiebreaker = credits["lot"].to_numpy()
    block = credits["block"].to_numpy()
    _, community_rows, member_counts = np.unique(
        movie * num_rows + community, return_index=True, return_counts=True
    )
    largest_first = np.lexsort(
        (tiebreaker[community_rows], movie[community_rows] * num_rows - member_counts)
    )
    community_rows = community_rows[largest_first]
    member_counts = member_counts[largest_first]
    communities_per_movie = np.bincount(movie[community_rows])

    _, node_rows, weight = np.unique(
        movie * num_rows + node, return_index=True, return_counts=True
    )
    fan_out = communities_per_movie[movie[node_rows]]
    target_rank = _positions_within_runs(fan_out)
    community_idx = (
        np.repeat(
            (np.cumsum(communities_per_movie) - communities_per_movie)[
                movie[node_rows]
            ],
            fan_out,
        )
        + target_rank
    )
    source, weight, target = (
        np.repeat(node_rows, fan_out),
        np.repeat(weight, fan_out),
        community_rows[community_idx],
    )
    is_current = community[source] == community[target]
    links = weight * (member_counts[community_idx] - is_current * weight)
    measures = {
        "links": links,
        "nominated": links * ((target_rank < nominees) & ~is_current),
        "inside": is_current * weight * (member_counts[community_idx] - 1),
    }

    block_target_key = block[source].astype(np.int64) * num_rows + community[target]
    order, starts = _sort_and_group(block_target_key * num_rows + node[source])
    source, target, is_current = (
        values[order[starts]] for values in (source, target, is_current)
    )
    columns = {
        "block": block[source],
        "mover": credits["mover"].take(source),
        "target": credits["community"].take(target),
        "stays": is_current,
        "strength": credits["strength"].to_numpy()[source] * is_current,
        "target_volume": credits["volume"].take(target),
        "lot": tiebreaker[target],
        "unweighed": np.zeros_like(source),
    }
    return pa.table(
        columns
        | {name: np.add.reduceat(measures[name][order], starts) for name in measures}
    )


def _score_block_candidates(
    link_table: pa.Table, total_strength: int, shortlist: int
) -> pa.Table:
    """Compute :func:`score_candidate_targets` for one block. Requires all links of each node."""
    node = _factorize(link_table["mover"])
    order, starts = _sort_and_group(
        node * len(link_table) + _factorize(link_table["target"])
    )
    links, candidate_links, internal_links, unscored = (
        np.add.reduceat(link_table[name].to_numpy()[order], starts)
        for name in _SUM_COLUMNS
    )
    rows = order[starts]
    node = node[rows]
    is_current, strength, volume, tiebreaker = (
        link_table[name].to_numpy()[rows]
        for name in ("stays", "strength", "target_volume", "lot")
    )
    # Every node has a row for its current community, and only that row carries its strength.
    current_idx_by_node = np.flatnonzero(is_current)
    strength = strength[current_idx_by_node][node]
    expected_links = strength / total_strength * (volume - is_current * strength)

    is_shortlisted = is_current.copy()
    node_starts = np.flatnonzero(np.diff(node, prepend=-1))
    estimated_gain = np.where(
        candidate_links > 0, candidate_links - expected_links, -np.inf
    )
    for _ in range(shortlist):
        is_max_gain = np.isfinite(estimated_gain) & (
            estimated_gain == np.maximum.reduceat(estimated_gain, node_starts)[node]
        )
        min_tiebreaker = np.minimum.reduceat(
            np.where(is_max_gain, tiebreaker, np.iinfo(np.int64).max), node_starts
        )
        is_shortlisted |= is_max_gain & (tiebreaker == min_tiebreaker[node])
        estimated_gain[is_shortlisted] = -np.inf

    candidates = np.flatnonzero(is_shortlisted)
    sort_keys = {"mover": node, "gain": links - expected_links, "stays": is_current}
    sort_keys = pa.table(sort_keys).take(candidates)
    sort_keys = sort_keys.append_column(
        "target", link_table["target"].take(rows[candidates])
    )
    best_first = pc.sort_indices(
        sort_keys, [(name, "descending") for name in sort_keys.column_names]
    )
    candidates = candidates[best_first.to_numpy()]
    is_best = np.diff(node[candidates], prepend=-1) != 0
    candidates = candidates[
        is_best | (unscored[current_idx_by_node[node[candidates]]] > 0)
    ]
    current_idx = current_idx_by_node[node[candidates]]
    return pa.table(
        {
            "mover": link_table["mover"].take(rows[candidates]),
            "strength": strength[candidates],
            "community": link_table["target"].take(rows[current_idx]),
            "volume": volume[current_idx],
            "inside": internal_links[current_idx],
            "target": link_table["target"].take(rows[candidates]),
            "target_volume": volume[candidates],
            "links": links[candidates],
            "chosen": unscored[current_idx] == 0,
        }
    )


def _serialize_blocks(link_table: pa.Table) -> Batches:
    """Serialise links into one compressed Arrow payload per block. Input must be sorted by block."""
    block = link_table["block"].to_numpy()
    link_table = link_table.select(_LINK_SCHEMA.names).cast(_LINK_SCHEMA)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in zip(starts, [*starts[1:], len(block)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _LINK_SCHEMA, options=options) as writer:
            writer.write_table(link_table[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    yield pa.record_batch(
        {"block": block[starts], "meetings": pa.array(payloads, pa.binary())}
    )


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value as a zero-based integer."""
    return (
        values.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the start offset of each group in that order."""
    order = np.argsort(keys)
    return order, np.flatnonzero(np.diff(keys[order], prepend=-1))


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based positions within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
