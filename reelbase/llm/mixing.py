"""Mix sources to target weights using pivotal dependent rounding.

A source's target determines the expected number of copies of each of its documents, such as 1.3.
The fractional parts are rounded pairwise (Deville and Tillé, 1998; Srinivasan, 2001): two documents
pool their expected word counts, and a randomly chosen one is allocated words until it rounds up or
the other rounds down. Each step preserves every document's expectation and the total word count,
and leaves one fractional residual. The residuals are combined by tree reduction, so only one
document per source is rounded on its own.

In a small source, that document may be so long that rounding it misses the target by more than
:data:`TOLERANCE`. It is then rounded first, and the others are resampled for the remaining words.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelbase.llm.expressions import let, split_words
from reelbase.llm.steps import run_with_shuffle_cleanup
from reelbase.plans.joins import lookup
from reelbase.plans.ordering import with_row_number
from reelbase.plans.rows import split_into_runs, repeat_rows, get_parallelism, union_all
from reelbase.sources.scratch import materialise

TOLERANCE = 0.005
REDRAWS = 3
COPIES_PER_RUN = 1000


def cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
    weight = lit(list(cycle))[((col("place") - 1) % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` to include in the mixture.

    A budget of ``share`` times the total word count is allocated according to ``weights``, a table
    of ``source`` and ``weight``. Each ``target`` is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. A source's rounding error is at most
    half the length of one of its documents. The result depends only on the rows and ``seed``. Each
    node of the reduction tree holds about ``fan_in`` documents.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``, ``target``
    and ``copies``. Null is treated as a regular source. Sources without a weight and texts without
    words get zero copies. Duplicate rows (same id, source and text) split their copies evenly; ids
    may be null. Other columns are ignored, and empty input gives an empty result.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree needs at least two children.")

    def build_plan() -> DataFrame:
        size = F.size(split_words("text")).cast("bigint")
        doc_sizes = docs.select(_row_key().alias("key"), size.alias("size"))
        unique_docs = materialise(
            doc_sizes.groupBy("key", "size").agg(F.count("*").alias("rows"))
        )
        unique_docs = unique_docs.withColumn("origin", struct("key.source"))
        sources = _with_word_targets(
            _aggregate_sources(unique_docs, weights), share, max_copies
        )

        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        unique_docs = lookup(unique_docs, sources, "origin").withColumn(
            "expected", col("rows") * rate
        )
        unique_docs = materialise(unique_docs)
        rounded_up = _select_rounded_up_keys(unique_docs, seed, fan_in).withColumn(
            "extra", lit(1)
        )
        total_copies = floor("expected") + coalesce("extra", lit(0))
        rows = unique_docs.join(rounded_up, "key", "left").withColumn(
            "repeats", col("rows")
        )
        rows = repeat_rows(rows, "repeats", "row")
        copies = floor((total_copies + col("row") - 1) / col("rows"))
        return rows.select(
            "key.*", "size", "source_size", "target", copies.alias("copies")
        )

    return run_with_shuffle_cleanup(docs.sparkSession, build_plan)


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to the ``plan`` from :func:`plan_mixture`.

    Rows are first deduplicated by id, source and text. Large copy counts are split into runs and
    repartitioned to spread the work across the cluster.
    """
    copies = col("copies")
    copy_counts = plan.groupBy(struct("doc_id", "source", "text_hash").alias("key"))
    copy_counts = copy_counts.agg(F.sum(copies).alias("copies"))
    rows = docs.select(
        _row_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    selected = rows.join(copy_counts.filter(copies.between(1, COPIES_PER_RUN)), "key")
    skewed_keys = copy_counts.filter(copies > COPIES_PER_RUN)
    if not skewed_keys.isEmpty():
        runs = rows.join(split_into_runs(skewed_keys, "copies", COPIES_PER_RUN), "key")
        runs = runs.repartition(get_parallelism(docs.sparkSession), "key", "_run")
        selected = selected.unionByName(runs.drop("_run"))
    return selected.select("row", explode(sequence(lit(1), copies))).select("row.*")


def _row_key() -> Column:
    """Return the composite row key as a struct, which makes joins on its fields null-safe."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _aggregate_sources(unique_docs: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = unique_docs.groupBy("origin").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        F.count("*").alias("members"),
    )
    weights = weights.groupBy(struct("source").alias("origin"))
    weighted = sizes.join(
        weights.agg(F.max("weight").alias("weight")), "origin", "left"
    )
    return materialise(weighted.withColumn("weight", greatest("weight", lit(0.0))))


def _with_word_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count by water-filling: uncapped sources split the excess by weight."""
    weight = col("weight")
    cap = col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _select_rounded_up_keys(
    unique_docs: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Return the keys whose fractional copy count is rounded up."""
    fractional_words = (col("expected") - floor("expected")) * col("size")
    candidates = unique_docs.filter(fractional_words > 0).withColumn(
        "words", fractional_words
    )
    candidates = candidates.select(
        "origin", "members", "target", "size", "key", "words"
    )
    finalised = []
    for attempt in count():
        rounded_up, roots = _round_by_tree_reduction(
            candidates, f"{seed}/{attempt}", fan_in
        )
        totals = candidates.groupBy("origin").agg(
            F.sum("words").alias("due"),
            F.sum("size").alias("room"),
            F.max("target").alias("target"),
        )
        roots = materialise(roots.join(totals, "origin"))
        rounded_up = rounded_up.union(
            roots.filter("2 * words >= size").select("origin", "key")
        )
        error = least("words", col("size") - col("words"))
        over_tolerance = roots.filter(error > TOLERANCE * col("target"))
        if attempt == REDRAWS or over_tolerance.isEmpty():
            return union_all([*finalised, rounded_up]).select("key")
        rounded_up_roots, candidates = _round_roots(over_tolerance, candidates)
        finalised += [
            lookup(rounded_up, over_tolerance.select("origin"), "origin", "left_anti"),
            rounded_up_roots,
        ]


def _round_roots(
    roots: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Round each root in the direction that the rest of its source can best compensate for.

    Returns the rounded-up roots, and the remaining candidates from these sources with updated
    expected word counts.
    """
    size, budget = col("size"), col("due")
    capacity = col("room") - size
    excess = greatest(size - budget, lit(0))
    shortfall = greatest(budget - capacity, lit(0))
    is_rounded_up = (excess < shortfall) | (
        (excess == shortfall) & (2 * col("words") >= size)
    )
    remaining_budget = least(budget - size * is_rounded_up.cast("int"), capacity)
    rates = roots.filter(remaining_budget > 0).select(
        "origin", col("key").alias("root"), (remaining_budget / capacity).alias("rate")
    )
    non_roots = lookup(candidates, rates, "origin").filter(col("key") != col("root"))
    non_roots = non_roots.withColumn("words", size * col("rate")).select(
        *candidates.columns
    )
    return roots.filter(is_rounded_up).select("origin", "key"), materialise(non_roots)


def _round_by_tree_reduction(
    candidates: DataFrame, seed: str, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rounded-up keys and the residual candidate at the root of each source's tree."""
    num_leaves = ceil(col("members") / fan_in)
    max_leaves = candidates.select(F.max(num_leaves)).first()[0] or 1
    candidates = candidates.withColumn(
        "node", pmod(xxhash64(lit(seed), "key"), num_leaves)
    )
    rounded_up = []
    for level in count():
        node_candidates = collect_list(struct("size", "key", "words"))
        outcome = _round_pairwise(node_candidates, f"{seed}/{level}").alias("outcome")
        nodes = materialise(candidates.groupBy("origin", "node").agg(outcome))
        rounded_up.append(
            nodes.select("origin", explode("outcome.raised").alias("key"))
        )
        parent = floor(col("node") / fan_in).alias("node")
        candidates = nodes.select("origin", parent, "outcome.open.*")
        if fan_in**level >= max_leaves:
            return union_all(rounded_up), candidates


def _round_pairwise(candidates: Column, seed: str) -> Column:
    """Apply pairwise pivotal rounding to the candidates of one tree node.

    Returns a struct of the rounded-up keys (``raised``) and the residual candidate (``open``).
    Documents are processed longest first, so the residual tends to be a short document.
    """

    def round_pair(state: Column, candidate: Column) -> Column:
        residual = state["open"]
        total_words = residual["words"] + candidate["words"]
        upper = least(total_words, residual["size"])
        lower = greatest(total_words - candidate["size"], lit(0.0))
        uniform_draw = pmod(xxhash64(lit(seed), candidate["key"]), lit(2**52)) / 2**52

        def allocate(selected: Column, other: Column) -> Column:
            rounded_up = concat(state["raised"], array(selected["key"]))
            round_up_state = _rounding_state(
                rounded_up, other, total_words - selected["size"]
            )
            round_down_state = _rounding_state(state["raised"], selected, total_words)
            return when(total_words >= selected["size"], round_up_state).otherwise(
                round_down_state
            )

        residual_selected = uniform_draw * (upper - lower) < residual["words"] - lower
        return when(residual_selected, allocate(residual, candidate)).otherwise(
            allocate(candidate, residual)
        )

    def reduce_candidates(ordered: Column) -> Column:
        initial_state = _rounding_state(
            F.slice(ordered["key"], 1, 0), ordered[0], ordered[0]["words"]
        )
        return aggregate(
            F.slice(ordered, 2, F.size(ordered)), initial_state, round_pair
        )

    return let(sort_array(candidates, asc=False), reduce_candidates)


def _rounding_state(rounded_up: Column, residual: Column, words: Column) -> Column:
    fields = (
        residual["size"].alias("size"),
        residual["key"].alias("key"),
        words.alias("words"),
    )
    return struct(rounded_up.alias("raised"), struct(*fields).alias("open"))
