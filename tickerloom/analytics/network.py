"""Co-mention graph of symbols in news stories. `stories` comes from `feeds.stories.deduplicate_stories`.

A market summary that lists k symbols produces O(k^2) pairs, so the graph is stored as *rosters* (distinct symbol
lists, i.e. hyperedges) and pair expansion is kept to a minimum:

* stories with the same roster are aggregated into one weighted roster;
* PageRank propagates through rosters without generating pairs;
* groups and neighbour counts use one representative per equivalence class of symbols on the same long rosters;
* pair counts use prefix filtering: each symbol's longest rosters are used for lookups instead of being expanded;
* the remaining expansion uses a tiled join, so that no single task processes an entire long roster.

No data is dropped or capped; all results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tickerloom.operators.components import connected_components
from tickerloom.operators.tiled_join import tiled_join, tile_count
from tickerloom.operators.top_rows import top_n_per_key
from tickerloom.session import checkpoint, run_concurrently

# Up to this length, expanding a roster into pairs is cheaper than a lookup join against it.
MAX_SHORT_ROSTER_LENGTH = 64
# A symbol on more rosters than this is salted across multiple tasks to limit skew.
MAX_ROSTERS_PER_TASK = 1_000_000

_STEPS_PER_CHECKPOINT = 5


def roster_members(stories: DataFrame) -> DataFrame:
    """Return one row per (`roster`, `symbol`), with the roster's `length` and `weight` (story count)."""
    symbols = sort_array(array_distinct(array_compact("entities.symbol")))
    rosters = stories.groupBy(symbols.alias("symbols")).agg(count("*").alias("weight"))
    rosters_with_ids = rosters.withColumns(
        {"roster": monotonically_increasing_id(), "length": array_size("symbols")}
    )
    return checkpoint(
        rosters_with_ids.select(
            "roster", "length", "weight", explode("symbols").alias("symbol")
        )
    )


def _get_longest_rosters(
    members: DataFrame, top_n: int, short_roster: int
) -> DataFrame:
    long_rosters = members.filter(col("length") > short_roster)
    return top_n_per_key(
        long_rosters, ["symbol"], [desc("length"), "roster"], top_n, "place"
    )


def _generate_candidate_pairs(
    members: DataFrame, deferred_members: DataFrame | None
) -> DataFrame:
    """Pair each `symbol` with every `partner` on its rosters, skipping the symbol's rosters in `deferred_members`."""
    pairable_members = members.filter(col("length") > 1).withColumn(
        "tiles", tile_count(col("length"))
    )
    members_to_expand = (
        pairable_members
        if deferred_members is None
        else pairable_members.join(deferred_members, ["roster", "symbol"], "left_anti")
    )
    partners = pairable_members.select(
        "roster", "tiles", col("symbol").alias("partner")
    )
    return tiled_join(
        members_to_expand, partners, ["roster"], "symbol", "partner"
    ).filter("symbol != partner")


def _checkpoint_if_nonempty(df: DataFrame) -> DataFrame | None:
    return None if df.isEmpty() else checkpoint(df)


def count_shared_stories(
    members: DataFrame, min_stories: int, short_roster: int = MAX_SHORT_ROSTER_LENGTH
) -> DataFrame:
    """Count shared stories per pair (`symbol` < `partner`), keeping pairs with at least `min_stories`.

    Uses prefix filtering: each symbol defers long rosters whose total weight is below `min_stories`. Any qualifying
    partner must also be on one of its other rosters, so candidates come from those and the deferred weights are
    added by a lookup join.
    """
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("symbol").orderBy("place")
    )
    longest_rosters = _get_longest_rosters(
        members.filter(col("weight") < min_stories), min_stories - 1, short_roster
    )
    deferred_members = _checkpoint_if_nonempty(
        longest_rosters.withColumn("held_weight", cumulative_weight)
        .filter(col("held_weight") < min_stories)
        .select("roster", "symbol")
    )
    pair_keys = ["symbol", "partner"]
    pair_counts = (
        _generate_candidate_pairs(members, deferred_members)
        .filter("symbol < partner")
        .groupBy(*pair_keys)
        .agg(F.sum("weight").alias("weight"))
    )
    if deferred_members is not None:
        pair_counts = checkpoint(pair_counts)
        partners = members.select("roster", col("symbol").alias("partner"), "weight")
        deferred_matches = (
            pair_counts.select(*pair_keys)
            .join(deferred_members, "symbol")
            .join(partners, ["roster", "partner"])
        )
        pair_counts = (
            pair_counts.unionByName(deferred_matches.drop("roster"))
            .groupBy(*pair_keys)
            .agg(F.sum("weight").alias("weight"))
        )
    return pair_counts.filter(col("weight") >= min_stories).withColumnRenamed(
        "weight", "shared_stories"
    )


def _build_equivalence_classes(long_rosters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group symbols that are on the same long rosters into equivalence classes.

    Return each `symbol` with its class's representative (`first`), `size` and `stories`, and the roster memberships
    filtered to those representatives.
    """
    signature_columns = [
        bit_xor(xxhash64(lit(seed), "roster")).alias(seed) for seed in ("low", "high")
    ]
    signatures = checkpoint(
        long_rosters.groupBy("symbol").agg(
            F.sum("weight").alias("stories"), *signature_columns
        )
    )
    representatives = checkpoint(
        signatures.groupBy("low", "high").agg(
            F.min("symbol").alias("first"), count("*").alias("size")
        )
    )
    representative_members = checkpoint(
        long_rosters.join(
            representatives, col("symbol") == col("first"), "left_semi"
        ).drop("length")
    )
    roster_lengths = representative_members.groupBy("roster").agg(
        count("*").alias("length")
    )
    return signatures.join(representatives, ["low", "high"]).drop(
        "low", "high"
    ), checkpoint(representative_members.join(roster_lengths, "roster"))


def _count_short_roster_pairs(
    members: DataFrame, long_rosters: DataFrame | None, short_roster: int
) -> DataFrame:
    """Count total (`weight`) and long-roster (`long`) stories per pair (`symbol` < `partner`) on a short roster."""
    pair_keys = ["symbol", "partner"]
    short_pairs = _generate_candidate_pairs(
        members.filter(col("length") <= short_roster), None
    ).filter("symbol < partner")
    pair_counts = short_pairs.groupBy(*pair_keys).agg(
        F.sum("weight").alias("weight"), lit(0).alias("long")
    )
    if long_rosters is None:
        return pair_counts
    pair_counts = checkpoint(pair_counts)
    long_members = long_rosters.select("roster", "symbol", col("weight").alias("long"))
    partners = long_members.toDF("roster", "partner", "weight")
    long_matches = (
        pair_counts.select(*pair_keys)
        .join(long_members, "symbol")
        .join(partners, ["roster", "partner"])
    )
    combined_counts = pair_counts.unionByName(long_matches.drop("roster"))
    return combined_counts.groupBy(*pair_keys).agg(
        F.sum("weight").alias("weight"), F.sum("long").alias("long")
    )


def build_spanning_edges(
    members: DataFrame, min_stories: int, short_roster: int = MAX_SHORT_ROSTER_LENGTH
) -> DataFrame:
    """Build a reduced edge set with the same connected components as all pairs sharing at least `min_stories`.

    Long rosters connect entire equivalence classes, so star edges within each class and edges between class
    representatives are enough to preserve connectivity.
    """
    long_rosters = _checkpoint_if_nonempty(members.filter(col("length") > short_roster))
    edges = _count_short_roster_pairs(members, long_rosters, short_roster).filter(
        col("weight") >= min_stories
    )
    edges = edges.select("symbol", "partner")
    if long_rosters is None:
        return edges
    classes, representative_members = _build_equivalence_classes(long_rosters)
    star_edges = classes.filter(col("stories") >= min_stories).select("symbol", "first")
    return edges.union(star_edges).union(
        count_shared_stories(representative_members, min_stories, short_roster).select(
            "symbol", "partner"
        )
    )


def count_neighbours(
    members: DataFrame, short_roster: int = MAX_SHORT_ROSTER_LENGTH
) -> DataFrame:
    """Count each symbol's distinct neighbours (its degree), using equivalence class sizes for long rosters."""
    long_rosters = _checkpoint_if_nonempty(members.filter(col("length") > short_roster))
    short_only_pairs = _count_short_roster_pairs(
        members, long_rosters, short_roster
    ).filter(col("long") == 0)
    partial_counts = short_only_pairs.select(
        explode(array("symbol", "partner")).alias("symbol"), lit(1).alias("found")
    )
    if long_rosters is not None:
        classes, representative_members = _build_equivalence_classes(long_rosters)
        class_edges = (
            _generate_candidate_pairs(representative_members, None)
            .select(col("symbol").alias("first"), col("partner").alias("symbol"))
            .distinct()
        )
        edges_with_sizes = class_edges.join(classes.drop("first"), "symbol")
        cross_class_counts = checkpoint(
            edges_with_sizes.groupBy("first").agg(F.sum("size").alias("others"))
        )
        long_roster_degree = col("size") - 1 + zeroifnull("others")
        partial_counts = partial_counts.union(
            classes.join(cross_class_counts, "first", "left").select(
                "symbol", long_roster_degree
            )
        )
    return partial_counts.groupBy("symbol").agg(F.sum("found").alias("neighbours"))


def co_mention_pairs(stories: DataFrame, min_stories: int = 2) -> DataFrame:
    """Return symbol pairs that share at least `min_stories` stories, with their Jaccard similarity as `overlap`."""
    members = roster_members(stories)
    story_counts = checkpoint(
        members.groupBy("symbol").agg(F.sum("weight").alias("own_stories"))
    )
    union_size = col("own_stories") + col("partner_stories") - col("shared_stories")
    return (
        count_shared_stories(members, min_stories)
        .join(story_counts, "symbol")
        .join(story_counts.toDF("partner", "partner_stories"), "partner")
        .select(
            col("symbol").alias("symbol_a"),
            col("partner").alias("symbol_b"),
            "shared_stories",
            (col("shared_stories") / union_size).alias("overlap"),
        )
    )


def co_mention_groups(stories: DataFrame, min_stories: int = 3) -> DataFrame:
    """Find peer groups: connected components of pairs sharing at least `min_stories`, labelled by minimum symbol."""
    members = roster_members(stories)
    components = connected_components(build_spanning_edges(members, min_stories))
    groups = checkpoint(
        components.groupBy("leader").agg(
            F.min("node").alias("first"), count("*").alias("size")
        )
    )
    symbol_groups = components.join(groups, "leader").withColumnRenamed(
        "node", "symbol"
    )
    return (
        members.select("symbol")
        .distinct()
        .join(symbol_groups, "symbol", "left")
        .select(
            "symbol",
            coalesce("first", "symbol").alias("group_symbol"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def _page_rank(
    members: DataFrame, num_iterations: int, damping: float, max_rosters: int
) -> DataFrame:
    """Compute weighted PageRank by summing the other members' contributions on each of a symbol's rosters."""
    pairable_members = members.filter(col("length") > 1)
    nodes = checkpoint(
        pairable_members.groupBy("symbol").agg(
            F.sum(col("weight") * (col("length") - 1)).alias("link_weight"),
            tile_count(count("*"), max_rosters).alias("salts"),
        )
    )
    node_count, max_salts = nodes.agg(count("*"), F.max("salts")).first()
    scores = nodes.select("symbol", lit(1 / max(node_count, 1)).alias("score"), "salts")
    if not node_count:
        return scores.drop("salts")

    is_salted = max_salts > 1
    join_keys = ["symbol", "salt"] if is_salted else ["symbol"]
    salted_members = checkpoint(
        pairable_members.join(nodes, "symbol")
        .withColumn("salt", pmod(F.hash("roster"), "salts"))
        .drop("length")
    )
    salt_values = explode(sequence(lit(0), col("salts") - 1))
    contribution = col("score") / col("link_weight")
    incoming_score = (
        col("weight")
        * (F.sum(contribution).over(Window.partitionBy("roster")) - contribution)
    ).alias("received")
    new_score = ((1 - damping) / node_count + damping * F.sum("received")).alias(
        "score"
    )
    for iteration in range(1, num_iterations + 1):
        replicated_scores = (
            scores.withColumn("salt", salt_values) if is_salted else scores
        )
        scores = (
            salted_members.join(
                replicated_scores.drop("salts").hint("shuffle_hash"), join_keys
            )
            .select("symbol", "salts", incoming_score)
            .groupBy("symbol")
            .agg(new_score, F.max("salts").alias("salts"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.drop("salts")


def co_mention_rank(
    stories: DataFrame,
    num_iterations: int = 20,
    damping: float = 0.85,
    max_rosters: int = MAX_ROSTERS_PER_TASK,
) -> DataFrame:
    """Compute the neighbour count and PageRank of each non-isolated symbol, weighting edges by shared stories."""
    members = roster_members(stories)
    neighbour_counts, scores = run_concurrently(
        stories.sparkSession,
        lambda: checkpoint(count_neighbours(members)),
        lambda: _page_rank(members, num_iterations, damping, max_rosters),
    )
    return neighbour_counts.join(scores, "symbol")
