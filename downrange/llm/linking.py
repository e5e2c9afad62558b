"""Connected components of similar items from an inverted index, avoiding all-pairs comparison.

Each item probes some posting lists and is indexed in some, and every similar pair shares a list.
Comparing all such pairs would be quadratic in the size of a near-duplicate group. Instead, every
item that probes a list is compared with a single hub item from that list, which connects most of a
group in linear time. Pairs within a group add nothing, so only cross-group pairs remain to verify.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from downrange.llm.frames import materialize_with_metrics
from downrange.operators.components import find_connected_components
from downrange.operators.joins import join_lookup

LinkPredicate = Callable[[Column, Column], Column]

_TILE_SIZE = 1024
_PAIRS_PER_ENTRY = 64


def cluster_items(
    items: DataFrame,
    may_link: LinkPredicate,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each `id` to `group_id`, the smallest id in its component. That id itself has no row.

    items: rows with a unique `id`, arrays `probes` and `listed` of posting list keys, a `summary`
        struct, a `size`, and `reach`, the maximum size of a matching item. `oddness` is a score
        in [0, 1]; the item with the lowest score in a list is its initial hub.
    may_link: a prefilter that checks whether two summaries could match.
    verify_pairs: filters candidate (`id`, `other`) pairs down to true matches.
    """
    summaries = items.select("id", "summary")
    items = items.drop("summary")

    def prefilter_pairs(pairs: DataFrame) -> DataFrame:
        summary_pairs = with_pair_values(_deduplicate_pairs(pairs), summaries)
        return summary_pairs.where(may_link(col("one"), col("two"))).select(
            "id", "other"
        )

    entries = _entries(items)
    edges = verify_pairs(
        prefilter_pairs(_hub_pairs(entries, entries, col("oddness"), 0))
    )
    groups = find_connected_components(edges)
    entries = _entries(_with_group_labels(items, groups))
    prev_pair_count = None
    for iteration in count(1):
        entries, metrics = materialize_with_metrics(
            _multi_group_entries(entries),
            entries=F.count("*"),
            pairs=F.sum(when(col("is_outsider"), col("length").cast("double"))),
        )
        if not metrics["pairs"]:
            return groups
        # Another hub pass only pays off while many pairs remain and their count is still falling.
        is_last = metrics["pairs"] <= _PAIRS_PER_ENTRY * metrics["entries"] or (
            prev_pair_count is not None and metrics["pairs"] > 0.75 * prev_pair_count
        )
        if is_last:
            pairs = _deduplicate_pairs(
                _pairs_between_groups(entries.join(summaries, "id"), may_link)
            )
        else:
            pairs = prefilter_pairs(
                _hub_pairs(entries, entries.where("is_outsider"), lit(0), iteration)
            )
        edges, edge_metrics = materialize_with_metrics(
            verify_pairs(pairs), links=F.count("*")
        )
        if edge_metrics["links"]:
            groups = find_connected_components(groups.union(edges))
        if is_last:
            return groups
        entries = _with_group_labels(
            entries.drop("group", "length", "is_outsider"), groups
        )
        prev_pair_count = metrics["pairs"]


def with_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join (id, value) rows to both sides of each pair, as the columns `one` and `two`."""
    joined_df = pairs.join(values.toDF("id", "one"), "id")
    return joined_df.join(values.toDF("other", "two"), "other")


def _entries(items: DataFrame) -> DataFrame:
    """Explode each item into one row per posting list that it probes or is indexed in."""
    list_keys = posexplode(concat("probes", "listed")).alias("place", "list")
    exploded_df = items.withColumn("n_probes", size("probes")).select("*", list_keys)
    is_probe = col("place") < col("n_probes")
    return exploded_df.withColumn("is_probe", is_probe).drop(
        "probes", "listed", "place", "n_probes"
    )


def _with_group_labels(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined_df = df.join(groups, "id", "left")
    return joined_df.withColumn("group", coalesce("group_id", "id")).drop("group_id")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate unordered pairs, putting the larger id in `id`."""
    endpoints = (
        greatest("id", "other").alias("id"),
        least("id", "other").alias("other"),
    )
    return pairs.where("id != other").select(*endpoints).distinct()


def _hub_pairs(
    entries: DataFrame, hub_candidates: DataFrame, priority: Column, seed: int
) -> DataFrame:
    """Pair each probe with its list's hub. All lists share a tiebreaker to limit distinct hubs."""
    tiebreaker = xxhash64("id", lit(seed)) / 2.0**83
    posting_lists = hub_candidates.where("not is_probe").groupBy("list")
    hubs = posting_lists.agg(min_by("id", priority + tiebreaker).alias("other"))
    return join_lookup(entries.where("is_probe"), hubs, ["list"]).select("id", "other")


def _multi_group_entries(entries: DataFrame) -> DataFrame:
    """Return the entries of multi-group lists, flagging those outside their list's largest group.

    Entries whose `reach` is below the smallest size in their list are dropped. Otherwise, each text
    that narrowly fails to match a large group would be compared with all of its members.
    """
    group_stats = entries.groupBy("list", "group").agg(
        F.count("*").alias("members"),
        count_if("is_probe").alias("probes"),
        F.min("size").alias("smallest"),
    )
    list_stats = group_stats.groupBy("list").agg(
        F.sum("members").alias("length"),
        F.sum("probes").alias("probes"),
        F.min("smallest").alias("smallest"),
        F.max("members").alias("most"),
        F.max(struct("members", "group"))["group"].alias("largest"),
    )
    multi_group_lists = list_stats.where(
        "most < length and probes between 1 and length - 1"
    )
    return (
        join_lookup(entries, multi_group_lists.drop("probes", "most"), ["list"])
        .where("reach >= smallest")
        .withColumn("is_outsider", col("group") != col("largest"))
        .drop("smallest", "largest")
    )


def _pairs_between_groups(entries: DataFrame, may_link: LinkPredicate) -> DataFrame:
    """Pair `is_outsider` entries with other groups' entries, salting long lists to avoid skew."""
    num_tiles = ceil(col("length") / _TILE_SIZE)
    replicated_df = entries.where("is_outsider").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    salted_df = entries.withColumn("tile", pmod(xxhash64("id"), num_tiles))
    return (
        replicated_df.alias("a")
        .join(salted_df.alias("b"), ["list", "tile"])
        .where("a.group != b.group and a.is_probe != b.is_probe")
        .where("a.is_probe or not b.is_outsider")
        .where(may_link(col("a.summary"), col("b.summary")))
        .select("a.id", col("b.id").alias("other"))
    )
