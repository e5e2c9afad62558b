"""Entity resolution for the vehicle catalog: lineage groups and likely duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    datediff,
    desc,
    exp,
    explode,
    format_string,
    greatest,
    least,
    lit,
    log,
    max_by,
    size,
    struct,
    transform,
    translate,
    when,
)

from downrange.functions.text import names_where, normalize_name
from downrange.functions.times import utc_date
from downrange.layers.catalog import current_catalog
from downrange.operators.components import find_components_by_label
from downrange.operators.dedupe import first_per_key
from downrange.operators.joins import join_lookup, union_all
from downrange.session import materialize, materialize_as_table

# Two spec values match if their ratio is within the first threshold and conflict above the second.
SPEC_RATIO_THRESHOLDS = (1.25, 2.0)
# Two service periods match if the gap is within the first threshold and conflict above the second.
SERVICE_GAP_THRESHOLDS_DAYS = (730, 3650)

_SPEC_COLUMNS = ("leo_capacity", "launch_mass")

# Accented Latin letters and their ASCII equivalents, used for accent folding.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def lineage_groups(configs: DataFrame) -> DataFrame:
    """Group vehicles into connected components linked by shared families or names.

    Unlike families, these groups are disjoint, so each flight is counted in exactly one.
    """
    blocking_keys = array_append(
        _family_blocking_keys(), _blocking_key("name", normalize_name(col("name")))
    )
    vehicles = _assign_group_ids(
        materialize(
            current_catalog(configs).select("id", blocking_keys.alias("labels"))
        )
    )
    group_sizes = vehicles.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(vehicles, group_sizes, ["group_id"]).select(
        "id", "group_id", "group_size"
    )


def merge_proposals(configs: DataFrame, launches: DataFrame) -> DataFrame:
    """Find likely duplicate catalog records, with their matching and conflicting attributes.

    A name match is not sufficient, as unrelated vehicles share names. Records are candidates if
    they share a normalized name or full name and also a family, most frequent provider or maiden
    flight. To catch renames, records with the same family or provider and equal maiden flight and
    capacity are also candidates.

    In each candidate group, the record with the most launches is the survivor, and the others are
    compared only with it. Records that conflict with it in the same way form a new group with its
    own survivor, so duplicates are found even if an unrelated vehicle with the same name has more
    launches.

    Returns one row per non-survivor. Its `proposal` is `merge` with at least two agreements and no
    conflicts, `keep_apart` if conflicts outnumber agreements, and `review` otherwise.
    """
    vehicles = _assign_group_ids(
        materialize(_build_vehicle_profiles(configs, launches))
    ).drop("labels")
    vehicles = materialize_as_table(vehicles)
    pass_results = []
    while not pass_results or not vehicles.isEmpty():
        compared = materialize_as_table(_compare_with_survivors(vehicles))
        subgroup_id = when(count("dissent") > 1, F.min("id")).alias("camp")
        subgroups = compared.groupBy("group_id", "dissent").agg(subgroup_id)
        regrouped = join_lookup(compared, subgroups, ["group_id", "dissent"], "left")
        pass_results.append(regrouped.where("camp is null"))
        reassigned = regrouped.where("camp is not null").withColumn(
            "group_id", col("camp")
        )
        vehicles = materialize_as_table(reassigned.select(*vehicles.columns))

    agreement_count = size("agreements")
    conflict_count = size("conflicts")
    proposal = (
        when((agreement_count >= 2) & (conflict_count == 0), "merge")
        .when(conflict_count > agreement_count, "keep_apart")
        .otherwise("review")
    )
    return union_all(*pass_results).select(
        "config_id",
        "name",
        "launches",
        "merge_into",
        "merge_into_name",
        "agreements",
        "conflicts",
        ((agreement_count + 1) / (agreement_count + conflict_count + 2)).alias("score"),
        proposal.alias("proposal"),
    )


def _compare_with_survivors(vehicles: DataFrame) -> DataFrame:
    """Compare each non-survivor with its group's survivor, setting a `dissent` key on conflict.

    Records with the same key have the same provider or first family, or lie on the same side of
    the survivor's value. Each pass therefore resolves a comparison or narrows a value range.
    """
    survivors = first_per_key(vehicles, ["group_id"], [desc("launches"), "id"]).select(
        "group_id", struct("*").alias("survivor")
    )
    survivor = col("survivor")
    service_gap = greatest(
        datediff("first_day", survivor["last_day"]),
        datediff(survivor["first_day"], "last_day"),
    )
    # True is an agreement, false is a conflict, and null is inconclusive.
    comparisons = {
        "provider": col("provider_id") == survivor["provider_id"],
        "service_period": _match_by_thresholds(
            service_gap, SERVICE_GAP_THRESHOLDS_DAYS
        ),
        **{
            spec: _match_by_thresholds(
                exp(F.abs(log(spec) - log(survivor[spec]))), SPEC_RATIO_THRESHOLDS
            )
            for spec in _SPEC_COLUMNS
        },
        "family": when(
            least(size("families"), size(survivor["families"])) > 0,
            arrays_overlap("families", survivor["families"]),
        ),
    }
    split_values = {
        "provider": col("provider_id"),
        "service_period": col("first_day") > survivor["first_day"],
        **{spec: col(spec) > survivor[spec] for spec in _SPEC_COLUMNS},
        "family": array_min("families"),
    }
    conflict_keys = (
        when(~matches, _blocking_key(name, split_values[name]))
        for name, matches in comparisons.items()
    )
    return (
        join_lookup(vehicles, survivors, ["group_id"])
        .where(col("id") != survivor["id"])
        .select(
            *vehicles.columns,
            survivor["config_id"].alias("merge_into"),
            survivor["name"].alias("merge_into_name"),
            names_where(comparisons).alias("agreements"),
            names_where(
                {name: ~matches for name, matches in comparisons.items()}
            ).alias("conflicts"),
            coalesce(*conflict_keys).alias("dissent"),
        )
    )


def _build_vehicle_profiles(configs: DataFrame, launches: DataFrame) -> DataFrame:
    """Build the comparison attributes and blocking keys (`labels`) for each catalog vehicle."""
    flight_date = when(col("is_outcome_known"), utc_date("net"))
    provider_rank = when(
        col("provider_id").isNotNull(), struct("launches", "provider_id")
    )
    flight_stats = (
        launches.groupBy("config_id", "provider_id")
        .agg(
            count("*").alias("launches"),
            F.min(flight_date).alias("first_day"),
            F.max(flight_date).alias("last_day"),
        )
        .groupBy("config_id")
        .agg(
            F.sum("launches").alias("launches"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            max_by("provider_id", provider_rank).alias("provider_id"),
        )
    )
    family_provider_keys = array_append(
        _family_blocking_keys(), _blocking_key("provider", col("provider_id"))
    )
    maiden_key = _blocking_key("maiden", col("maiden_flight"))
    name_keys = [
        _blocking_key("name", _name_match_key(col(name)))
        for name in ("name", "full_name")
    ]
    capacity_key = _blocking_key(
        "capacity", when(col("leo_capacity") > 0, col("leo_capacity"))
    )
    blocking_keys = concat(
        *(
            _add_prefix(key, array_append(family_provider_keys, maiden_key))
            for key in name_keys
        ),
        _add_prefix(concat(maiden_key, capacity_key), family_provider_keys),
    )
    return (
        current_catalog(configs)
        .join(flight_stats, "config_id", "left")
        .select(
            "id",
            "config_id",
            "name",
            "leo_capacity",
            "launch_mass",
            "provider_id",
            array_compact(_family_blocking_keys()).alias("families"),
            coalesce("launches", lit(0)).alias("launches"),
            coalesce("first_day", "maiden_flight").alias("first_day"),
            coalesce("last_day", "maiden_flight").alias("last_day"),
            array_distinct(blocking_keys).alias("labels"),
        )
    )


def _name_match_key(name: Column) -> Column:
    """Normalize a name and strip its spaces and accents."""
    return translate(normalize_name(name), _ACCENTED + " ", _UNACCENTED)


def _blocking_key(kind: str, value: Column) -> Column:
    """Build a blocking key namespaced by `kind`. Return null if the value is null or empty."""
    text = value.cast("string")
    return when(text != "", format_string(f"{kind} %s;", text))


def _add_prefix(prefix: Column, keys: Column) -> Column:
    return transform(keys, lambda key: concat(prefix, key))


def _family_blocking_keys() -> Column:
    keys = transform(
        "families.id", lambda family_id: _blocking_key("family", family_id)
    )
    return coalesce(keys, array())


def _assign_group_ids(vehicles: DataFrame) -> DataFrame:
    """Add `group_id`, the smallest `id` in the connected component formed by shared `labels`."""
    edges = vehicles.select("id", explode("labels").alias("label")).where(
        "label is not null"
    )
    with_components = vehicles.join(find_components_by_label(edges), "id", "left")
    return with_components.withColumn("group_id", coalesce("group_id", "id"))


def _match_by_thresholds(distance: Column, thresholds: tuple[float, float]) -> Column:
    return when(distance <= thresholds[0], True).when(distance > thresholds[1], False)
