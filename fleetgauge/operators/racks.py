"""Rack-level correlation of alerts across hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.components import is_cpu_total
from fleetgauge.functions.numbers import floor_div
from fleetgauge.functions.times import SHORT_WINDOW, bucket_number, bucket_start
from fleetgauge.operators.records import with_alert_fields
from fleetgauge.operators.rules import CRITICAL
from fleetgauge.primitives.graphs import component_roots
from fleetgauge.primitives.joins import join_salted
from fleetgauge.primitives.scans import with_running_aggregates, total
from fleetgauge.sources.workspace import materialize

# Hosts per bitmask: a 64-bit integer without its sign bit.
HOSTS_PER_TILE = 63

_HOST_ID_BLOCKS = (2**20, 2**22)


def aggregate_rack_state(
    log: DataFrame, inventory: DataFrame, window_s: int = 300
) -> DataFrame:
    """Aggregate critical alerts and their hosts into mergeable state per rack and window."""
    per_host = (
        with_alert_fields(log)
        .filter(F.col("severity") == CRITICAL)
        .groupBy("host_id", bucket_start("event_ts", window_s).alias("window_start"))
        .agg(F.count("*").alias("n_alerts"), F.min("event_ts").alias("first_ts"))
        .join(_hosts_with_rack(inventory), "host_id")
    )
    return merge_racks(per_host.withColumn("host_ids", F.array("host_id")))


def merge_racks(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per rack and window."""
    host_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("host_ids"))))
    return states.groupBy("rack", "window_start").agg(
        host_ids.alias("host_ids"),
        F.sum("n_alerts").alias("n_alerts"),
        F.min("first_ts").alias("first_ts"),
    )


def detect_rack_events(state: DataFrame, min_hosts: int = 2) -> DataFrame:
    """Return the windows in which at least ``min_hosts`` hosts in a rack had critical alerts."""
    return (
        state.withColumn("n_hosts", F.size("host_ids").cast("bigint"))
        .filter(F.col("n_hosts") >= min_hosts)
        .select("rack", "window_start", "n_hosts", "host_ids", "n_alerts", "first_ts")
    )


def co_alerting_groups(
    log: DataFrame, inventory: DataFrame, hosts_per_tile: int = HOSTS_PER_TILE
) -> DataFrame:
    """Group hosts into connected components based on co-occurring CPU overload alerts.

    Two hosts in a rack are linked if both raised a total-CPU alert in the same short window at
    least twice. To avoid enumerating host pairs, each rack is split into fixed-size tiles, and a
    set of hosts is encoded as one bitmask per tile. A typical rack fits in a single tile and is
    resolved within one row. Only cross-tile edges in larger racks go through the distributed
    connected components search.
    """
    host_bits = materialize(
        _assign_tile_bits(_hosts_with_rack(inventory), hosts_per_tile)
    )
    adjacency = materialize(_build_adjacency_masks(log, host_bits))
    tile_components = materialize(_find_tile_components(adjacency))
    cross_tile_edges = (
        adjacency.filter(F.col("tile") < F.col("own_tile"))
        .join(
            tile_components.select("host_id", F.col("leader").alias("node")), "host_id"
        )
        .groupBy("rack", "tile", "node")
        .agg(F.bit_or("linked").alias("linked"))
        .join(
            tile_components.filter(F.col("host_id") == F.col("leader")),
            ["rack", "tile"],
        )
        .filter(_masks_overlap("linked", "members"))
        .select("node", F.col("leader").alias("other"))
    )
    roots = component_roots(cross_tile_edges).withColumnRenamed("node", "leader")
    # Subtract the self-loop: a host that alerted in two windows appears in its own mask.
    degrees = adjacency.groupBy("host_id").agg(
        (F.sum(F.bit_count("linked")) - 1).alias("n_links")
    )
    host_groups = (
        tile_components.join(roots, "leader", "left")
        .select("host_id", F.coalesce("root", "leader").alias("group_id"))
        .join(degrees, "host_id")
    )
    group_sizes = host_groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return inventory.join(
        host_groups.join(group_sizes, "group_id"), "host_id", "left"
    ).select(
        "host_id",
        F.coalesce("group_id", "host_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _hosts_with_rack(inventory: DataFrame) -> DataFrame:
    return inventory.filter(F.col("rack").isNotNull()).select("host_id", "rack")


def _assign_tile_bits(hosts: DataFrame, hosts_per_tile: int) -> DataFrame:
    """Assign each host a ``tile`` within its rack and a ``bit`` in that tile's bitmask."""
    rank = {"rank": total(F.lit(1))}
    idx = F.col("rank") - 1
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (idx % hosts_per_tile).cast("int")
    )
    return with_running_aggregates(
        hosts, ["rack"], F.col("host_id"), rank, _HOST_ID_BLOCKS
    ).select(
        "host_id",
        "rack",
        floor_div(idx, hosts_per_tile).alias("tile"),
        bit.alias("bit"),
    )


def _build_adjacency_masks(log: DataFrame, host_bits: DataFrame) -> DataFrame:
    """Build the bitmask of ``linked`` hosts for each host and each tile in its rack.

    Hosts that alerted in only one window cannot have links. Hosts with identical alert windows
    have identical links, so window patterns are deduplicated before the join. This keeps a
    rack-wide outage cheap to process.
    """
    windows = F.sort_array(
        F.collect_set(bucket_number("event_ts", SHORT_WINDOW.size_s))
    )
    hosts = materialize(
        log.filter(is_cpu_total("key"))
        .groupBy("host_id")
        .agg(windows.alias("windows"))
        .filter(F.size("windows") > 1)
        .join(host_bits, "host_id")
        .withColumn("pattern", F.unhex(F.md5(F.to_json(F.struct("rack", "windows")))))
    )
    window = F.explode("windows").alias("window")
    window_masks = (
        hosts.select("rack", "tile", "bit", window)
        .groupBy("rack", "window", "tile")
        .agg(F.bit_or("bit").alias("met"))
    )
    preceding_rows = (
        Window.partitionBy("pattern", "tile")
        .orderBy("window")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    patterns = hosts.select("pattern", "rack", "windows").distinct()
    pattern_adjacency = (
        join_salted(
            patterns.select("pattern", "rack", window), window_masks, ["rack", "window"]
        )
        .withColumn(
            "met_again", F.col("met").bitwiseAND(F.bit_or("met").over(preceding_rows))
        )
        .groupBy("pattern", "tile")
        .agg(F.bit_or("met_again").alias("linked"))
        .filter(F.col("linked") != 0)
    )
    host_patterns = hosts.drop("windows").withColumnRenamed("tile", "own_tile")
    return join_salted(host_patterns, pattern_adjacency, ["pattern"]).drop("pattern")


def _find_tile_components(adjacency: DataFrame) -> DataFrame:
    """Find each host's connected component within its tile.

    ``members`` is the component's bitmask and ``leader`` is its lowest host ID.
    """

    def merge_overlapping(components: Column, mask: Column) -> Column:
        overlapping = F.filter(
            components, lambda component: _masks_overlap(component, mask)
        )
        merged = F.aggregate(
            overlapping, mask, lambda acc, component: acc.bitwiseOR(component)
        )
        return F.array_append(F.array_except(components, overlapping), merged)

    components = F.aggregate(
        "hosts.linked", F.array().cast("array<bigint>"), merge_overlapping
    )
    member_hosts = F.filter(
        "hosts", lambda host: _masks_overlap(host["bit"], "members")
    )
    return (
        adjacency.filter(F.col("tile") == F.col("own_tile"))
        .groupBy("rack", "tile")
        .agg(F.collect_list(F.struct("host_id", "bit", "linked")).alias("hosts"))
        .withColumn("members", F.explode(components))
        .select("rack", "tile", "members", member_hosts["host_id"].alias("host_ids"))
        .withColumn("leader", F.array_min("host_ids"))
        .select(
            "rack", "tile", "members", "leader", F.explode("host_ids").alias("host_id")
        )
    )


def _masks_overlap(left: ColumnOrName, right: ColumnOrName) -> Column:
    return as_column(left).bitwiseAND(as_column(right)) != 0
