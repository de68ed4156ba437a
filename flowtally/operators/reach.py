"""Exact two-hop neighbourhood sizes, computed without enumerating the node pairs around a hub.

A node's two-hop reach is the union of its neighbours' neighbourhoods. Members are assigned dense
ids, and each neighbourhood is stored in buckets of 32,768 ids: as bitmaps if it is dense enough
(the node is then a *hub*), and as arrays otherwise. Bitmaps are unioned once per distinct set of
hubs, so a hub with a million neighbours costs 31 bitmaps per set that contains it instead of half
a trillion pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.operators.ordered import add_row_numbers
from flowtally.operators.skew import SkewJoin, lookup
from flowtally.plans.scratch import materialize
from flowtally.plans.sizing import get_parallelism


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.substr(bitmap, F.shiftright(position, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8).eqNullSafe(1)


def _hash_hub_sets(hub_edges: DataFrame) -> DataFrame:
    """Hash the set of hubs adjacent to each ``node`` into a 128-bit ``hub_set`` signature."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), "middle")).alias(half)
        for half in ("low", "high")
    ]
    return hub_edges.groupBy("node").agg(F.struct(*hashes).alias("hub_set"))


def _union_bitmaps(hubs_by_set: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Union the hub bitmaps into one ``bitmap`` per ``hub_set`` and ``bucket``."""
    middle_join = SkewJoin(hubs_by_set, ["middle"])
    window = Window.partitionBy("hub_set", "bucket")
    # Repartition explicitly: the rows are few but expensive, so sizing by bytes gives too few tasks.
    repartitioned = hubs_by_set.repartition(
        get_parallelism(hubs_by_set.sparkSession), "hub_set"
    )
    bitmap_keys = middle_join.join(repartitioned, bitmaps.select("middle", "bucket"))
    # The aggregate needs sorted input. This window forces the sort before the join adds 4 KB per row.
    sorted_keys = bitmap_keys.withColumn("hubs", F.count("*").over(window)).filter(
        "hubs > 0"
    )
    joined = lookup(sorted_keys, bitmaps, ["middle", "bucket"])
    return joined.groupBy("hub_set", "bucket").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )


def count_two_hop_reach(
    edges: DataFrame, members: DataFrame, bitmap_from: int = 64
) -> DataFrame:
    """Count the other members ``one_step`` and ``two_steps`` away from each ``node`` in ``members``.

    ``edges`` must contain ``node, neighbour`` in both directions. Paths may pass through any node,
    but only members are counted, each once at its shortest distance. Neighbourhoods averaging at
    least ``bitmap_from`` members per bucket are stored as bitmaps; this does not affect the result.
    """
    members = materialize(add_row_numbers(members.select("node"), "number", ["node"]))
    edges = edges.select("node", F.col("neighbour").alias("middle")).filter(
        "node != middle"
    )
    member_edges = materialize(lookup(edges, members, ["node"]).distinct())
    position = F.bitmap_bit_position("number").cast("int")
    buckets = materialize(
        member_edges.groupBy(
            "middle", F.bitmap_bucket_number("number").alias("bucket")
        ).agg(F.collect_list(position).alias("positions"))
    )
    bucket_size = F.size("positions")
    is_hub = (F.avg(bucket_size) >= bitmap_from).alias("hub")
    degrees = materialize(
        buckets.groupBy("middle").agg(F.sum(bucket_size).alias("fan"), is_hub)
    )
    hubs = degrees.filter("hub").select("middle")
    bitmaps = materialize(
        lookup(member_edges, hubs, ["middle"], "semi")
        .groupBy("middle", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(position).alias("bitmap"))
    )

    # Add self-loops so that each member covers its own neighbourhood as well as its neighbours'.
    first_hops = member_edges.select("node", "middle").union(
        members.select("node", "node")
    )
    middle_join = SkewJoin(first_hops, ["middle"])
    hub_edges = middle_join.join(first_hops, hubs, "semi")
    hub_sets = materialize(_hash_hub_sets(hub_edges))
    representatives = hub_sets.groupBy("hub_set").agg(F.min("node").alias("node"))
    hubs_by_set = materialize(
        SkewJoin(first_hops, ["node"]).join(hub_edges, representatives).drop("node")
    )
    set_sizes = (
        _union_bitmaps(hubs_by_set, bitmaps)
        .groupBy("hub_set")
        .agg(F.sum(F.bitmap_count("bitmap")))
    )
    hub_reach = lookup(
        hub_sets, materialize(set_sizes.toDF("hub_set", "reached")), ["hub_set"]
    )

    repartitioned = first_hops.repartition(
        get_parallelism(first_hops.sparkSession), "node", "middle"
    )
    non_hub_reach = materialize(
        middle_join.join(repartitioned, buckets.join(hubs, "middle", "anti"))
        .select("node", "bucket", F.explode("positions").alias("position"))
        .groupBy("node", "bucket")
        .agg(F.collect_set("position").alias("positions"))
        .join(hub_sets, "node", "left")
    )
    required_hubs = hubs_by_set.join(
        non_hub_reach.select("hub_set").distinct(), "hub_set", "semi"
    )
    new_positions = F.filter(
        "positions", lambda pos: ~_is_bit_set(F.col("bitmap"), pos)
    )
    # Force a sort-merge join: even with few rows, the unioned bitmaps are too large to broadcast.
    hub_set_join = SkewJoin(non_hub_reach, ["hub_set", "bucket"])
    set_bitmaps = hub_set_join.replicated(_union_bitmaps(required_hubs, bitmaps)).hint(
        "merge"
    )
    with_bitmaps = hub_set_join.salted(non_hub_reach).join(
        set_bitmaps, hub_set_join.salted_key, "left"
    )

    reach = (
        hub_reach.select("node", "reached")
        .union(with_bitmaps.select("node", F.size(new_positions)))
        .union(members.select("node", F.lit(0)))
        .groupBy("node")
        .agg(F.sum("reached").alias("reached"))
        .join(degrees.withColumnRenamed("middle", "node"), "node", "left")
    )
    # Subtract 1 because any node with a neighbour also reaches itself in two hops.
    two_hop_count = F.greatest(F.col("reached") - 1 - or_zero("fan"), F.lit(0))
    return reach.select(
        "node", or_zero("fan").alias("one_step"), two_hop_count.alias("two_steps")
    )
