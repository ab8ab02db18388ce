"""The traffic graph: hosts are vertices, flows are edges.

The log is reduced to its distinct links first, and read only for that.
Iterative algorithms are then written as repeated DataFrame joins and
aggregations.  Links are partitioned once by (host, salt) and checkpointed: a
small table of hosts with more links than a partition should hold, broadcast to
where links are, gives these hosts several salts, so that no task ever holds a
hub.  Each iteration's small state (one row per host, replicated once per salt) is
cut from its lineage with a reliable checkpoint in the session's checkpoint
folder, so plans stay short and a lost executor recomputes at most one
iteration.  Only scalars (a count, a sum, a maximum) travel to the driver to
decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.sources.sinks import new_state_path, shared_state_dir


def hosts(edges: DataFrame) -> DataFrame:
    """Every host that is the source or destination of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("host")).distinct()


def _cut(df: DataFrame) -> DataFrame:
    shared_state_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """Cut lineage by a written table, for state that a loop joins with itself.

    A checkpoint keeps Spark's estimate of its size.  Joins multiply estimates, so
    after a dozen such rounds the number alone would fill the driver's memory; a
    written table is as large as its files.
    """
    path = new_state_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Links held per partition of the graph's link table; sizes partitions from
# the data, so a small graph is not spread over hundreds of tiny tasks and a
# large one gets as many partitions as it needs.
LINKS_PER_PARTITION = 1_000_000


def _partitions_for(rows: int) -> int:
    return max(1, -(-rows // LINKS_PER_PARTITION))


def _hot(rows: DataFrame, key: str, share: int) -> DataFrame:
    """``(hot, buckets)``: keys with more than ``share`` rows, and over how many partitions to spread them.

    With ``share`` rows in each of ``n`` partitions there are fewer than ``n``
    such keys, so the table is safe to broadcast.
    """
    counts = rows.groupBy(F.col(key).alias("hot")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share)
    return F.broadcast(_cut(counts.select("hot", F.ceil(F.col("_rows") / F.lit(share)).cast("int").alias("buckets"))))


def _salted(links: DataFrame, key: str, other: str, *kept: Column) -> tuple[DataFrame, DataFrame]:
    """Spread each host's links over enough salts that no partition is hot.

    A host gets ``ceil(degree / (links / partitions))`` salts, so an ordinary host
    keeps one and a hub with a third of all links gets about a third of the
    partitions.  A link's salt is a hash of its other end.  Returns the links
    partitioned by ``(key, salt)`` and the ``(key, salt)`` pairs, partitioned by
    ``key``, used to replicate per-host values once per salt, with the aggregates
    ``kept`` of each host's links.  Both are checkpointed; ``links`` should be too.
    """
    total = links.count()
    parts = _partitions_for(total)
    hot = _hot(links, key, max(1, -(-total // parts)))
    salt = F.pmod(F.xxhash64(other), F.coalesce("buckets", F.lit(1))).cast("int")
    salted = links.join(hot, F.col(key) == F.col("hot"), "left").select(*links.columns, salt.alias("salt"))
    by_host = links.groupBy(key).agg(F.count(F.lit(1)).alias("_degree"), *kept).drop("_degree")
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("buckets", F.lit(1)) - 1))
    keys = by_host.join(hot, F.col(key) == F.col("hot"), "left").select(*by_host.columns, salts.alias("salt"))
    return _cut(salted.repartition(parts, key, "salt")), _cut(keys.repartition(parts, key))


def _partition_count(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def hosts_within_hops(edges: DataFrame, start: str, max_hops: int = 3) -> DataFrame:
    """Hosts reachable from ``start`` along directed edges in at most ``max_hops`` hops.

    Breadth-first search over the distinct links: hop ``h``'s frontier is the
    set of destinations of links leaving hop ``h - 1``'s frontier, and each
    host keeps the first hop that reaches it.  ``start`` has 0.  The hops form
    one plan whose shared exchanges Spark reuses; frontiers are sets of hosts,
    so their size is bounded by the number of hosts, never by flows.
    """
    spark = edges.sparkSession
    # Links stay partitioned by (source, salt); a frontier is spread over the
    # same salts, so a hub's links are read by many tasks and never moved.
    links, keys = _salted(_cut(edges.select("src", "dst").distinct()), "src", "dst")
    frontier = spark.createDataFrame([(start,)], "host string")
    reached = frontier.withColumn("hops", F.lit(0))
    for hop in range(1, max_hops + 1):
        by_bucket = frontier.join(keys, frontier.host == keys.src).select("src", "salt")
        frontier = (
            links.join(by_bucket, ["src", "salt"], "left_semi")
            .select(F.col("dst").alias("host"))
            .distinct()
        )
        reached = reached.unionByName(frontier.withColumn("hops", F.lit(hop)))
    return reached.groupBy("host").agg(F.min("hops").cast("int").alias("hops"))


def exposure_timeline(flows: DataFrame, start: str, since: int) -> DataFrame:
    """When each host was first exposed to a compromised one, and by whom: ``(host, exposed_at, exposed_by)``.

    ``start`` counts as exposed at ``since``, by nobody.  A flow exposes its
    destination if its source was exposed before it; of several sources in the
    first such second the smallest is named.  Each round follows the flows of the
    hosts whose time has become earlier, until there are none, so chains of any
    length are found.
    """
    later = flows.where((F.col("epoch_s") > since) & (F.col("src") != F.col("dst")) & (F.col("dst") != start))
    links, keys = _salted(_cut(later.select("src", "dst", "epoch_s").distinct()), "src", "epoch_s")
    parts = _partition_count(keys)
    known = flows.sparkSession.createDataFrame([(start, since, None, True)], "host string, at bigint, by string, moved boolean")
    while True:
        moved = known.where("moved").join(keys, F.col("host") == F.col("src")).select("src", "salt", "at")
        found = links.join(moved, ["src", "salt"]).where(F.col("epoch_s") > F.col("at")).groupBy(F.col("dst").alias("host")).agg(
            F.min(F.struct(F.col("epoch_s").alias("at"), F.col("src").alias("by"))).alias("first"))
        every = known.select("host", F.struct("at", "by").alias("first"), F.col("at").alias("before")).unionByName(
            found.withColumn("before", F.lit(None).cast("bigint")))
        merged = every.groupBy("host").agg(F.min("first").alias("first"), F.min("before").alias("before"))
        earlier = F.col("before").isNull() | (F.col("first.at") < F.col("before"))
        known = _cut(merged.select("host", "first.at", "first.by", earlier.alias("moved")).repartition(parts, "host"))
        if known.where("moved").isEmpty():
            return known.select("host", F.col("at").alias("exposed_at"), F.col("by").alias("exposed_by"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(host, component)``: the smallest host, in byte order, of each connected component.

    Edges are undirected.  A label names a host of the same component.  Each
    round gives every host the smallest label among itself and its neighbours,
    lets the host that its old label named take the new one too, so that whole
    groups move at once, and then lets every host jump to its label's label.  So
    the rounds grow with the logarithm of the longest chain, whatever the order of
    its names.  Labels only decrease, and the rounds end when none changes.  A
    host seen only in self-loops is its own component.
    """
    pairs = _cut(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    both_ways = pairs.where("a != b").select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    # Links stay partitioned by the neighbour they read a label from (salted,
    # so a hub's links spread over many partitions); only labels move.
    links, keys = _salted(_cut(both_ways), "b", "a")
    vertices = hosts(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = _written(vertices.select("host", F.col("host").alias("label")), "host-labels")
    per_partition = max(1, -(-labels.count() // _partition_count(keys)))
    while True:
        by_bucket = labels.join(keys, labels.host == keys.b).select("b", "salt", "label")
        nearest = (
            links.join(by_bucket, ["b", "salt"])
            .groupBy(F.col("a").alias("host"))
            .agg(F.min("label").alias("_near"))
        )
        spread = _written(labels.join(nearest, "host", "left").select(
            "host", F.col("label").alias("_old"), F.least("label", "_near").alias("label")), "host-labels")
        named = spread.where("label < _old").groupBy(F.col("_old").alias("host")).agg(F.min("label").alias("_lower"))
        moved = _written(spread.join(named, "host", "left").select(
            "host", "_old", F.least("label", "_lower").alias("label")), "host-labels")
        jumped = _written(_jumped(moved, per_partition), "host-labels")
        if jumped.where("label < _old").isEmpty():
            return jumped.select("host", F.col("label").alias("component"))
        labels = jumped.select("host", "label")


def _jumped(labels: DataFrame, share: int) -> DataFrame:
    """Give every host its label's label.

    Nearly all hosts come to share one label, so labels of more than ``share``
    hosts are looked up in a small broadcast table and the others by a join.
    """
    hot = _hot(labels, "label", share).drop("buckets")
    via = labels.select(F.col("host").alias("_via"), F.col("label").alias("_via_label"))
    hot_via = via.join(hot, F.col("_via") == F.col("hot")).drop("hot")
    shared = labels.join(F.broadcast(hot_via), F.col("label") == F.col("_via"))
    others = labels.join(hot, F.col("label") == F.col("hot"), "left_anti").join(via, F.col("label") == F.col("_via"))
    return shared.unionByName(others).select("host", "_old", F.least("label", "_via_label").alias("label"))


def host_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, steps_per_check: int = 10,
) -> DataFrame:
    """PageRank of hosts with links weighted by bytes, ``(host, rank)``; ranks sum to 1.

    A link ``a -> b`` carries the bytes of all flows from ``a`` to ``b``; self
    links and links with no positive total are dropped.  A host with no
    remaining out-link is dangling and spreads its rank evenly over all hosts.

    With dangling rank spread like the teleport term, PageRank is the
    normalised solution of ``x = (1 - d) / N + d * P'x``, where dangling hosts
    simply have no out-links.  That iteration needs no global sum per step, so
    several steps run as one plan between checkpoints, and the result is
    normalised once at the end.  It stops when no value changes by more than
    ``tolerance`` relative to itself over ``steps_per_check`` steps.
    """
    pairs = _cut(edges.groupBy("src", "dst").agg(F.sum("bytes").alias("w")))
    vertices = _cut(hosts(pairs))
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(0.0))
    # Links are partitioned by (source, salt) once and kept that way, a hub's
    # links spread over many salts; each step replicates the small rank
    # table once per salt and shuffles only it and the contributions.
    links, keys = _salted(
        pairs.where((F.col("src") != F.col("dst")) & (F.col("w") > 0)), "src", "dst", F.sum("w").cast("double").alias("_total"))
    parts = _partition_count(keys)
    teleport = (1.0 - damping) / n
    base = vertices.select("host", F.lit(teleport).alias("_c"))

    def step(x: DataFrame) -> DataFrame:
        # x is referenced once, so chained steps grow the plan linearly.
        by_bucket = x.join(keys, x.host == keys.src).select("src", "salt", (F.col("x") / F.col("_total")).alias("_share"))
        flow = links.join(by_bucket, ["src", "salt"]).select(
            F.col("dst").alias("host"), (F.lit(damping) * F.col("w") * F.col("_share")).alias("_c")
        )
        summed = flow.unionByName(base).groupBy("host").agg(F.sum("_c").alias("x"))
        return summed.repartition(parts, "host")

    x = _cut(vertices.select("host", F.lit(1.0 / n).alias("x")).repartition(parts, "host"))
    while True:  # every step shrinks the change by the damping factor at least
        previous = x
        for _ in range(steps_per_check):
            x = step(x)
        x = _cut(x)
        change = (
            x.join(previous.select("host", F.col("x").alias("_prev")), "host")
            .agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x")))
            .first()[0]
        )
        if change is None or change <= tolerance:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("host", (F.col("x") / F.lit(total)).alias("rank"))
