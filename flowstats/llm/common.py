"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from heapq import heapify, heappop, heappush
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowstats.sources.sinks import new_state_path


_in_worker: dict = {}


def made_once(shared, make):
    """``make(shared.value)``, made once in each Python worker for a broadcast value.

    Workers outlive jobs, so what an earlier operator kept is dropped first and
    the memory of one operator is the most that a worker holds.
    """
    if _in_worker.get("shared") is not shared:
        _in_worker.clear()
        _in_worker.update(shared=shared, made=make(shared.value))
    return _in_worker["made"]


def free_name(taken: list[str], base: str) -> str:
    """A column name starting with ``base`` that is not in ``taken`` (case ignored)."""
    used = {name.lower() for name in taken}
    name = base
    while name.lower() in used:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared state folder and read it back.

    This cuts the lineage: results that several later steps read are computed
    once and survive the loss of any executor.
    """
    path = new_state_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs within the block as soon as it ends.

    Otherwise they stay until the driver collects garbage, which may be after the job.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stored_in_buckets(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like ``stored``, laid out by ``key`` so that later joins on it leave these rows in place.

    Spark keeps such a layout with a table's name only, so the table is named
    for as long as it takes to look it up.
    """
    spark = df.sparkSession
    path = new_state_path(spark, purpose)
    name = f"{purpose}_{uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", path).bucketBy(buckets, key).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay, as they lie outside the warehouse
    return rows


def numbered(rows: DataFrame, within: list[str], order: list[str | Column], purpose: str) -> DataFrame:
    """Add ``position``, a row's place from 0 among those with equal ``within`` columns, and ``group_rows``, their number.

    Rows are sorted over all tasks, so a group of any size is spread over as many
    as it needs; a small table of how many rows each task got does the rest.
    Columns in ``within`` must not be null.  ``rows`` is read twice, so it should
    be a stored table.
    """
    ordered = stored(
        rows.orderBy(*within, *order).withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright("_at", 33)), purpose)
    keys = [*within, "_task"]
    parts = ordered.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tasks = Window.partitionBy(*within)
    earlier = F.coalesce(
        F.sum("_rows").over(tasks.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(*keys, (earlier - F.col("_first")).alias("_start"), F.sum("_rows").over(tasks).alias("group_rows"))
    return ordered.join(starts, keys).select(
        *rows.columns, (F.col("_at") + F.col("_start")).alias("position"), "group_rows")


def whole_text(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def pair_slices(rows: DataFrame, keys: list[str], identity: str, limit: int) -> DataFrame:
    """Cut groups of more than ``limit`` rows into slices that meet pairwise.

    Adds ``slice``, ``left_slice`` and ``right_slice``.  A group of at most
    ``limit`` rows keeps one copy of each row, with slices (0, 0).  A larger
    one is cut into slices by a hash of ``identity``, and each row is copied
    to every pair of slices that holds its own, so that all pairs of the group
    still meet, each in a task of at most ``2 * limit`` rows or so.
    ``rows`` is read twice, so it should be a stored table.
    """
    large = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > limit)
        .select(*[F.col(k).alias(f"_large_{k}") for k in keys],
                F.ceil(F.col("_rows") / limit).cast("int").alias("_slices"))
    )
    match = [F.col(k) == F.col(f"_large_{k}") for k in keys]
    own = F.pmod(F.xxhash64(identity), F.coalesce("_slices", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1)
    return (
        rows.join(stored(large, "large-groups"), match, "left")
        .select(*rows.columns, own.alias("slice"), F.explode(others).alias("_other"))
        .select(*rows.columns, "slice",
                F.least("slice", "_other").alias("left_slice"),
                F.greatest("slice", "_other").alias("right_slice"))
    )


#: Parts of a word from which on a queue finds the next merge faster than a search.
_LONG_WORD = 100


def merge_ranked(parts: list[str], ranks: dict[str, int], between: str = "") -> list[str]:
    """Byte-pair merging: join the neighbours of the lowest rank, the leftmost of equals, until none has one.

    ``ranks`` is keyed by both parts with ``between`` in the middle.  ``parts`` is changed; use what is returned.
    """
    if len(parts) > _LONG_WORD:
        return _merge_long(parts, ranks, between)
    none = len(ranks)
    rank = ranks.get
    found = [rank(a + between + b, none) for a, b in zip(parts, parts[1:])]
    while found and (best := min(found)) < none:
        i = found.index(best)
        parts[i] += parts.pop(i + 1)
        del found[i]
        if i:
            found[i - 1] = rank(parts[i - 1] + between + parts[i], none)
        if i < len(found):
            found[i] = rank(parts[i] + between + parts[i + 1], none)
    return parts


def _merge_long(parts: list[str | None], ranks: dict[str, int], between: str) -> list[str]:
    """``merge_ranked`` with a queue of merges, so that time hardly grows faster than the word."""
    end = len(parts)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))

    def rank(i: int) -> int | None:
        if i < 0 or parts[i] is None or after[i] == end:
            return None
        return ranks.get(parts[i] + between + parts[after[i]])

    queue = [(found, i) for i in range(end) if (found := rank(i)) is not None]
    heapify(queue)
    while queue:
        best, i = heappop(queue)
        if rank(i) != best:  # one of the two has been merged since
            continue
        gone = after[i]
        parts[i] += parts[gone]
        parts[gone], after[i] = None, after[gone]
        if after[i] < end:
            before[after[i]] = i
        for at in (before[i], i):
            if (found := rank(at)) is not None:
                heappush(queue, (found, at))
    return [part for part in parts if part is not None]
