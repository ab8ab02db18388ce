"""Turn raw log lines into typed flows, and account for the lines that do not parse.

The daily job needs a valid time; the pair jobs only need a source, a
destination and an integer byte count.  ``classify_lines`` computes every
field and a validity status in one pass of built-in expressions, and the
other operators here filter or count on that status; ``edge_fields`` is the
cheaper pass the pair jobs use, without the time checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.functions import parsing as P

_TOKENS = "_tokens"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``src``, ``dst``, ``bytes`` and ``epoch_s`` to every log line.

    ``status`` is the first failing check among empty, too_short, bad_bytes,
    bad_width and bad_time, or ``ok``.  ``bytes`` is set whenever the line is
    usable by the pair jobs; ``epoch_s`` only when the line is ``ok``.  The
    input's other columns pass through unchanged.
    """
    line = F.col(line_col)
    passed = [F.col(c) for c in lines.columns]
    # Each stage computes its fields once; later stages refer to them by name,
    # which keeps every generated method small enough for whole-stage codegen.
    tokens = F.col(_TOKENS)
    staged = lines.select(*passed, P.line_tokens(line).alias(_TOKENS)).select(
        *passed,
        F.coalesce(F.size(tokens), F.lit(0)).alias("_n"),
        F.get(tokens, 0).alias("_src"),
        F.get(tokens, 1).alias("_dst"),
        P.integer_token(F.get(tokens, 6)).alias("_bytes"),
        F.when(F.size(tokens) == 12, F.get(tokens, 8)).otherwise(F.get(tokens, 7)).alias("_time"),
    )
    staged = staged.select(
        *passed, "_n", "_src", "_dst", "_bytes",
        P.truncated_seconds(F.col("_time")).alias("_seconds"),
    )
    n, byte_count, seconds = F.col("_n"), F.col("_bytes"), F.col("_seconds")
    in_range = seconds.between(P.MIN_EPOCH_S, P.MAX_EPOCH_S)
    status = (
        F.when(line.isNull() | (n == 0), F.lit(P.EMPTY))
        .when(n < 8, F.lit(P.TOO_SHORT))
        .when(byte_count.isNull(), F.lit(P.BAD_BYTES))
        .when(~n.isin(11, 12), F.lit(P.BAD_WIDTH))
        .when(seconds.isNull() | ~in_range, F.lit(P.BAD_TIME))
        .otherwise(F.lit(P.OK))
    )
    usable = n >= 8
    fields = F.struct(
        status.alias("status"),
        F.col("_src").alias("src"),
        F.col("_dst").alias("dst"),
        F.when(usable, byte_count).alias("bytes"),
        F.when(usable & byte_count.isNotNull() & n.isin(11, 12) & in_range, seconds).alias("epoch_s"),
    )
    # The fields come out of a one-row generator so that filters on them stay
    # above it.  Pushed below plain projections, Catalyst would substitute the
    # whole classification into the filter and split each line many times.
    return staged.select(*passed, F.inline(F.array(fields)))


def _fail_on(bad: Column, message: Column) -> Column:
    """A filter predicate that raises ``message`` on any row where ``bad`` holds."""
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True))


def line_reference() -> Column:
    """Error text that names a line's file, offset (``?`` where unknown) and status."""
    return F.concat(
        F.lit("malformed log line: log_file="),
        F.coalesce(F.col("log_file"), F.lit("?")),
        F.lit(" byte_offset="),
        F.coalesce(F.col("byte_offset").cast("string"), F.lit("?")),
        F.lit(" status="),
        F.col("status"),
    )


def _keep(classified: DataFrame, accepted: tuple[str, ...], on_malformed: str) -> DataFrame:
    if on_malformed == "drop":
        return classified.where(F.col("status").isin(*accepted))
    if on_malformed == "fail":
        return classified.where(_fail_on(~F.col("status").isin(*accepted), line_reference()))
    raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")


def parse_timed_flows(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Typed timed flows ``(log_file, byte_offset, src, dst, bytes, epoch_s)`` of the ok lines.

    With ``on_malformed="fail"`` the first line that is not ok ends the run with
    an error naming its file and offset; every line is checked, whichever
    columns the caller later uses.
    """
    kept = _keep(classify_lines(lines), (P.OK,), on_malformed)
    return kept.select("log_file", "byte_offset", "src", "dst", "bytes", "epoch_s")


def edge_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_tokens``, ``src``, ``dst`` and ``bytes`` to every line, without parsing time.

    The pair jobs need nothing else, so they skip the time checks that
    ``classify_lines`` makes; the fields come out of a one-row generator for
    the same reason as there.
    """
    passed = [F.col(c) for c in lines.columns]
    tokens = F.col(_TOKENS)
    fields = F.struct(
        F.coalesce(F.size(tokens), F.lit(0)).alias("n_tokens"),
        F.get(tokens, 0).alias("src"),
        F.get(tokens, 1).alias("dst"),
        P.integer_token(F.get(tokens, 6)).alias("bytes"),
    )
    tokenized = lines.select(*passed, P.line_tokens(F.col(line_col)).alias(_TOKENS))
    return tokenized.select(*passed, F.inline(F.array(fields)))


def parse_pair_flows(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Typed edges ``(log_file, byte_offset, src, dst, bytes)``, as the pair jobs read them.

    Time and extra tokens are not checked: any line with eight tokens and an
    integer byte count is kept.
    """
    if on_malformed == "drop":
        usable = (F.col("n_tokens") >= 8) & F.col("bytes").isNotNull()
        return edge_fields(lines).where(usable).select("log_file", "byte_offset", "src", "dst", "bytes")
    kept = _keep(classify_lines(lines), P.PAIR_USABLE, on_malformed)
    return kept.select("log_file", "byte_offset", "src", "dst", "bytes")


def audit_flow_log(lines: DataFrame) -> DataFrame:
    """Number of lines per validity status, ``(status, n_lines)``."""
    return (
        classify_lines(lines)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not ok, unchanged, with its status."""
    return (
        classify_lines(lines)
        .where(F.col("status") != P.OK)
        .select("log_file", "byte_offset", "line", "status")
    )


def with_day(flows: DataFrame, zone: str | None = None) -> DataFrame:
    """Add ``day``, the calendar date of ``epoch_s`` in ``zone`` (UTC when not given)."""
    if zone is None or zone.upper() == "UTC":
        day = P.unix_day(F.col("epoch_s"))
    else:
        day = P.day_in_zone(F.col("epoch_s"), zone)
    return flows.withColumn("day", day)


def mirror_flows(edges: DataFrame) -> DataFrame:
    """Each edge twice: as ``sent`` by its source and as ``recv`` by its destination.

    The two copies come out of one generator over one scan, so host-centric
    aggregates need a single shuffle.  Columns other than ``src``, ``dst`` and
    ``bytes`` are carried along.
    """
    carried = [c for c in edges.columns if c not in ("src", "dst", "bytes")]
    sent = F.struct(
        F.lit("sent").alias("direction"),
        F.col("src").alias("host"),
        F.col("dst").alias("peer"),
        F.col("bytes").alias("bytes"),
    )
    recv = F.struct(
        F.lit("recv").alias("direction"),
        F.col("dst").alias("host"),
        F.col("src").alias("peer"),
        F.col("bytes").alias("bytes"),
    )
    return edges.select(*carried, F.inline(F.array(sent, recv)))


def first_deliveries(log: DataFrame) -> DataFrame:
    """``(log_file, file_landed_at)`` of the files that don't repeat an earlier file's content.

    Files that hold the same set of ``(byte_offset, line)`` are one delivery,
    whatever their names; the one that landed first stays, the smaller name
    among equals.  Each file is reduced to its number of distinct lines and two
    order-free sums of their hashes before files are compared.
    """
    lines = log.select(
        "log_file", "landed_at", F.xxhash64("byte_offset", "line").alias("_one"), F.hash("line", "byte_offset").alias("_two"))
    distinct = lines.groupBy("log_file", "_one", "_two").agg(F.min("landed_at").alias("landed_at"))
    files = distinct.groupBy("log_file").agg(
        F.min("landed_at").alias("file_landed_at"), F.count(F.lit(1)).alias("_lines"),
        F.bit_xor("_one").alias("_print"), F.sum(F.col("_two").cast("bigint")).alias("_sum"))
    first = F.min(F.struct("file_landed_at", "log_file")).alias("_first")
    return files.groupBy("_lines", "_print", "_sum").agg(first).select("_first.log_file", "_first.file_landed_at")


def delivered_once(log: DataFrame) -> DataFrame:
    """The lines of a log without files that repeat another file's content (see :func:`first_deliveries`)."""
    return log.join(first_deliveries(log).select("log_file"), "log_file", "left_semi")
