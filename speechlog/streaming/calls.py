"""Streaming call monitoring: client sessions, reply matching, host incidents and rate alerts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    session_window,
    struct,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

from speechlog import schemas
from speechlog.functions import clock
from speechlog.functions.audio import is_synthesis_successful
from speechlog.operators import incidents
from speechlog.operators.clients import SESSION_GAP_SECONDS
from speechlog.operators.requests import parse_text_only
from speechlog.plans.copies import deduplicate_stream
from speechlog.plans.ordered import top_per_group
from speechlog.sources.datasets import empty_dataframe
from speechlog.sources.tables import AppendTable, KeyedTable, SnapshotTable
from speechlog.sources.workspace import cached
from speechlog.streaming.runner import (
    QuerySpec,
    RunOptions,
    StreamJob,
    checkpoint_folder,
    get_eviction_watermark_ms,
    idempotent_batch_writer,
)

REPLY_TIMEOUT_SECONDS = 120
MAX_CALLS_PER_MINUTE = 10

# Merge sessions within each partition before the shuffle, so a hot key does not overload one task.
_LOCAL_SESSION_MERGE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_CLIENT_MINUTE_FIELDS = {"client_ip": schemas.STRING, "window_start": schemas.INSTANT}
_ALERT_SCHEMA = schemas.record(
    **_CLIENT_MINUTE_FIELDS, calls=schemas.LONG, exceeded_at=schemas.INSTANT
)


def start_client_sessions(
    calls: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    pause_seconds: int = SESSION_GAP_SECONDS,
    disorder: str = "1 minute",
) -> StreamJob:
    """Write each client session to ``sessions`` after more than ``pause_seconds`` of inactivity.

    ``disorder`` is the watermark delay for out-of-order calls; calls behind the watermark go to
    ``set_aside``. Only open sessions are kept in state. The result includes both open and closed
    sessions.
    """
    client_calls = calls.filter(isnotnull("client_ip")).select(
        "call_id", "client_ip", "received_at"
    )
    sessions = (
        deduplicate_stream(client_calls, "call_id", watermark=("received_at", disorder))
        .groupBy("client_ip", session_window("received_at", f"{pause_seconds} seconds"))
        .agg(F.min("received_at"), F.max("received_at"), count("*"))
        .toDF("client_ip", "session_window", "first_call_at", "last_call_at", "calls")
    )
    columns = ["client_ip", "first_call_at", "last_call_at", "calls"]
    inputs = client_calls.withColumnRenamed("received_at", "time")
    return _start_session_table("sessions", inputs, sessions, columns, output, options)


def start_reply_matching(
    calls: DataFrame,
    replies: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    limit_seconds: int = REPLY_TIMEOUT_SECONDS,
    disorder: str = "1 minute",
) -> StreamJob:
    """Write each call's outcome (``served``, ``failed`` or ``unanswered``) to ``outcomes``.

    A reply matches within ``limit_seconds`` before or after its call, to allow for clock skew. That
    is exactly when both fall into the same session window for their call ID. Session windows also
    deduplicate calls, so this needs one state store where deduplication plus a stream-stream join
    would need five.

    ``disorder`` is the watermark delay for both streams. A call is written and evicted from state
    once both streams pass its timeout, and the result also includes pending calls. A call or reply
    that arrives later than that may have missed its match, and is recorded in ``set_aside``.
    """
    inputs, sessions = _sessionize_calls_and_replies(
        calls, replies, struct("received_at"), limit_seconds, disorder
    )
    wait_micros = clock.micros_between(
        col("call.received_at"), col("reply.finished_at")
    )
    outcome = when(col("reply.served"), "served").when(~col("reply.served"), "failed")
    columns = [
        "call_id",
        outcome.otherwise("unanswered").alias("outcome"),
        wait_micros.alias("wait_micros"),
    ]
    has_call = isnotnull("call")
    return _start_session_table(
        "outcomes", inputs, sessions, columns, output, options, has_call
    )


def start_host_incidents(
    calls: DataFrame,
    replies: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    failures: int = incidents.FAILURES_PER_INCIDENT,
    limit_seconds: int = REPLY_TIMEOUT_SECONDS,
    disorder: str = "1 minute",
) -> StreamJob:
    """Upsert a row into ``incidents`` whenever a host fails ``failures`` consecutive valid calls.

    Calls are matched with replies as in `start_reply_matching`, with late rows recorded in
    ``set_aside``. A call is applied to its host's failure run once no earlier call can still be
    pending, so an incident is upserted as it opens, grows and ends, and is never retracted. Until
    then, calls are buffered between triggers in ``held``, so no trigger scans the history in
    ``judged``. The result also evaluates the remaining calls as if no more data will arrive.
    """
    spark = calls.sparkSession
    checkpoint = checkpoint_folder(output, "judged")
    empty_runs = incidents.find_failure_runs(
        empty_dataframe(spark, incidents.CLASSIFIED_CALL), failures
    )
    runs_table = SnapshotTable(spark, f"{output}/runs", empty_runs.schema)
    buffer_table = SnapshotTable(spark, f"{output}/held", incidents.CLASSIFIED_CALL)
    incidents_table = KeyedTable(
        spark, f"{output}/incidents", incidents.INCIDENT, ["first_call_id"]
    )

    def is_finalized_before(batch_id: int) -> Column:
        # A call closes within two timeouts of arriving: one for its reply, one for the session gap.
        cutoff_ms = (
            get_eviction_watermark_ms(spark, checkpoint, batch_id)
            - 2_000 * limit_seconds
        )
        return col("received_at") < timestamp_millis(lit(cutoff_ms))

    def extend_failure_runs(classified_calls: DataFrame, batch_id: int) -> DataFrame:
        new_calls = classified_calls.filter(~is_finalized_before(batch_id))
        open_run_calls = incidents.open_runs_to_calls(runs_table.read())
        return incidents.find_failure_runs(new_calls.union(open_run_calls), failures)

    def update_incidents(batch_df: DataFrame, batch_id: int) -> None:
        classified_calls = batch_df.union(buffer_table.read())
        is_finalized = is_finalized_before(batch_id + 1)
        runs_table.replace(
            extend_failure_runs(classified_calls.filter(is_finalized), batch_id),
            batch_id,
        )
        incidents_table.upsert(
            incidents.detect_incidents(runs_table.read(), failures), batch_id
        )
        # Replace the buffer last, so that a partially written batch sees the same calls on replay.
        buffer_table.replace(classified_calls.filter(~is_finalized), batch_id)

    valid_calls = parse_text_only(calls).filter(
        isnotnull("hostname") & (col("text") != "")
    )
    call_struct = struct("received_at", "hostname")
    inputs, sessions = _sessionize_calls_and_replies(
        valid_calls, replies, call_struct, limit_seconds, disorder
    )
    served = coalesce("reply.served", lit(False)).alias("served")
    columns = [
        "call.hostname",
        "call_id",
        "call.received_at",
        served,
        lit(1).alias("weight"),
    ]
    job = _start_session_table(
        "judged",
        inputs,
        sessions,
        columns,
        output,
        options,
        isnotnull("call"),
        update_incidents,
    )
    read_classified_calls = job.result

    def read_result() -> DataFrame:
        pending_incidents = incidents.detect_incidents(
            extend_failure_runs(
                read_classified_calls(), incidents_table.commits.next_number()
            ),
            failures,
        )
        return (
            incidents_table.read()
            .filter(isnotnull("recovered_at"))
            .union(pending_incidents)
        )

    job.result = read_result
    return job


def start_rate_alerts(
    calls: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    limit: int = MAX_CALLS_PER_MINUTE,
) -> StreamJob:
    """Upsert a row into ``alerts`` for each client and minute with over ``limit`` distinct calls.

    Calls and their duplicates may arrive in any order, so all are appended to the ``calls`` table,
    partitioned by day, and the minutes affected by a batch are recounted from it. The query is
    stateless and reads only its batch's day partitions. A replayed batch only appends more
    duplicates, which are dropped on read.
    """
    spark = calls.sparkSession
    keys = list(_CLIENT_MINUTE_FIELDS)
    calls_path = f"{output}/calls"
    alerts_table = KeyedTable(spark, f"{output}/alerts", _ALERT_SCHEMA, keys)
    epoch_seconds = unix_seconds("window_start")
    day = clock.utc_date(epoch_seconds)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as batch_calls:
            days, *time_range = batch_calls.agg(
                collect_set(day), F.min(epoch_seconds), F.max(epoch_seconds)
            ).first()
            if not days:
                return
            calls_by_day = batch_calls.withColumn("day", day).hint("rebalance", "day")
            calls_by_day.write.partitionBy("day").mode("append").parquet(calls_path)
            stored_calls = spark.read.schema(batch_df.schema).parquet(
                *(f"{calls_path}/day={d}" for d in days)
            )
            in_time_range = col("window_start").between(
                *(timestamp_seconds(lit(s)) for s in time_range)
            )
            alerts = _build_rate_limit_alerts(
                stored_calls.filter(in_time_range).distinct(), limit
            )
            alerts_table.upsert(
                alerts.join(batch_calls.select(*keys).distinct(), keys), batch_id
            )

    minute = clock.period_start(unix_seconds("received_at"), clock.MINUTE).alias(
        "window_start"
    )
    client_calls = calls.select("call_id", "client_ip", minute, "received_at").dropna(
        subset="client_ip"
    )
    spec = QuerySpec(
        "alerts",
        idempotent_batch_writer(client_calls, update_alerts, alerts_table.commits),
        "0 seconds",
    )
    return StreamJob(spark, output, [spec], options, alerts_table.read)


def _sessionize_calls_and_replies(
    calls: DataFrame,
    replies: DataFrame,
    call_struct: Column,
    limit_seconds: int,
    disorder: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the union of both streams, and the sessions pairing ``call`` and ``reply`` by ID."""
    reply_struct = struct(
        "finished_at",
        is_synthesis_successful(col("error"), col("audio")).alias("served"),
    )
    call_events = calls.select(
        "call_id", col("received_at").alias("time"), call_struct.alias("call")
    )
    reply_events = replies.select(
        "call_id", col("finished_at").alias("time"), reply_struct.alias("reply")
    )
    inputs = call_events.select("call_id", lit("call").alias("kind"), "time")
    sessions = (
        call_events.withWatermark("time", disorder)
        .unionByName(
            reply_events.withWatermark("time", disorder), allowMissingColumns=True
        )
        .groupBy("call_id", session_window("time", f"{limit_seconds} seconds"))
        .agg(F.min("call").alias("call"), F.max("reply").alias("reply"))
    )
    return inputs.union(reply_events.select("call_id", lit("reply"), "time")), sessions


def _start_session_table(
    name: str,
    inputs: DataFrame,
    sessions: DataFrame,
    columns: Sequence[Column | str],
    output: str,
    options: RunOptions,
    predicate: Column | None = None,
    on_sessions_closed: Callable[[DataFrame, int], None] | None = None,
) -> StreamJob:
    """Append sessions matching ``predicate`` to a table as they close.

    The job's result also includes open sessions. ``inputs`` pass through the same query as their
    sessions, so both are checked against the same watermark. Input rows whose ``time`` is at or
    behind it go to ``set_aside``. ``on_sessions_closed`` receives the sessions closed by each
    batch, and may be called twice for the same batch.
    """
    spark = sessions.sparkSession
    checkpoint = checkpoint_folder(output, name)

    def select_output(df: DataFrame) -> DataFrame:
        return (df if predicate is None else df.filter(predicate)).select(*columns)

    sessions_table = AppendTable(
        spark, f"{output}/{name}", select_output(sessions).schema
    )
    late_rows_table = AppendTable(spark, f"{output}/set_aside", inputs.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = timestamp_millis(
            lit(get_eviction_watermark_ms(spark, checkpoint, batch_id))
        )
        with cached(batch_df):
            if not (
                late_rows := batch_df.select("input.*").filter(col("time") <= watermark)
            ).isEmpty():
                late_rows_table.append(late_rows, batch_id)
            closed_sessions = batch_df.filter(isnotnull("closed")).select("closed.*")
            if on_sessions_closed is not None:
                on_sessions_closed(closed_sessions, batch_id)
            sessions_table.append(closed_sessions, batch_id)

    def read_result() -> DataFrame:
        if not sessions_table.commits:
            return sessions_table.read()
        return sessions_table.read().union(
            select_output(_read_open_sessions(sessions, checkpoint))
        )

    combined_stream = (
        select_output(sessions)
        .select(struct("*").alias("closed"))
        .unionByName(
            inputs.select(struct("*").alias("input")), allowMissingColumns=True
        )
    )
    writer = idempotent_batch_writer(
        combined_stream, write_batch, sessions_table.commits
    )
    spec = QuerySpec(name, writer, settings=_LOCAL_SESSION_MERGE)
    return StreamJob(spark, output, [spec], options, read_result)


def _read_open_sessions(sessions: DataFrame, checkpoint: str) -> DataFrame:
    """Read the open sessions from the state store of a stopped or drained query.

    The state holds the key and window, then each aggregation buffer under its function's name. Only
    one min, one max and one count are therefore supported, whose buffers equal their final values.
    """
    state = sessions.sparkSession.read.load(checkpoint, "statestore").select("value.*")
    buffers = state.dtypes[2:]
    aggregates = sessions.dtypes[2:]
    if buffers != [
        (name, dtype) for name, (_, dtype) in zip(("min", "max", "count"), aggregates)
    ]:
        raise RuntimeError(
            f"the state holds {buffers}, which cannot be read as {aggregates}"
        )
    return state.toDF(*state.columns[:2], *sessions.columns[2:])


def _build_rate_limit_alerts(calls: DataFrame, limit: int) -> DataFrame:
    """Return an alert per client and minute with over ``limit`` calls. Expects deduplicated calls."""
    keys = list(_CLIENT_MINUTE_FIELDS)
    first_over_limit = top_per_group(calls, keys, ["received_at"], limit + 1).filter(
        col("rank") > limit
    )
    counts = calls.groupBy(*keys).agg(count("*").alias("calls"))
    return counts.join(
        first_over_limit.withColumnRenamed("received_at", "exceeded_at"), keys
    )
