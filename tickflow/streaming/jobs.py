"""Structured Streaming jobs of the price pipeline.

Each job takes a streaming DataFrame (topic records, or JSON lines from a folder),
an output folder and its own checkpoint folder, starts one or more queries and
returns them. Event-time state is bounded by a watermark (10 s by default):

* statistics are made of panes kept between micro-batches (see ``panes``): a tick's
  contribution to a window is dropped only when that window's end is not after the
  watermark, and a window is emitted once, when final, in one envelope with all others
  that end at that instant;
* the z-score join keeps ticks and statistics until the slower watermark has passed
  their instant, and joins them then (see ``kept``).

Micro-batch outputs are written through ``foreachBatch`` once per batch from a
persisted batch, into ``batch_id`` partitions that appear in one step: a batch
replayed after a failure leaves complete output alone.
"""

from __future__ import annotations

import logging
import threading
from collections import defaultdict, deque
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickflow.functions import floor_to_grid, with_decoded
from tickflow.model import DEFAULT_SPECS, MIN_STD, TICK_INTERVAL_MS, TICK_SCHEMA, WATERMARK_DELAY
from tickflow.operators.envelopes import (
    decode_stats_messages,
    decode_zscore_messages,
    flatten_stats,
    flatten_zscores,
    usable_stats_entries,
)
from tickflow.operators.quotes import classify_quotes
from tickflow.operators.routing import route
from tickflow.operators.scoring import collapse_scores, encode_zscores, nest_zscores, pair_ticks_with_stats
from tickflow.operators.stats import encode_stats, flat_statistics, nested_envelopes
from tickflow.operators.ticks import decode_tick_messages, encode_ticks, first_logged, is_valid_tick
from tickflow.sources.keyed_tables import stats_table
from tickflow.streaming.batches import query_of_batch, read_batches, write_batch
from tickflow.streaming.kept import KeptRows, with_last_batch
from tickflow.streaming.panes import PaneStore

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Micro-batches of one query that the progress log keeps; older ones only count in its sums.
KEPT_BATCHES = 100_000


class ProgressLog(StreamingQueryListener):
    """Every micro-batch of the application's queries; a query itself remembers the last hundred only.

    Listeners hear the queries of one session, so each session gets its own; all write to the same log."""

    batches: dict[str, deque] = defaultdict(lambda: deque(maxlen=KEPT_BATCHES))
    late_rows: dict[str, int] = defaultdict(int)
    ended: dict[str, threading.Event] = defaultdict(threading.Event)
    counted: dict[tuple[str, int], int] = {}
    _sessions: set[str] = set()

    @classmethod
    def listen(cls, spark: SparkSession) -> None:
        """Log the session's queries from now on."""
        session = spark._jsparkSession.sessionUUID()
        if session not in cls._sessions:
            cls._sessions.add(session)
            spark.streams.addListener(cls())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        late = self.counted.pop((str(p.id), int(p.batchId)), None)
        if late is None:
            late = sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators)
        self.late_rows[str(p.runId)] += late
        self.batches[str(p.runId)].append(
            {
                "query": p.name or str(p.id),
                "batch_id": int(p.batchId),
                "input_rows": int(p.numInputRows),
                "late_rows_dropped": late,
                "watermark": (p.eventTime or {}).get("watermark"),
            }
        )

    @classmethod
    def count_late(cls, batch: DataFrame, batch_id: int, rows: int) -> None:
        """Report so many rows of a micro-batch as late, in place of those that Spark's operators dropped."""
        cls.counted[query_of_batch(batch), int(batch_id)] = rows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    @classmethod
    def await_report(cls, query: StreamingQuery) -> str:
        """The query's run id, once the log is complete if the query has ended."""
        run = str(query.runId)
        if not query.isActive and not cls.ended[run].wait(60):
            raise TimeoutError("the progress of an ended query has not arrived")
        return run


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    """Start a query whose state lies in RocksDB, on the executors' disks rather than in
    their heaps, unless the session names another state store."""
    spark = writer._spark  # the stream's own session, which need not be the active one
    ProgressLog.listen(spark)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    if STATE_STORE in spark.conf.getAll:
        return writer.start()
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


class state_partitions:
    """Context manager fixing the number of state partitions of queries started
    inside it (the shuffle partitions a stateful query is first started with are
    kept in its checkpoint for its whole life). Without a number the session's
    ``spark.sql.shuffle.partitions`` holds."""

    def __init__(self, spark: SparkSession, n: int | None = None):
        self.spark, self.old = spark, None
        self.n = n

    def __enter__(self):
        if self.n:
            self.old = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(int(self.n)))
        return self

    def __exit__(self, *exc):
        if self.n:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.old)
        return False


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON lines under ``path`` (any depth) as a stream of ``value`` strings."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(path)


def batch_progress(*queries: StreamingQuery) -> list[dict]:
    """Per micro-batch: query name, batch id, input rows, rows dropped as late and
    the event-time watermark the batch ran with (ISO-8601 UTC text, or None)."""
    return [batch for q in queries for batch in list(ProgressLog.batches[ProgressLog.await_report(q)])]


def late_rows_dropped(*queries: StreamingQuery) -> int:
    """Rows the queries' stateful operators dropped behind the watermark."""
    return sum(ProgressLog.late_rows[ProgressLog.await_report(q)] for q in queries)


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


# Ticks -------------------------------------------------------------------


def typed_ticks(text_values: DataFrame) -> DataFrame:
    """Ticks decoded from a stream of JSON ``value`` strings (tick folders)."""
    return with_decoded(text_values, [], F.col("value"), TICK_SCHEMA)


def decode_ticks_job(messages: DataFrame, out: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                     trigger: dict | None = None) -> StreamingQuery:
    """Decode tick records with the declared schema and write typed ticks to ``out``.

    No row is dropped: the watermark only bounds later stateful steps."""
    decoded = decode_tick_messages(messages).withWatermark("timestamp", delay)
    cols = decoded.select("partition", "offset", "symbol", "price", "timestamp")
    return _start(cols.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, trigger, None)


def dedup_ticks_job(messages: DataFrame, out: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                    trigger: dict | None = None) -> StreamingQuery:
    """One valid tick per (symbol, timestamp), the first logged, emitted once when the
    watermark passes its instant. Later copies of an emitted tick are late and dropped."""
    valid = decode_tick_messages(messages).where(is_valid_tick()).withWatermark("timestamp", delay)
    store, at = KeptRows(f"{checkpoint}/instants", delay), F.unix_micros("timestamp")

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = store.add(batch.where(F.col("symbol").isNotNull()), batch_id, [F.max(at)], lambda closed: at > closed,
                         lambda closed: (at <= closed).cast("int"))
        ProgressLog.count_late(batch, batch_id, kept.late)
        if kept.final > kept.closed:
            write_batch(first_logged(kept.rows.where(at.between(kept.closed + 1, kept.final))), out, batch_id)

    return _start(with_last_batch(valid, messages).writeStream.foreachBatch(publish).outputMode("append"), checkpoint, trigger)


@dataclass
class IngestQueries:
    ticks: StreamingQuery
    rejects: StreamingQuery
    tick_table: str
    tick_messages: str
    rejected: str
    queries: list = field(default_factory=list)


def ingest_job(responses: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = WATERMARK_DELAY,
               interval_ms: int = TICK_INTERVAL_MS, trigger: dict | None = None) -> IngestQueries:
    """Streaming ingest of quote responses.

    Two queries on the same source: rejects with their reason go to
    ``out_dir/rejected``; accepted responses are floored to the tick grid and
    reduced to the smallest-seq response per (symbol, timestamp), emitted when the
    watermark guarantees no smaller seq can still arrive, and published both as a
    typed table and as JSON tick messages."""
    classified = classify_quotes(responses)
    rejects = classified.where(F.col("reason").isNotNull()).select("seq", "status", "body", "reason")
    rq = _start(
        rejects.writeStream.format("parquet").option("path", f"{out_dir}/rejected").outputMode("append"),
        f"{checkpoint_dir}/rejects", trigger, None,
    )
    accepted = classified.where(F.col("reason").isNull()).select(
        "seq", "symbol", "price", floor_to_grid(F.col("received_at"), interval_ms).alias("timestamp")
    )
    ticks = (
        accepted.withWatermark("timestamp", delay)
        .groupBy("symbol", "timestamp")
        .agg(F.min_by(F.struct("price", "seq"), F.col("seq")).alias("f"))
        .select("symbol", "timestamp", "f.price", "f.seq")
    )
    table, messages = f"{out_dir}/tick_table", f"{out_dir}/ticks"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(batch, table, batch_id)
            write_batch(encode_ticks(batch).select("value"), messages, batch_id, fmt="text")
        finally:
            batch.unpersist()

    tq = _start(ticks.writeStream.foreachBatch(publish).outputMode("append"), f"{checkpoint_dir}/ticks", trigger)
    return IngestQueries(tq, rq, table, messages, f"{out_dir}/rejected", [rq, tq])


# Moving statistics ----------------------------------------------------------


def moving_stats_job(ticks: DataFrame, out_dir: str, checkpoint: str, specs=DEFAULT_SPECS,
                     delay: str = WATERMARK_DELAY, trigger: dict | None = None,
                     send: Callable[[DataFrame], None] | None = None, source: DataFrame | None = None) -> StreamingQuery:
    """Final statistics envelopes of a tick stream (symbol, price, timestamp), each
    emitted once after every window ending at it is final; published as a typed
    table (``out_dir/stats_table``) and as JSON messages (``out_dir/stats``), and
    handed to ``send``, such as ``sinks.kafka_topic``, when given. ``source`` is the stream that
    ``ticks`` were decoded from, if any: with it they are decoded once, not twice."""
    valid = ticks.where(is_valid_tick()).select("symbol", "price", "timestamp").withWatermark("timestamp", delay)
    store = PaneStore(f"{checkpoint}/windows", specs, delay)
    table, messages = f"{out_dir}/stats_table", f"{out_dir}/stats"

    def publish(batch: DataFrame, batch_id: int) -> None:
        panes = store.add(batch.where(F.col("symbol").isNotNull()), batch_id)
        ProgressLog.count_late(batch, batch_id, panes.late)
        final = store.final_windows(panes)
        if final is None:
            return
        envelopes = encode_stats(nested_envelopes(final)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(envelopes, table, batch_id)
            write_batch(envelopes.select("value"), messages, batch_id, fmt="text")
            if send:
                send(envelopes)
        finally:
            envelopes.unpersist()

    rows = with_last_batch(valid, ticks if source is None else source)
    return _start(rows.writeStream.foreachBatch(publish).outputMode("append"), checkpoint, trigger)


def provisional_stats_job(ticks: DataFrame, out_dir: str, checkpoint: str, specs=DEFAULT_SPECS,
                          delay: str = WATERMARK_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Early results: every micro-batch emits the windows it changed,
    still open or not, and puts them in place of their earlier values in the keyed table
    ``out_dir/current``. ``current_provisional_stats`` reads it."""
    valid = ticks.where(is_valid_tick()).select("symbol", "price", "timestamp").withWatermark("timestamp", delay)
    store = PaneStore(f"{checkpoint}/windows", specs, delay)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        panes = store.add(batch, batch_id)
        ProgressLog.count_late(batch, batch_id, panes.late)
        changed = store.changed_windows(panes)
        if changed is not None:
            stats_table(batch.sparkSession, f"{out_dir}/current").merge(flat_statistics(changed))

    return _start(valid.writeStream.foreachBatch(upsert).outputMode("update"), checkpoint, trigger, None)


def current_provisional_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current value of every window that was emitted so far."""
    return stats_table(spark, f"{out_dir}/current").read()


# Z-scores -----------------------------------------------------------------


def zscore_job(ticks: DataFrame, stats_entries: DataFrame, out_dir: str, checkpoint: str,
               delay: str = WATERMARK_DELAY, min_std: float = MIN_STD, console_rows: int = 20,
               trigger: dict | None = None, send: Callable[[DataFrame], None] | None = None,
               source: DataFrame | None = None) -> StreamingQuery:
    """Join of valid ticks (symbol, price, timestamp) with statistics entries
    (timestamp, symbol, window, avg_price, std_price) by symbol and instant. Both are streams with a watermark.

    Scores collapse to the largest signed value per label and nest into one
    envelope per (timestamp, symbol), emitted once when the join watermark passes.
    Each micro-batch is computed once and written to a typed table, to JSON
    messages (``out_dir/zscores``) and to the console, and handed to ``send``, such as
    ``sinks.kafka_topic``, when given. ``source`` is the stream that ``stats_entries`` were decoded from,
    if any: with it they are decoded once, not twice."""
    entry = ["window", "avg_price", "std_price"]
    t = ticks.where(is_valid_tick()).select("symbol", "timestamp", "price").withWatermark("timestamp", delay)
    s = stats_entries.select("symbol", "timestamp", *entry).withWatermark("timestamp", delay)
    both = t.withColumn("is_tick", F.lit(True)).unionByName(s.withColumn("is_tick", F.lit(False)), allowMissingColumns=True)
    store, at = KeptRows(f"{checkpoint}/instants", delay), F.unix_micros("timestamp")
    latest = [F.max(F.when(side, at)) for side in (F.col("is_tick"), ~F.col("is_tick"))]
    table, messages = f"{out_dir}/zscore_table", f"{out_dir}/zscores"

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = store.add(batch.where(F.col("is_tick").isNotNull()), batch_id, latest, lambda closed: at > closed,
                         lambda closed: (at <= closed).cast("int"))
        ProgressLog.count_late(batch, batch_id, kept.late)
        if kept.final <= kept.closed:
            return
        final = kept.rows.where(at.between(kept.closed + 1, kept.final))
        pairs = pair_ticks_with_stats(
            final.where("is_tick").select("symbol", "timestamp", "price"),
            final.where("NOT is_tick").select("symbol", "timestamp", *entry), min_std,
        )
        envelopes = encode_zscores(nest_zscores(collapse_scores(pairs))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(envelopes, table, batch_id)
            write_batch(envelopes.select("value"), messages, batch_id, fmt="text")
            if send:
                send(envelopes)
            if console_rows:
                envelopes.show(int(console_rows), truncate=False)
        finally:
            envelopes.unpersist()

    rows = with_last_batch(both, stats_entries if source is None else source)
    return _start(rows.writeStream.foreachBatch(publish).outputMode("append"), checkpoint, trigger)


def stats_entries_stream(stats_text: DataFrame) -> DataFrame:
    """Usable statistics entries from a stream of JSON statistics envelopes."""
    records = stats_text.select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.col("value"),
    )
    return usable_stats_entries(flatten_stats(decode_stats_messages(records))).select(
        "timestamp", "symbol", "window", "avg_price", "std_price"
    )


def stats_entries_from_records(stats_records: DataFrame) -> DataFrame:
    """Usable statistics entries from a stream of statistics topic records."""
    return usable_stats_entries(flatten_stats(decode_stats_messages(stats_records))).select(
        "timestamp", "symbol", "window", "avg_price", "std_price"
    )


# Load ------------------------------------------------------------------


def load_job(zscore_records: DataFrame, window_specs: DataFrame, out_dir: str, checkpoint: str,
             trigger: dict | None = None, send: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Store each micro-batch of z-score envelopes by window label.

    Per batch: the batch is persisted and counted once (the count is logged, and
    kept in ``out_dir/batch_log`` for non-empty batches); an empty batch writes
    nothing; otherwise the
    entries are flattened, routed to their label's collection and written into the
    ``(window, query, batch_id)`` partitions of ``out_dir/store``, which a replay of the
    same batch id overwrites instead of duplicating. The rows also go to ``send``, such
    as ``sinks.mongodb_collections``, when given."""
    envelopes = decode_zscore_messages(zscore_records).select("timestamp", "symbol", "zscores")
    store, batch_log = f"{out_dir}/store", f"{out_dir}/batch_log"

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = batch.count()
            log.info("z-score load batch %d: %d records", batch_id, n)
            if n == 0:
                return
            write_batch(spark.createDataFrame([(n,)], "records BIGINT"), batch_log, batch_id)
            flat = flatten_zscores(batch).select("timestamp", "symbol", "window", "zscore_price")
            rows = route(flat, window_specs).withColumn("query", F.lit(query_of_batch(batch))).withColumn("batch_id", F.lit(int(batch_id)))
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("window", "query", "batch_id")
                .parquet(store)
            )
            if send:
                send(rows)
        finally:
            batch.unpersist()

    return _start(envelopes.writeStream.foreachBatch(store_batch).outputMode("append"), checkpoint, trigger)


def stored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written by ``load_job``: timestamp, symbol, window, zscore_price, collection."""
    schema = "timestamp TIMESTAMP, symbol STRING, zscore_price DOUBLE, collection STRING, window STRING, query STRING, batch_id BIGINT"
    return (
        spark.read.schema(schema)
        .option("basePath", f"{out_dir}/store")
        .parquet(f"{out_dir}/store")
        .select("timestamp", "symbol", "window", "zscore_price", "collection")
    )


def batch_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records per micro-batch of ``load_job``: batch_id, records."""
    return spark.read.parquet(f"{out_dir}/batch_log").select("batch_id", "records")


# Whole flow -----------------------------------------------------------------


@dataclass
class Flow:
    """The queries of a whole flow and what they have stored so far."""

    spark: SparkSession
    load_dir: str
    queries: list[StreamingQuery] = field(default_factory=list)

    @property
    def stored(self) -> DataFrame:
        return stored_rows(self.spark, self.load_dir).select(
            "window", "timestamp", "symbol", "zscore_price", "collection"
        )

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _make_folder(spark: SparkSession, path: str) -> str:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def whole_flow_job(responses: DataFrame, window_specs: DataFrame, specs, out_dir: str, checkpoint_dir: str,
                   delay: str = WATERMARK_DELAY, trigger: dict | None = None) -> Flow:
    """Quote responses to stored per-window z-scores as four staged queries (ingest,
    statistics, scoring, load), linked through JSON message folders, each with its
    own checkpoint. With the default replay trigger each stage runs to the end of
    its available input before the next starts; with a processing-time trigger the
    stages run side by side until the returned flow is stopped. If a stage fails to
    start, those before it are stopped."""
    spark = responses.sparkSession
    live = trigger is not None and "availableNow" not in trigger
    flow = Flow(spark, f"{out_dir}/load")
    # A stage may start before the one that it reads from has written anything.
    tick_folder, stats_folder, score_folder, _ = (
        _make_folder(spark, f"{out_dir}/{name}") for name in ("ingest/ticks", "moving/stats", "scoring/zscores", "load/store")
    )

    def run(*started: StreamingQuery) -> None:
        flow.queries.extend(started)
        if not live:
            await_all(*started)

    try:
        run(*ingest_job(responses, f"{out_dir}/ingest", f"{checkpoint_dir}/ingest", delay, trigger=trigger).queries)
        messages = read_message_stream(spark, tick_folder)
        run(moving_stats_job(typed_ticks(messages), f"{out_dir}/moving", f"{checkpoint_dir}/moving", specs, delay, trigger, source=messages))
        ticks = typed_ticks(read_message_stream(spark, tick_folder))
        messages = read_message_stream(spark, stats_folder)
        run(zscore_job(ticks, stats_entries_stream(messages), f"{out_dir}/scoring", f"{checkpoint_dir}/scoring", delay,
                       console_rows=0, trigger=trigger, source=messages))
        scores = read_message_stream(spark, score_folder).select(
            F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
            F.lit(None).cast("timestamp").alias("timestamp"), F.col("value"),
        )
        run(load_job(scores, window_specs, f"{out_dir}/load", f"{checkpoint_dir}/load", trigger))
    except Exception:
        flow.stop()
        raise
    if not live:
        log.info("whole flow: %d contributions dropped as late", late_rows_dropped(*flow.queries))
    return flow


# Document upserts ----------------------------------------------------------


def document_updates_job(zscore_records: DataFrame, window_specs: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Stream z-score envelopes into a keyed update log for the document store.

    Each micro-batch's routed entries, with their version (broker time, partition,
    offset, array position), go to that batch's partition of ``out_dir/updates``,
    replaced if the batch is replayed. ``current_documents`` merges the log into
    the stored documents."""
    flat = flatten_zscores(decode_zscore_messages(zscore_records)).where(
        F.col("timestamp").isNotNull() & F.col("symbol").isNotNull()
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = route(batch, window_specs).select(
            "window", "timestamp", "symbol", "zscore_price", "logged_at", "partition", "offset", "pos"
        )
        write_batch(rows, f"{out_dir}/updates", batch_id)

    return _start(flat.writeStream.foreachBatch(store).outputMode("append"), checkpoint, trigger)


def current_documents(spark: SparkSession, documents: DataFrame, window_specs: DataFrame, out_dir: str) -> DataFrame:
    """Stored documents with every logged update applied, one row per (window,
    timestamp, symbol): window, timestamp, symbol, zscore_price, collection."""
    from tickflow.operators.documents import upsert_documents

    updates = read_batches(spark, f"{out_dir}/updates")
    return upsert_documents(documents, updates, window_specs)
