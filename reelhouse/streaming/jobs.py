"""Streaming jobs over review and log drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.dates import parse_log_date

from reelhouse.functions.xml import MALFORMED
from reelhouse.plans.logs import FIELDS, extracted_logs, keep_parsed, log_outcomes, stageable
from reelhouse.plans.reviews import staged_reviews
from reelhouse.schemas import RAW_LOGS, RAW_REVIEWS
from reelhouse.streaming.fact import FOLD_EVERY, changes_stream, members_stream
from reelhouse.streaming.state import start_stateful

LATE_DAYS = 7
JOIN_HOURS = 72
LATE_HOURS = 24


def drop_stream(spark: SparkSession, drops: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``drops/<drop>/`` in landing order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{drops.rstrip('/')}/*")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _available_now(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "0 seconds")


def extract_logs_stream(spark: SparkSession, drops: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Staged and quarantined log rows into one file sink, partitioned by outcome."""
    rows = log_outcomes(drop_stream(spark, drops, RAW_LOGS, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").partitionBy("outcome").outputMode("append")
    return _available_now(writer, checkpoint, available_now).start(output)


def score_reviews_stream(spark: SparkSession, drops: str, stop_words: list[str], output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Scored reviews into a file sink (exactly once across restarts)."""
    rows = staged_reviews(drop_stream(spark, drops, RAW_REVIEWS, max_files_per_trigger), stop_words)
    writer = rows.writeStream.format("parquet").outputMode("append")
    return _available_now(writer, checkpoint, available_now).start(output)


def daily_log_counts_stream(spark: SparkSession, drops: str, output: str, checkpoint: str,
                            late_days: int = LATE_DAYS, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Distinct ids per log date among logs that arrive within ``late_days`` after that date.

    The lateness rule is applied per row, so it does not depend on batching;
    each id and date keeps one small entry in the state store. A watermark on
    the log date would let a single log dated in the future shut out all others. The per-date counts (one row per
    calendar day) are kept in complete mode and the whole table is replaced
    on every batch.
    """
    logs = extracted_logs(drop_stream(spark, drops, RAW_LOGS, max_files_per_trigger))
    dated = keep_parsed(logs, (F.col("log_status") != MALFORMED) & F.col("id_review").isNotNull()).select(
        "id_review", "arrived_at", parse_log_date("log_date").alias("log_date"))
    dated = dated.where(F.col("log_date").isNotNull()).withColumn("log_ts", F.to_timestamp("log_date"))
    on_time = dated.where(F.col("arrived_at") < F.col("log_ts") + F.expr(f"INTERVAL {late_days + 1} DAYS"))
    unique = on_time.dropDuplicates(["log_ts", "id_review"])
    counts = unique.groupBy("log_date").agg(F.count(F.lit(1)).cast("long").alias("ids"))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace)
    return start_stateful(spark, _available_now(writer, checkpoint, available_now))


def dedup_reviews_stream(spark: SparkSession, drops: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """First arrival of each review id, with the ids seen so far kept in the state store.

    The state holds an id and the time of the micro-batch that first brought it, not the
    text. Ids that are new go on beside the micro-batch's own rows, and each takes its
    earliest one from there, so later repeats and corrections are dropped. The clock must
    not fall back behind an earlier micro-batch. Rows are saved under their
    micro-batch's number in ``output``, which replaces them if it is repeated.
    """
    stream = drop_stream(spark, drops, RAW_REVIEWS, max_files_per_trigger).where(F.col("id_review").isNotNull())
    seen = stream.select("id_review", F.current_timestamp().alias("now")).groupBy("id_review").agg(F.min("now").alias("seen_at"))
    new = seen.where(F.col("seen_at") == F.current_timestamp()).select("id_review", F.lit(True).alias("new"))
    rows = stream.withColumn("new", F.lit(False)).unionByName(new, allowMissingColumns=True)

    def save(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct(*RAW_REVIEWS.names), "arrived_at").alias("first")
        firsts = batch.groupBy("id_review").agg(first, F.max("new").alias("new")).where("new").select("first.*")
        firsts.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = rows.writeStream.outputMode("update").foreachBatch(save)
    return start_stateful(spark, _available_now(writer, checkpoint, available_now))


def join_reviews_logs_stream(spark: SparkSession, review_drops: str, log_drops: str, stop_words: list[str],
                             output: str, checkpoint: str, hours: int = JOIN_HOURS,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Each review delivery with the log deliveries of its id arriving within ``hours`` of it.

    Both feeds are read as one stream. Each micro-batch is joined with itself and with the
    deliveries that earlier ones left behind, so Spark joins whole tables instead of looking
    up one row after another in a state store. Deliveries are left behind while a partner may still
    come: for ``hours`` and a day after them, by the feed that is further back. They lie
    beside the checkpoint in two folders used in turn. Pairs are saved under their
    micro-batch's number in ``output``, which replaces them if it is repeated.
    """
    reviews = staged_reviews(drop_stream(spark, review_drops, RAW_REVIEWS, max_files_per_trigger), stop_words)
    reviews = reviews.where(F.col("review_id").isNotNull()).select(
        F.lit(True).alias("is_review"), F.col("review_id").alias("id"), "arrived_at", "positive_review", F.lit(None).cast("string").alias("os"))
    logs = extracted_logs(drop_stream(spark, log_drops, RAW_LOGS, max_files_per_trigger))
    logs = keep_parsed(logs, (F.col("log_status") != MALFORMED) & F.col("id_review").isNotNull()).select(
        F.lit(False).alias("is_review"), F.col("id_review").alias("id"), "arrived_at", F.lit(None).cast("int").alias("positive_review"), "os")

    def held(batch_id: int) -> str:
        return f"{checkpoint}/deliveries/{batch_id % 2}"

    def save(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("is_new", F.lit(True))
        if batch_id:
            earlier = waiting(batch.sparkSession.read.parquet(held(batch_id - 1)), hours + LATE_HOURS)
            rows = rows.unionByName(earlier.withColumn("is_new", F.lit(False)))
        rows.write.mode("overwrite").parquet(held(batch_id))
        pairs_within(spark.read.parquet(held(batch_id)), hours).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = reviews.unionByName(logs).writeStream.foreachBatch(save)
    return _available_now(writer, checkpoint, available_now).start()


def waiting(rows: DataFrame, hours: int) -> DataFrame:
    """The deliveries at most ``hours`` older than the newest of the feed that is further back."""
    newest = rows.agg(*[F.max(F.when(F.col("is_review") == side, F.col("arrived_at"))).alias(name) for name, side in (("review", True), ("log", False))])
    # While one feed has brought nothing, all deliveries of the other are waiting.
    since = newest.select(F.when(F.col("review").isNotNull() & F.col("log").isNotNull(), F.least("review", "log") - F.expr(f"INTERVAL {hours} HOURS")).alias("since"))
    return rows.crossJoin(F.broadcast(since)).where("since is null or arrived_at >= since").drop("since")


def pairs_within(rows: DataFrame, hours: int) -> DataFrame:
    """Reviews and logs of the same id that arrived within ``hours`` of each other, at least one of them new."""
    interval = F.expr(f"INTERVAL {hours} HOURS")
    reviews = rows.where("is_review").select(F.col("id").alias("review_id"), F.col("arrived_at").alias("review_arrived_at"), "positive_review", F.col("is_new").alias("new_review"))
    logs = rows.where("not is_review").select(F.col("id").alias("log_review_id"), F.col("arrived_at").alias("log_arrived_at"), "os", F.col("is_new").alias("new_log"))
    near = F.col("log_arrived_at").between(F.col("review_arrived_at") - interval, F.col("review_arrived_at") + interval)
    joined = reviews.join(logs, (F.col("review_id") == F.col("log_review_id")) & near & (F.col("new_review") | F.col("new_log")))
    return joined.select("review_id", "review_arrived_at", "log_arrived_at", "positive_review", "os")


def _common_events(reviews: DataFrame, logs: DataFrame, stop_words: list[str]) -> DataFrame:
    """Reviews and well-formed (or NULL) logs as one event stream with a shared schema."""
    scored = staged_reviews(reviews, stop_words).where(F.col("review_id").isNotNull())
    r = scored.select(F.lit("review").alias("kind"), F.col("review_id").alias("id"), "arrived_at",
                      F.col("positive_review").cast("int").alias("score"),
                      *[F.lit(None).cast("string").alias(c) for c in FIELDS])
    lg = stageable(extracted_logs(logs)).select(F.lit("log").alias("kind"), F.col("id_review").alias("id"), "arrived_at",
                    F.lit(None).cast("int").alias("score"), *FIELDS)
    return r.unionByName(lg)


def upsert_fact_stream(spark: SparkSession, review_drops: str, log_drops: str, stop_words: list[str],
                       state: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, fold_every: int = FOLD_EVERY) -> list[StreamingQuery]:
    """Start the member and change streams of the continuously maintained fact.

    ``state`` receives ``members/`` and ``changes/``; ``reelhouse.streaming.fact.current_fact``
    reads the fact from them. Each stream keeps its state in the state store
    and records progress under ``checkpoint``.
    """
    def events():
        return _common_events(drop_stream(spark, review_drops, RAW_REVIEWS, max_files_per_trigger),
                              drop_stream(spark, log_drops, RAW_LOGS, max_files_per_trigger), stop_words)

    return [members_stream(events(), f"{state}/members", f"{checkpoint}/members", available_now),
            changes_stream(events(), f"{state}/changes", f"{checkpoint}/changes", available_now, fold_every)]
