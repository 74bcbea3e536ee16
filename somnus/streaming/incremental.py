"""Incremental jobs: keep the prepared tables and reports current as files arrive.

Raw sample and annotation files land in source folders over time, in any
order, with repeated and late rows. Each job is a Structured Streaming query
with its own checkpoint, run with ``availableNow`` so it processes whatever
has arrived and stops; running it again resumes from the checkpoint, so a
stop at any point loses nothing and counts nothing twice.

The chain:

``ingest_samples``      raw samples -> prepared samples (parsed, quantised,
                        de-duplicated by a streaming ``dropDuplicates`` on
                        (series_id, step)), appended through an exactly-once
                        file sink partitioned by recording bucket.
``ingest_annotations``  raw annotations -> normalised, de-duplicated rows, the
                        same way.
``maintain_validity``   per-series annotation counts and validity, a streaming
                        aggregation over the annotation rows (complete mode,
                        one small row per series) written as snapshots.
``maintain_profile``    per-series profile: raw row counts from the raw stream,
                        the rest from the prepared stream, both snapshots.
``maintain_labels``     per-sample labels; every micro-batch rewrites the
                        buckets of the recordings whose samples or annotations
                        changed, recomputed from the prepared tables.
``maintain_events``     stand-in decoded events, rewritten per changed bucket
                        the same way, so a period is revised until its samples
                        are complete and is never stored twice.
``merge_features``      batch upsert of the feature table: recordings whose
                        distinct samples changed are recomputed, others kept.

De-duplication state lives in the state store; it grows with the number of
distinct samples, so large deployments should use the RocksDB state store
(``use_rocksdb_state`` sets it when the session has not chosen one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from somnus.functions.columns import calendar_parts, normalise_event, parse_local_timestamp
from somnus.operators import annotations as ann
from somnus.operators import audits as aud
from somnus.operators import decoding as dec
from somnus.operators.features import full_bank, rolling_features
from somnus.operators.ingest import ANNOTATION_COLUMNS, PREPARED_COLUMNS, parse_series, prepare_series
from somnus.plans.ordered import add_positions
from somnus.schemas import ANNOTATION_SCHEMA, FULL_FEATURES, SERIES_SCHEMA
from somnus.session import use_utc
from somnus.streaming.tables import (
    BUCKET,
    DEFAULT_BUCKETS,
    bucket_of_series,
    in_buckets,
    read_bucketed,
    read_snapshot,
    replace_buckets,
    touched_buckets,
    write_bucketed,
    write_snapshot,
)

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FEATURE_COLUMNS = ["series_id", "step", "timestamp", "hour", *FULL_FEATURES]

VALIDITY_SCHEMA = "series_id string, onset_counts bigint, wakeup_counts bigint, balanced boolean, usable boolean"
ROWS_SCHEMA = "series_id string, rows bigint"
SAMPLE_PROFILE_SCHEMA = (
    "series_id string, samples bigint, first_step bigint, last_step bigint, first_time timestamp, "
    "last_time timestamp, null_anglez bigint, null_enmo bigint"
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the application chose a provider."""
    if not spark.sparkContext.getConf().contains(_STATE_PROVIDER):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BUCKET, IntegerType())])


def _run(writer) -> None:
    """Process everything that has arrived, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


# Streams --------------------------------------------------------------------


def sample_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sample files arriving in ``source`` (Parquet, declared schema)."""
    r = spark.readStream.schema(SERIES_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def annotation_stream(spark: SparkSession, source: str) -> DataFrame:
    """Raw annotation files arriving in ``source`` (Parquet, declared schema)."""
    return spark.readStream.schema(ANNOTATION_SCHEMA).parquet(source)


def _prepared_schema(spark: SparkSession) -> StructType:
    probe = parse_series(spark.createDataFrame([], SERIES_SCHEMA))
    return _with_bucket(probe.select(*PREPARED_COLUMNS).schema)


def _annotation_schema(spark: SparkSession) -> StructType:
    probe = _parse_annotations(spark.createDataFrame([], ANNOTATION_SCHEMA))
    return _with_bucket(probe.schema)


def prepared_stream(spark: SparkSession, prepared_path: str) -> DataFrame:
    """Prepared samples as they are committed by ``ingest_samples``."""
    return spark.readStream.schema(_prepared_schema(spark)).parquet(prepared_path)


def annotation_rows_stream(spark: SparkSession, annotations_path: str) -> DataFrame:
    """Annotation rows as they are committed by ``ingest_annotations``."""
    return spark.readStream.schema(_annotation_schema(spark)).parquet(annotations_path)


# Ingest -----------------------------------------------------------------------


def ingest_samples(
    spark: SparkSession,
    source: str,
    prepared_path: str,
    checkpoint: str,
    n_buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int | None = None,
) -> None:
    """Append newly arrived distinct samples, parsed and quantised, to ``prepared_path``."""
    use_utc(spark)
    use_rocksdb_state(spark)
    rows = (
        parse_series(sample_stream(spark, source, files_per_batch))
        .dropDuplicates(["series_id", "step"])
        .select(*PREPARED_COLUMNS)
        .withColumn(BUCKET, bucket_of_series(n_buckets))
    )
    _run(
        rows.writeStream.format("parquet")
        .option("path", prepared_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(BUCKET)
        .outputMode("append")
    )


def read_prepared(spark: SparkSession, prepared_path: str) -> DataFrame:
    """The prepared samples committed so far (the sink's log lists finished files)."""
    return spark.read.schema(_prepared_schema(spark)).parquet(prepared_path).select(*PREPARED_COLUMNS)


def _parse_annotations(normal: DataFrame) -> DataFrame:
    parsed = normal.select(
        "series_id", "night", "event", "step", parse_local_timestamp("timestamp").alias("timestamp")
    )
    return parsed.withColumns(calendar_parts("timestamp")).select(*ANNOTATION_COLUMNS)


def ingest_annotations(
    spark: SparkSession, source: str, annotations_path: str, checkpoint: str, n_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Append newly arrived annotation rows: labels normalised, one row per (series, night, kind)."""
    use_utc(spark)
    use_rocksdb_state(spark)
    raw = annotation_stream(spark, source)
    normal = raw.withColumn("event", normalise_event("event")).where(F.col("event").isin("onset", "wakeup"))
    rows = _parse_annotations(normal.dropDuplicates(["series_id", "night", "event"])).withColumn(
        BUCKET, bucket_of_series(n_buckets)
    )
    _run(
        rows.writeStream.format("parquet")
        .option("path", annotations_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(BUCKET)
        .outputMode("append")
    )


def read_annotation_rows(spark: SparkSession, annotations_path: str) -> DataFrame:
    return spark.read.schema(_annotation_schema(spark)).parquet(annotations_path).select(*ANNOTATION_COLUMNS)


# Per-series reports -------------------------------------------------------------


def _snapshot_writer(df: DataFrame, root: str, checkpoint: str):
    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_snapshot(batch, batch_id, root))
    )


def maintain_validity(spark: SparkSession, annotations_path: str, snapshot_root: str, checkpoint: str) -> None:
    """Keep per-series onset and wakeup counts, ``balanced`` and ``usable`` current."""
    use_utc(spark)
    use_rocksdb_state(spark)
    _run(_snapshot_writer(ann.validate(annotation_rows_stream(spark, annotations_path)), snapshot_root, checkpoint))


def read_validity(spark: SparkSession, snapshot_root: str) -> DataFrame:
    return read_snapshot(spark, snapshot_root, VALIDITY_SCHEMA)


def maintain_profile(
    spark: SparkSession, source: str, prepared_path: str, profile_root: str, checkpoint_root: str
) -> None:
    """Keep the per-recording profile current: raw rows from the raw stream, the rest from prepared samples."""
    use_utc(spark)
    use_rocksdb_state(spark)
    root = profile_root.rstrip("/")
    ck = checkpoint_root.rstrip("/")
    _run(_snapshot_writer(aud.raw_row_counts(sample_stream(spark, source)), f"{root}/rows", f"{ck}/rows"))
    _run(_snapshot_writer(aud.sample_profile(prepared_stream(spark, prepared_path)), f"{root}/samples", f"{ck}/samples"))


def read_profile(spark: SparkSession, profile_root: str) -> DataFrame:
    root = profile_root.rstrip("/")
    return aud.combine_profile(
        read_snapshot(spark, f"{root}/rows", ROWS_SCHEMA),
        read_snapshot(spark, f"{root}/samples", SAMPLE_PROFILE_SCHEMA),
    )


# Per-row tables rebuilt by bucket -------------------------------------------------


def _changed_series_writer(changed: DataFrame, checkpoint: str, rebuild):
    """Run ``rebuild(buckets)`` for the buckets of the recordings in every micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        buckets = touched_buckets(batch.select("series_id"), rebuild.n_buckets)
        rebuild(buckets)

    return changed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


class _LabelRebuild:
    def __init__(self, spark, prepared_path, annotations_path, labels_path, n_buckets):
        self.spark, self.n_buckets = spark, n_buckets
        self.prepared_path, self.annotations_path, self.labels_path = prepared_path, annotations_path, labels_path

    def __call__(self, buckets: list[int]) -> None:
        if not buckets:
            return
        prepared = in_buckets(self._prepared(), buckets, self.n_buckets)
        rows = in_buckets(self._annotations(), buckets, self.n_buckets)
        labels = labels_of(prepared, rows)
        replace_buckets(labels, buckets, self.n_buckets, self.labels_path)

    def _prepared(self) -> DataFrame:
        return self.spark.read.schema(_prepared_schema(self.spark)).parquet(self.prepared_path)

    def _annotations(self) -> DataFrame:
        return self.spark.read.schema(_annotation_schema(self.spark)).parquet(self.annotations_path)


def labels_of(prepared: DataFrame, annotation_rows: DataFrame) -> DataFrame:
    """Labels of whole recordings: samples of usable series, asleep inside a paired interval."""
    rows = annotation_rows.select(*ANNOTATION_COLUMNS)
    validity = ann.validate(rows)
    usable = ann.usable_series(validity, prepared)
    intervals = ann.sleep_intervals(ann.clean(rows, validity))
    samples = prepared.select(*PREPARED_COLUMNS).join(usable, "series_id", "left_semi")
    return ann.label_samples(samples, intervals).select("series_id", "step", "asleep")


def maintain_labels(
    spark: SparkSession,
    prepared_path: str,
    annotations_path: str,
    labels_path: str,
    checkpoint: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Relabel the recordings whose samples or annotations arrived since the last run."""
    use_utc(spark)
    changed = prepared_stream(spark, prepared_path).select("series_id").unionByName(
        annotation_rows_stream(spark, annotations_path).select("series_id")
    )
    rebuild = _LabelRebuild(spark, prepared_path, annotations_path, labels_path, n_buckets)
    _run(_changed_series_writer(changed, checkpoint, rebuild))


def read_labels(spark: SparkSession, labels_path: str) -> DataFrame:
    return read_bucketed(spark, labels_path)


class _EventRebuild:
    def __init__(self, spark, prepared_path, events_path, n_buckets):
        self.spark, self.n_buckets = spark, n_buckets
        self.prepared_path, self.events_path = prepared_path, events_path

    def __call__(self, buckets: list[int]) -> None:
        if not buckets:
            return
        prepared = self.spark.read.schema(_prepared_schema(self.spark)).parquet(self.prepared_path)
        rows = in_buckets(prepared, buckets, self.n_buckets).select(*PREPARED_COLUMNS)
        replace_buckets(standin_events(rows), buckets, self.n_buckets, self.events_path)


def standin_events(prepared: DataFrame) -> DataFrame:
    """Stand-in decoded events (no row ids) of whole recordings of distinct samples."""
    positioned = add_positions(prepared, "series_id", "step", "pos")
    frame = dec.standin_frame(positioned)
    periods = dec.periods(dec.transitions(frame), unit=float(dec.STANDIN_LIMIT))
    return dec.event_rows(periods)


def maintain_events(
    spark: SparkSession, prepared_path: str, events_path: str, checkpoint: str, n_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Re-decode the recordings whose samples arrived since the last run."""
    use_utc(spark)
    changed = prepared_stream(spark, prepared_path).select("series_id")
    _run(_changed_series_writer(changed, checkpoint, _EventRebuild(spark, prepared_path, events_path, n_buckets)))


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """Stored events with dense row ids in (series_id, step) order."""
    return dec.number_events(read_bucketed(spark, events_path))


# Feature table upsert ---------------------------------------------------------------


def _eligible(raw: DataFrame, annotations: DataFrame) -> DataFrame:
    """Raw samples of recordings not marked unbalanced by their annotations."""
    unbalanced = ann.validate(annotations).where("NOT balanced").select("series_id")
    return raw.join(unbalanced, "series_id", "left_anti")


def feature_rows(raw: DataFrame, annotations: DataFrame) -> DataFrame:
    """The training feature bank of whole recordings (see ``train_feature_bank``)."""
    rows = prepare_series(_eligible(raw, annotations))
    return rolling_features(rows, full_bank(), ["series_id", "step", "timestamp", "hour"]).select(*FEATURE_COLUMNS)


def build_feature_table(raw: DataFrame, annotations: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the whole feature table, partitioned by recording bucket."""
    use_utc(raw.sparkSession)
    write_bucketed(feature_rows(raw, annotations), n_buckets, path)


def _sample_fingerprints(keys: DataFrame) -> DataFrame:
    """Per recording: distinct step count and the XOR of step hashes (keys must be distinct)."""
    return keys.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("step")).alias("_h")
    )


def changed_series(raw: DataFrame, annotations: DataFrame, stored: DataFrame) -> DataFrame:
    """Recordings whose distinct samples differ between the input and the stored table.

    Both sides reduce to one row per recording before they meet; only the
    input side shuffles its (series_id, step) keys once to drop repeats.
    """
    now = _sample_fingerprints(_eligible(raw, annotations).select("series_id", "step").distinct())
    then = _sample_fingerprints(stored.select("series_id", "step"))
    j = now.alias("a").join(then.alias("b"), "series_id", "full_outer")
    differs = (
        F.col("a._n").isNull()
        | F.col("b._n").isNull()
        | (F.col("a._n") != F.col("b._n"))
        | ~F.col("a._h").eqNullSafe(F.col("b._h"))
    )
    return j.where(differs).select("series_id")


def merge_features(raw: DataFrame, annotations: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Bring the feature table at ``path`` up to date with ``raw``; returns the rewritten buckets.

    Only buckets holding changed recordings are recomputed, from whole
    recordings, and replaced; a rerun without new samples rewrites nothing.
    """
    spark = raw.sparkSession
    use_utc(spark)
    stored = read_bucketed(spark, path)
    buckets = touched_buckets(changed_series(raw, annotations, stored), n_buckets)
    if buckets:
        fresh = feature_rows(in_buckets(raw, buckets, n_buckets), annotations)
        replace_buckets(fresh, buckets, n_buckets, path)
    return buckets


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_bucketed(spark, path).select(*FEATURE_COLUMNS)
