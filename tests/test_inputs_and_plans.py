"""Reading odd inputs, finished models, and plans that keep long recordings split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Window
from pyspark.sql import functions as F

from somnus.functions.columns import normalise_event, parse_local_timestamp
from somnus.jobs import inputs, modelling, pipeline
from somnus.operators import ingest, models, sampling, scaling
from somnus.operators.features import Rolling, rolling_features
from somnus.plans.ordered import add_positions, dense_row_ids
from somnus.session import input_bytes, run_folder
from somnus.sources.io import read_annotations, read_bucketed, write_bucketed


def test_timestamps_are_read_by_their_own_offset(spark):
    noon = dt.datetime(2019, 3, 10, 12, 0, 5)
    texts = {
        "2019-03-10T07:00:05-0500": noon,
        "2019-03-10T07:00:05-05:00": noon,
        "2019-03-10T12:00:05Z": noon,
        "2019-03-10T07:00:05.250-0500": noon.replace(microsecond=250_000),
        "2019-03-10T07:00:05": None,
        "2019-03-10": None,
        "not a time-0500": None,
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", F.date_format(parse_local_timestamp("t"), "yyyy-MM-dd HH:mm:ss.SSS").alias("at")).collect()
    assert {r["t"]: r["at"] for r in got} == {t: w and w.isoformat(" ", "milliseconds") for t, w in texts.items()}


def test_labels_lose_all_white_space_at_their_ends(spark):
    rows = spark.createDataFrame([("\tOnset \n",), (" WAKEUP\r",), (None,)], "e string")
    assert [r[0] for r in rows.select(normalise_event("e")).collect()] == ["onset", "wakeup", None]


def test_annotations_from_a_folder_of_csv_files(spark):
    path = run_folder(spark, "csv-test")
    rows = [("a", 1, "onset", 5, "2019-03-10T07:00:05-0500"), ("a", 1, "wakeup", None, None)]
    table = spark.createDataFrame(rows, "series_id string, night int, event string, step long, timestamp string")
    table.write.csv(path, header=True)
    assert sorted(map(tuple, read_annotations(spark, path).collect())) == sorted(rows)


def test_a_model_without_its_trees_is_not_saved(spark):
    path = run_folder(spark, "model-test")
    assert not models.is_saved(spark, path)
    data = spark.createDataFrame([(Vectors.dense([float(i)]), i % 2) for i in range(20)], ["features", "label"])
    models.save(RandomForestClassifier(numTrees=2).fit(data), path)
    assert models.is_saved(spark, path)
    stopped = run_folder(spark, "model-test")
    spark.read.text(path + "/metadata").write.text(stopped + "/metadata")
    assert not models.is_saved(spark, stopped)


def test_long_recordings_stay_split_after_a_join(spark):
    rows = spark.range(400).select(F.when(F.col("id") < 300, "a").otherwise("b").alias("series_id"), F.col("id").alias("step"), F.col("id").alias("pos"), F.lit(1).alias("enmo"))
    names = spark.createDataFrame([("a",)], "series_id string").hint("merge")
    joined = rows.join(names, "series_id")
    features = rolling_features(joined, [Rolling("enmo", "max", 5, "m")], ["series_id", "step"], chunk_rows=64)
    for table, key in ((features, "_chunk"), (add_positions(joined.drop("pos")), "_bucket")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert any("hashpartitioning(series_id" in line and key in line for line in plan.splitlines())


def test_tuning_without_a_second_fold(spark, small_dir):
    found = modelling.tune_boosted_trees(spark, small_dir).toPandas()
    assert len(found) == 4 and found.iloc[0]["rounds"] == 100 and found.iloc[0]["max_depth"] == 7
    assert found["cv_accuracy"].dropna().between(0, 1).all()


def _plan(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def test_prepared_samples_are_read_without_a_shuffle(spark, small_dir):
    stored = inputs.prepared_rows(spark, small_dir, "train")
    assert stored.count() == inputs.raw_train(spark, small_dir).select("series_id", "step").distinct().count()
    rank = F.row_number().over(Window.partitionBy("series_id", "step_bucket").orderBy("step"))
    assert "Exchange" not in _plan(stored.withColumn("again", rank))
    assert stored.withColumn("again", rank).where("again != rank + 1").isEmpty()
    plan = _plan(ingest.rank_in_buckets(inputs.raw_train(spark, small_dir), 8))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_a_stored_table_is_found_without_its_catalog_entry(spark):
    path = run_folder(spark, "bucket-test")
    rows = spark.range(100).select((F.col("id") % 7).alias("a"), "id")
    write_bucketed(rows.repartition(4, "a"), path, "somnus_bucket_test", ["a"], ["id"], 4)
    spark.sql("DROP TABLE somnus_bucket_test")
    back = read_bucketed(spark, path, "somnus_bucket_test", ["a"], ["id"], 4)
    assert "Exchange" not in _plan(back.groupBy("a").count())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_global_numbering_never_joins_by_recording_alone(spark):
    rows = spark.range(500).select(F.when(F.col("id") < 300, "b").otherwise(F.concat(F.lit("a"), F.col("id") % 9)).alias("series_id"), (F.col("id") * 3).alias("step"))
    positioned = add_positions(rows, bucket_width=64)
    want = {(r["series_id"], r["step"]): i for i, r in enumerate(rows.orderBy("series_id", "step").collect())}
    for numbered in (dense_row_ids(rows, bucket_width=64), dense_row_ids(positioned, bucket_width=16, pos="pos")):
        assert {(r["series_id"], r["step"]): r["row_id"] for r in numbered.collect()} == want
        joins = [line for line in _plan(numbered).splitlines() if "Join" in line]
        assert joins and all("_bucket" in line or "_range" in line for line in joins)


def test_only_long_recordings_have_their_deviations_twice(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 90, "long").otherwise("short").alias("series_id"), F.col("id").alias("step"), (F.col("id") % 10).alias("x"))
    found = scaling.deviations_by_part(rows, ["x"], part_steps=50)
    assert {r["series_id"]: r["count"] for r in found.groupBy("series_id").count().collect()} == {"long": 2, "short": 1}
    assert scaling.scale_per_series(rows, ["x"], part_steps=50).count() == 100


@pytest.mark.parametrize("limit", [7, 10, 50, 121, 200])
def test_every_recording_has_its_part_in_a_bounded_sample(spark, limit):
    sizes = {"a": 1, "b": 5, "c": 40, "d": 41, "e": 33, "f": 2}
    rows = spark.createDataFrame([(s, 3 * i, "x") for s, n in sizes.items() for i in range(n)], "series_id string, step long, other string")
    got = sampling.quota_sample(rows, limit).toPandas()
    assert len(got) == min(limit, 122) and not got.duplicated().any()
    kept = got.groupby("series_id").size().to_dict()
    assert kept.keys() == sizes.keys()
    quota = max(kept.values())
    assert all(n in (quota, quota - 1) or n == sizes[s] for s, n in kept.items())


def test_the_extract_has_a_file_for_each_range(spark, small_dir, monkeypatch):
    rows = pipeline.inspection_extract(spark, small_dir)
    files = rows.select(F.input_file_name().alias("file"), "series_id", F.floor(F.col("step") / pipeline.EXTRACT_STEPS)).distinct()
    assert files.count() == files.select("file").distinct().count()
    one = rows.first()["series_id"]
    assert [r[0] for r in pipeline.inspection_extract(spark, small_dir, [one]).select("series_id").distinct().collect()] == [one]


def test_buckets_of_prepared_samples_stay_small():
    for size in (1 << 20, 800 << 20, 5 << 30):
        assert size / inputs.bucket_count(size) <= 16 << 20


def test_shuffles_have_more_parts_for_larger_tables(spark, small_dir, monkeypatch):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    size = input_bytes(spark, inputs.path(small_dir, "train_series"))
    try:
        monkeypatch.setattr(inputs, "SHUFFLE_BYTES", size // 40)
        inputs.prepared_rows(spark, small_dir, "train")
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_code_for_wide_tables_is_split(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    inputs.start(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
