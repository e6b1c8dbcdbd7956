"""Keyed stores and the batch archive: retries, deletions, compaction, resume."""

from pyspark.sql import functions as F

from kasbook.sources.store import Archive, KeyedStore


def rows(df):
    return {r.k: r.v for r in df.collect()}


def test_keyed_store_upserts_retries_and_compaction(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), ["k"])
    store.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 1)
    store.upsert(spark.createDataFrame([(1, "c")], "k int, v string"), 2)
    store.upsert(spark.createDataFrame([(1, "c")], "k int, v string"), 2)  # a retried batch
    assert rows(store.current()) == {1: "c", 2: "b"}
    store.upsert(spark.createDataFrame([(2, None)], "k int, v string"), 3, deleted=True)
    assert rows(store.current()) == {1: "c"}
    assert rows(store.current_before(3)) == {1: "c", 2: "b"}
    store.compact(3)
    store.upsert(spark.createDataFrame([(3, "d")], "k int, v string"), 4)
    assert store.base() == 3
    assert rows(store.current()) == {1: "c", 3: "d"}
    assert rows(store.current_before(4)) == {1: "c"}
    store.upsert(spark.createDataFrame([], "k int, v string"), 5)  # an empty batch is fine
    assert rows(store.current()) == {1: "c", 3: "d"}


def test_versioned_store_keeps_greatest_version(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "versions"), ["k"], version="version")
    store.upsert(spark.createDataFrame([(1, "new", 9)], "k int, v string, version bigint"), 1)
    store.upsert(spark.createDataFrame([(1, "old", 3)], "k int, v string, version bigint"), 2)
    assert rows(store.current()) == {1: "new"}


def test_archive_appends_each_batch_once(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    batch = spark.range(10).select(F.col("id"), (F.col("id") / 5 + 1).cast("bigint").alias("batch_no"))
    assert archive.append(batch.where("batch_no = 1"), 1, cursor=4) == 1
    assert archive.append(batch, 2, cursor=9) == 2  # batch 1 is not written again
    assert archive.append(batch, 2, cursor=9) == 2  # a retry adds nothing
    assert archive.read().count() == 10 and archive.cursor() == 9
    empty = spark.createDataFrame([], "id bigint, batch_no bigint")
    assert archive.append(empty, 3, cursor=12) == 3 and archive.cursor() == 12


def test_archive_retry_reuses_the_unfinished_folder(spark, tmp_path):
    from datetime import date

    from kasbook.sources.store import write_marker

    archive = Archive(spark, str(tmp_path / "archive"))
    batch = spark.range(5).select(F.col("id"), F.lit(1).cast("bigint").alias("batch_no"))
    # an append that wrote its rows but stopped before saving the archived batch
    write_marker(spark, f"{archive.path}/_archived", {"batch": 0, "cursor": 0, "pending_day": "2026-01-01"})
    batch.write.parquet(f"{archive.path}/ingest_date=2026-01-01/after_batch=0")
    assert not archive.exists()
    # more has arrived by the time of the retry
    more = batch.unionByName(batch.select(F.col("id") + 5, F.lit(2).cast("bigint")).toDF("id", "batch_no"))
    archive.append(more, 2, cursor=9, ingest_date=date(2026, 1, 2))
    assert archive.read().count() == 10 and archive.last_batch() == 2


def test_poll_numbering_over_many_partitions(spark):
    """Polls hold every id once, in order, however many partitions the journal needs."""
    from pyspark.sql import functions as F

    from kasbook.sources.journal import number_batches

    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "2k")
    try:
        ids = spark.range(0, 60_000, 3, 7).select((F.col("id") * 7 % 60_013).alias("id"))
        rows = number_batches(ids.unionByName(ids), cursor=500, limit=1_000).collect()
    finally:
        spark.conf.set(advisory, before)
    expected = sorted({i * 7 % 60_013 for i in range(0, 60_000, 3)} - set(range(501)))
    got = {r["id"]: (r["position"], r["batch_no"]) for r in rows}
    assert len(rows) == len(expected)
    assert got == {k: (n + 1, n // 1_000 + 1) for n, k in enumerate(expected)}
