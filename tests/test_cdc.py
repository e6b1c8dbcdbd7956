"""Change events, decoding, the replica and the inventory log."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kasbook.operators import cdc, inventory
from kasbook.plans import cdc_jobs, cdc_sql
from kasbook.schemas import SOURCE_SCHEMAS
from tests.support import assert_same_rows, scale_dir

@pytest.fixture(scope="module")
def small_log(spark):
    """order_timestamps gains a ``note`` column at lsn 4; messages use the definition in force.

    The relations and messages are made up for the test.
    """
    relations = spark.createDataFrame([
        (1, 7, "public", "order_timestamps", ["id", "order_status"], ["int8", "text"]),
        (4, 7, "public", "order_timestamps", ["id", "order_status", "note"], ["int8", "text", "text"]),
    ], SOURCE_SCHEMAS["wal_relations"])
    now = datetime(2026, 1, 1)
    messages = spark.createDataFrame([
        (2, 10, "insert", 7, [("t", "1"), ("t", "created")], now),
        (2, 10, "insert", 7, [("t", "1"), ("t", "created")], now),  # delivered again after a reconnect
        (3, 10, "commit", None, None, now),
        (5, 11, "update", 7, [("t", "1"), ("t", "completed"), ("u", None)], now),
        (6, 12, "update", 7, [("t", "1"), ("t", "return"), ("n", None)], now),
        (7, 13, "delete", 7, [("t", "1"), ("n", None), ("n", None)], now),
        (8, 14, "truncate", 7, None, now),
        (9, 15, "insert", 7, [("t", "2"), ("t", "créé  "), ("t", "x")], now),
    ], SOURCE_SCHEMAS["wal_messages"])
    return messages, relations


def test_normalize_names_cells_by_definition_in_force(small_log):
    messages, relations = small_log
    rows = {r.lsn: r for r in cdc.cdc_normalize(messages, relations, event_time_us=5).collect()}
    assert sorted(rows) == [2, 5, 6, 7, 9]
    assert rows[2].data == {"id": "1", "order_status": "created"}
    assert rows[5].data == {"id": "1", "order_status": "completed"}
    assert rows[6].data == {"id": "1", "order_status": "return", "note": None}
    assert rows[7].data == {"id": "1", "order_status": None, "note": None}
    assert rows[9].data["order_status"] == "créé  "
    assert rows[2].source_metadata.asDict() == {"table": "order_timestamps", "schema": "public",
                                                "database": "marketplace"}
    assert rows[2].old_data is None and rows[2].timestamp == 5


def test_route_json_round_trips(small_log):
    messages, relations = small_log
    routed = cdc.cdc_route(cdc.cdc_normalize(messages, relations, event_time_us=5), after_lsn=5).collect()
    assert sorted(r.lsn for r in routed) == [6, 7, 9]
    line = json.loads([r.json for r in routed if r.lsn == 9][0])
    assert line == {"source_metadata": {"table": "order_timestamps", "schema": "public", "database": "marketplace"},
                    "mod_type": "insert", "data": {"id": "2", "order_status": "créé  ", "note": "x"},
                    "old_data": None, "timestamp": 5}


def test_unknown_kind_and_missing_definition_fail(spark, small_log):
    messages, relations = small_log
    bad_kind = spark.createDataFrame([(20, 1, "message", 7, [("t", "1"), ("t", "a")], datetime(2026, 1, 1))],
                                     SOURCE_SCHEMAS["wal_messages"])
    with pytest.raises(Exception, match="unknown change message kind"):
        cdc.cdc_normalize(bad_kind, relations).collect()
    early = spark.createDataFrame([(0, 1, "insert", 7, [("t", "1"), ("t", "a")], datetime(2026, 1, 1))],
                                  SOURCE_SCHEMAS["wal_messages"])
    with pytest.raises(Exception, match="no relation definition"):
        cdc.cdc_normalize(early, relations).collect()


def test_asof_lookup_across_buckets(spark):
    from kasbook.operators.asof import asof_latest

    left = spark.createDataFrame([(1, 5), (1, 25), (1, 1000), (2, 7), (1, 3)], "k int, o bigint")
    right = spark.createDataFrame([(1, 4, "a"), (1, 20, "b"), (2, 100, "c")], "k int, o bigint, v string")
    got = {(r.k, r.o): r.out for r in asof_latest(left, right, "k", "o", "v", "out", bucket_width=8).collect()}
    assert got == {(1, 5): "a", (1, 25): "b", (1, 1000): "b", (2, 7): None, (1, 3): None}


def test_replica_applies_changes_and_resumes(spark, small_log, tmp_path):
    from kasbook.streaming.cdc import Replica

    messages, relations = small_log
    events = cdc.cdc_normalize(messages, relations, event_time_us=5)
    replica = Replica(spark, str(tmp_path / "replica"))
    replica.apply(events.where("lsn <= 5"))
    (row,) = replica.table().collect()
    assert (row.id, row.order_status, row.last_lsn) == (1, "completed", 5)
    replica.apply(events)
    replica.apply(events)  # replaying changes nothing
    rows = {r.id: r for r in replica.table().collect()}
    assert list(rows) == [2] and (rows[2].order_status, rows[2].note, rows[2].last_lsn) == ("créé  ", "x", 9)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", ["cdc_normalize", "cdc_route", "cdc_decode"])
def test_cdc_query_matches_reference_sql(spark, name, folder):
    path = scale_dir(folder)
    assert_same_rows(getattr(cdc_jobs, name)(spark, path), getattr(cdc_sql, name.upper() + "_SQL"), path)


def test_row_messages_without_relation_fail_the_job(spark):
    # the odd copy has insert and update messages with no relation id or no cells
    with pytest.raises(Exception, match="no relation definition|cell count differs"):
        cdc_jobs.cdc_normalize(spark, scale_dir("odd")).collect()


def test_inventory_images_and_quarantine(spark):
    # audit rows made up for the test
    log = spark.createDataFrame([
        (1, "INSERT", None, '{"id": 1, "sku_id": 5, "stock_ready": "12", "price": 10.5, "extra": 1}',
         datetime(2026, 1, 1)),
        (2, "UPDATE", '{"id": 1, "sku_id": 5}', '{"id": 2, "sku_id": 5, "stock_ready": 7}', datetime(2026, 1, 2)),
        (2, "UPDATE", '{"id": 1, "sku_id": 5}', '{"id": 2, "sku_id": 5, "stock_ready": 7}', datetime(2026, 1, 2)),
        (3, "INSERT", None, '{"id": 3, "sku_id": 6', datetime(2026, 1, 3)),  # truncated image, made up
        (4, "INSERT", None, '{"id": 4, "sku_id": 8, "stock_ready": "many"}', datetime(2026, 1, 3)),
        (5, "INSERT", None, '{"id": 5, "sku_id": 9}', datetime(2026, 1, 3)),
        (6, "DELETE", '{"id": 5, "sku_id": 9}', None, datetime(2026, 1, 4)),
    ], SOURCE_SCHEMAS["inventory_log"])
    changes = inventory.inventory_changes(log)
    reasons = {r.id: r.reasons for r in changes.collect()}
    assert reasons == {1: [], 2: [], 3: ["invalid_new_image"], 4: ["bad_field"], 5: [], 6: []}
    latest = {r.sku_id: r for r in inventory.inventory_latest_state(changes).collect()}
    assert list(latest) == [5]
    assert (latest[5].stock_ready, latest[5].log_id) == (7, 2)


def test_inventory_latest_state_equals_brute_force(spark, sf01):
    import pandas as pd

    changes = cdc_jobs.inventory_changes(spark, sf01).toPandas()
    clean = changes[changes.reasons.map(len) == 0].sort_values(["change_at", "id"])
    expected = {}
    for row in clean.itertuples():
        expected[row.sku_id] = row
    expected = {k: v for k, v in expected.items() if v.action != "DELETE" and pd.notna(k)}
    got = {r.sku_id: r for r in cdc_jobs.inventory_latest_state(spark, sf01).collect()}
    assert set(got) == set(expected)
    for sku, row in got.items():
        assert row.log_id == expected[sku].id
        assert row.stock_ready == expected[sku].new_image["stock_ready"]


def test_inventory_poll_takes_the_next_distinct_ids(spark, sf01):
    from kasbook.sources.tables import Sources

    polled = cdc_jobs.inventory_poll(spark, sf01, cursor=0, limit=400)
    ids = sorted(r.id for r in polled.select("id").collect())
    expected = [r.id for r in Sources(spark, sf01).inventory_log.select("id").distinct().orderBy("id").limit(400).collect()]
    assert ids == expected


def test_capture_retry_keeps_emitted_lines(spark, small_log, tmp_path):
    from kasbook.streaming.cdc import Capture

    messages, relations = small_log
    capture = Capture(spark, str(tmp_path / "capture"), relations, event_time_us=5)
    capture.emit(messages, 1)
    capture.emit(messages, 1)  # the same micro-batch again, after its position was saved
    assert sorted(r.lsn for r in capture.emitted().collect()) == [2, 5, 6, 7, 9]


@pytest.mark.parametrize("kind, relation, cells, message", [
    ("insert", 99, [("t", "1")], "no relation definition"),
    ("insert", 7, [("t", "1")], "cell count differs"),
    (None, 7, [("t", "1"), ("t", "a"), ("n", None)], "unknown change message kind"),
])
def test_choosing_tables_hides_no_bad_message(spark, small_log, kind, relation, cells, message):
    messages, relations = small_log
    schema = SOURCE_SCHEMAS["wal_messages"]
    # A message made up to be invalid, after the valid ones.
    bad = spark.createDataFrame([(20, 1, kind, relation, cells, datetime(2026, 1, 1))], schema)
    events = cdc.cdc_normalize(messages.unionByName(bad), relations)
    with pytest.raises(Exception, match=message):
        events.collect()
    if kind:
        with pytest.raises(Exception, match=message):
            cdc.cdc_route(events).collect()


def test_numbers_decode_exactly_or_fail(spark):
    rows = spark.createDataFrame([("1.20",), ("-7",), ("3.4500",), (None,)], "v string")
    decoded = [r.x for r in rows.select(cdc.decode_cell(rows.v, "numeric(18,2)").alias("x")).collect()]
    assert decoded == [Decimal("1.20"), Decimal("-7.00"), Decimal("3.45"), None]
    for text in ("1.239", "12345678901234567.00", "NaN"):
        bad = spark.createDataFrame([(text,)], "v string")
        with pytest.raises(Exception, match="cannot convert to numeric"):
            bad.select(cdc.decode_cell(bad.v, "numeric(18,2)")).collect()


def replayed(messages, columns, conversions):
    """Every state of a table while its messages are applied one by one, and the last states."""
    table, versions = {}, []
    for m in sorted({r.lsn: r for r in messages}.values(), key=lambda r: r.lsn):
        if m.kind == "truncate":
            for version in table.values():
                version["valid_to"] = m.commit_time
            table = {}
            continue
        cells = {c: cell for c, cell in zip(columns, m.cells)}
        key = int(cells["id"].value)
        previous = table.pop(key, None)
        if previous:
            previous["valid_to"] = m.commit_time
        if m.kind == "delete":
            continue
        row = {c: (previous or {}).get(c) if cell.kind == "u" else
               None if cell.value is None else conversions.get(c, str)(cell.value) for c, cell in cells.items()}
        table[key] = {**row, "from_lsn": m.lsn, "valid_from": m.commit_time, "valid_to": None}
        versions.append(table[key])
    return versions, table


def moment(text):
    return datetime.fromisoformat(text + ":00" if text[-3] in "+-" else text).replace(tzinfo=None)


PROFILE_TYPES = {"id": int, "is_active": "t".__eq__, "rating": float, "updated_at": moment}


def version_rows(rows):
    return sorted(tuple(r[c] for c in (
        "id", "name", "settings", "is_active", "rating", "updated_at", "from_lsn", "valid_from", "valid_to"))
        for r in rows)


def test_profile_history_equals_replay(spark, sf01):
    from kasbook.sources.tables import Sources

    src = Sources(spark, sf01)
    messages = src.wal_messages.where("relation_id = 16520").collect()
    versions, _ = replayed(messages, [c for c, *_ in cdc.table_columns(src.wal_relations, "shop_profiles")], PROFILE_TYPES)
    got = cdc_jobs.shop_profile_history(spark, sf01).collect()
    assert len(got) > 50 and version_rows(got) == version_rows(versions)


@pytest.mark.parametrize("width", [3, 1 << 24])
def test_row_versions_over_truncates_and_buckets(spark, width):
    from kasbook.operators import history

    # Random changes of few rows, made up for the test.
    rng = random.Random(5)
    relation = spark.createDataFrame([(0, 7, "public", "t", ["id", "name"], ["int8", "text"])],
                                     SOURCE_SCHEMAS["wal_relations"])
    log = []
    for lsn in range(1, 120):
        kind = rng.choice(["insert", "update", "update", "update", "delete", "truncate"] if lsn % 9 == 0
                          else ["insert", "update", "update", "delete"])
        name = rng.choice([("t", f"n{lsn}"), ("u", None), ("u", None), ("n", None)])
        cells = None if kind == "truncate" else [("t", str(rng.randrange(3))), name]
        log.append((lsn, lsn, kind, 7, cells, datetime(2026, 1, 1, 0, lsn // 4 % 60)))
    messages = spark.createDataFrame(log + log[:9], SOURCE_SCHEMAS["wal_messages"])
    columns = (("id", "int8"), ("name", "text"))
    events = cdc.cdc_normalize(messages, relation, event_time_us=F.unix_micros("commit_time"))
    decoded = cdc.cdc_decode(events, columns, table=None, keep_presence=True,
                             keep=(F.timestamp_micros("timestamp").alias("at"),))
    got = history.row_versions(decoded, history.truncations(messages, relation, "t"), "id", ("id", "name"), width)
    expected, _ = replayed(messages.collect(), ["id", "name"], {"id": int})
    fields = ("from_lsn", "id", "name", "valid_from", "valid_to")
    assert sorted(str([r[f] for f in fields]) for r in got.collect()) == sorted(
        str([r[f] for f in fields]) for r in expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orders_replica_compares_every_order(spark, folder):
    from kasbook.sources.tables import Sources

    src = Sources(spark, scale_dir(folder))
    names = [c for c, *_ in cdc.table_columns(src.wal_relations, "orders")]
    types = {"id": int, "team_id": int, "order_mp_id": int, "created_by_id": int, "created_at": moment,
             "order_mp_total": Decimal, "is_partial": "t".__eq__, "is_order_fake": "t".__eq__}
    _, table = replayed(src.order_wal_messages.collect(), names, types)
    orders = {r.id: r for r in src.shop_orders.collect()}
    got = {r.id: r for r in cdc_jobs.cdc_orders_replica(spark, scale_dir(folder)).collect()}
    assert set(got) == set(table) | set(orders)
    for key, row in got.items():
        rebuilt, order = table.get(key), orders.get(key)
        assert [row[c] for c in names[1:]] == [rebuilt[c] if rebuilt else None for c in names[1:]]
        assert row.last_lsn == (rebuilt["from_lsn"] if rebuilt else None)
        differing = sorted(c for c in names if rebuilt and order and rebuilt[c] != order[c])
        assert row.differing == differing
        assert row.result == ("missing" if not rebuilt else "extra" if not order else
                              "different" if differing else "same")


def test_inventory_worker_resumes_from_its_archive(spark, sf01, tmp_path):
    from kasbook.sources.inventory_archive import BEFORE_ALL, InventoryArchive
    from kasbook.sources.tables import Sources

    log = Sources(spark, sf01).inventory_log
    middle = log.agg(F.percentile_approx("id", 0.5)).collect()[0][0]
    archive = InventoryArchive(spark, str(tmp_path / "archive"), limit=100)
    # an append that stopped before its last id was saved
    log.limit(30).withColumn("batch_no", F.lit(1)).write.parquet(f"{archive.root}/after={BEFORE_ALL}")
    assert archive.rows().count() == 0
    assert archive.catch_up(log.where(F.col("id") <= middle)) == middle
    archive.catch_up(log)
    polls = spark.read.parquet(f"{archive.root}/after={middle}").groupBy("batch_no").count().collect()
    assert len(polls) > 1 and max(p["count"] for p in polls) == 100
    archived = archive.rows()
    assert archived.count() == log.select("id").distinct().count()
    assert archived.exceptAll(log.distinct()).isEmpty()


def test_definition_lookup_is_a_binary_search_in_the_row(spark, sf01):
    from kasbook.operators.asof import last_below

    entries = F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.struct((i * 10).alias("at"), i.alias("name")))
    rows = spark.range(0, 12).select(F.col("id").cast("int").alias("n")).where("n > 0").crossJoin(
        spark.range(0, 130, 5).toDF("value")).select("n", "value", last_below(entries, F.col("value"), "at")["name"].alias("got"))
    for r in rows.collect():
        assert r.got == max((i for i in range(1, r.n + 1) if i * 10 < r.value), default=None)
    plan = cdc_jobs.cdc_normalize(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("wal_messages.parquet") == 1
    # The only window runs over the definitions, before they meet the messages.
    assert plan.count("Window ") == 1 and plan.index("Window ") > plan.index("wal_messages.parquet")


def test_any_table_decodes_by_its_own_types(spark, sf01, small_log):
    messages, relations = small_log
    assert cdc.table_columns(relations, "order_timestamps", {"ID": None, "orderStatus": None, "Missing": "bool"}) == (
        ("ID", "int8", "id"), ("orderStatus", "text", "order_status"), ("Missing", "bool", "missing"))
    grown = relations.unionByName(spark.createDataFrame([
        (10, 7, "public", "order_timestamps", ["id", "order_status", "note", "rating"], ["int8", "text", "text", "float8"])],
        relations.schema))
    more = messages.unionByName(spark.createDataFrame([
        (11, 16, "insert", 7, [("t", "3"), ("t", "new"), ("n", None), ("t", "4.5")], datetime(2026, 1, 1))], messages.schema))
    events = cdc.cdc_normalize(more, grown, event_time_us=5)
    decoded = {r.lsn: r for r in cdc.cdc_decode(events, cdc.table_columns(grown, "order_timestamps")).collect()}
    assert (decoded[11].id, decoded[11].rating, decoded[9].rating) == (3, 4.5, None)
    profiles = cdc_jobs.cdc_decode(spark, sf01, "shop_profiles", None)
    assert dict(profiles.dtypes)["is_active"] == "boolean" and profiles.count() > 50


MIRROR_TYPES = {"int8": int, "int4": int, "bool": "t".__eq__, "float8": lambda v: Decimal(repr(float(v))), "numeric": Decimal, "text": str,
                "jsonb": lambda v: json.loads(v, parse_float=Decimal),
                "timestamptz": lambda v: moment(v).strftime("%Y-%m-%d %H:%M:%S.%f")}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_mirrors_equal_a_replay_of_the_log(spark, folder, tmp_path):
    from kasbook.sources.tables import Sources

    src = Sources(spark, scale_dir(folder))
    definitions = sorted(src.wal_relations.collect(), key=lambda r: r.lsn)
    latest = {r.relname: r for r in definitions}
    tables = {name: {} for name in latest}
    for m in sorted({r.lsn: r for r in src.wal_messages.collect()}.values(), key=lambda r: r.lsn):
        if m.kind in ("begin", "commit"):
            continue
        relation = [d for d in definitions if d.relation_id == m.relation_id and d.lsn < m.lsn][-1]
        table = tables[relation.relname]
        if m.kind == "truncate":
            table.clear()
            continue
        cells = dict(zip(relation.column_names, m.cells))
        previous = table.pop(int(cells["id"].value), None)
        if m.kind == "delete":
            continue
        types = dict(zip(latest[relation.relname].column_names, latest[relation.relname].column_types))
        row = {c: None for c in types}
        for c, cell in cells.items():
            row[c] = (previous or (0, {}))[1].get(c) if cell.kind == "u" else None if cell.kind == "n" else MIRROR_TYPES[types[c]](cell.value)
        table[row["id"]] = (m.lsn, row)
    rows = cdc_jobs.cdc_mirror_tables(spark, scale_dir(folder), str(tmp_path / "mirrors")).collect()
    got = {(r.table, r.id): (r.last_lsn, json.loads(r.content, parse_float=Decimal)) for r in rows}
    assert len(rows) == len(got)
    assert got == {(name, key): row for name, table in tables.items() for key, row in table.items()}
    assert spark.read.parquet(str(tmp_path / "mirrors/public.shop_profiles")).schema["rating"].dataType.simpleString() == "double"
