"""Change data: database log messages to named, routed and typed change events.

Inputs are the landed change log: ``messages`` (one row per logical message, with
its cells in relation column order) and ``relations`` (relation definitions, re-sent
at the start of each log segment and whenever the columns change).

* :func:`cdc_normalize` names each cell from the relation definition in force at the
  message's log position (an as-of lookup) and builds the change event;
* :func:`cdc_route` keeps chosen tables past a resume position as JSON lines;
* :func:`cdc_decode` converts text cells to typed columns, by the types that the log carries;
* :func:`apply_changes` folds events into the current rows of a table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform
from kasbook.operators.asof import last_below

CHANGE_EVENT = (
    "lsn bigint, source_metadata struct<table:string,schema:string,database:string>, "
    "mod_type string, data map<string,string>, old_data map<string,string>, timestamp bigint"
)
ROUTED_EVENT = "lsn bigint, table string, mod_type string, json string"

# Message kinds: row changes give events, the others carry no row.
ROW_KINDS = ("insert", "update", "delete")
SILENT_KINDS = ("begin", "commit", "truncate")

# Cell kinds: text value, NULL, unchanged large value (no entry in the event).
TEXT_CELL, NULL_CELL, UNCHANGED_CELL = "t", "n", "u"

# Spark types of the database column types.
PG_TYPES = {
    "int8": "bigint",
    "int4": "int",
    "bool": "boolean",
    "float8": "double",
    "numeric": "decimal(38,2)",
    "text": "string",
    "timestamptz": "timestamp",
    "jsonb": "string",
}

# Columns of order_timestamps events as consumers expect them, with their database types.
ORDER_TIMESTAMPS_COLUMNS = (
    ("id", "int8"), ("order_id", "int8"), ("order_status", "text"), ("timestamp", "timestamptz"),
    ("note", "text"),
)


def spark_type(pg_type: str) -> str:
    """The Spark type of a database type; ``numeric(p,s)`` keeps its precision and scale."""
    if pg_type.startswith("numeric("):
        return pg_type.replace("numeric", "decimal")
    return PG_TYPES.get(pg_type, "string")


def _fail(message: Column) -> Column:
    return F.raise_error(message)


def definition_histories(relations: DataFrame) -> DataFrame:
    """Per relation, its definitions by log position; a definition sent again unchanged is left out.

    What remains is one entry for each change of a table, however long the log is.
    """
    definition = F.struct(
        F.col("relname").alias("table"), F.col("namespace").alias("schema"),
        F.col("column_names").alias("names"), F.col("column_types").alias("types"))
    before = F.lag("definition").over(Window.partitionBy("relation_id").orderBy("lsn"))
    changes = relations.select("relation_id", "lsn", definition.alias("definition")).withColumn(
        "before", before).where(~F.col("definition").eqNullSafe(F.col("before")))
    return changes.groupBy("relation_id").agg(
        F.sort_array(F.collect_list(F.struct("lsn", "definition"))).alias("definitions"))


def with_definition(messages: DataFrame, relations: DataFrame) -> DataFrame:
    """``messages`` with ``definition``: their relation's latest one at a lower log position, or NULL."""
    found = messages.join(definition_histories(relations), "relation_id", "left")
    latest = last_below(F.col("definitions"), F.col("lsn"), "lsn")["definition"]
    return found.withColumn("definition", latest).drop("definitions")


def latest_definitions(relations: DataFrame) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """(schema, table) of every captured table with the names and types of its columns.

    One row per table comes to the driver: the catalogue, whose size no data changes.
    """
    last = relations.groupBy("namespace", "relname").agg(
        F.max_by(F.struct("column_names", "column_types"), "lsn").alias("d")).collect()
    return {(r["namespace"], r["relname"]): list(zip(r["d"]["column_names"], r["d"]["column_types"]))
            for r in sorted(last, key=lambda r: (r["namespace"], r["relname"]))}


def snake_case(name: str) -> str:
    """OrderMpID and orderMpId as order_mp_id."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


def table_columns(relations: DataFrame, table: str, fields: dict[str, str | None] | None = None,
                  schema: str = "public") -> tuple[tuple[str, str, str], ...]:
    """(field, type, column) of a captured table by its latest definition.

    Without ``fields`` every column gives a field.  Otherwise a field takes the column of its own
    name, or else that of its name in snake case.  A type given for a field replaces the
    column's, and is needed only where the table has no such column yet.
    """
    columns = dict(latest_definitions(relations.where(F.col("relname") == F.lit(table))).get((schema, table), ()))
    bound = []
    for field, given in (fields or dict.fromkeys(columns)).items():
        column = field if field in columns else snake_case(field)
        bound.append((field, given or columns.get(column, "text"), column))
    return tuple(bound)


def cdc_normalize(messages: DataFrame, relations: DataFrame,
                  database: str = settings.CHANGE_DATABASE,
                  event_time_us: int | Column | None = None,
                  after_lsn: int | None = None) -> DataFrame:
    """Row-change messages as named change events, one per distinct log position.

    Messages repeated at the same lsn count once.  Cells map from the column names of
    the relation's latest definition below the message's lsn: a text cell gives its
    value, a NULL cell the name with NULL, an unchanged cell no entry.  ``old_data`` is
    NULL and ``timestamp`` is the run's event time in epoch microseconds.  The job
    fails on an unknown message kind, a message without an earlier definition, or a
    cell count that differs from the column count.
    """
    if after_lsn is not None:
        messages = messages.where(F.col("lsn") > F.lit(after_lsn))
    kind = F.col("kind")
    rows = messages.where(~F.coalesce(kind, F.lit("")).isin(*SILENT_KINDS)).withColumn(
        "mod_type",
        F.when(kind.isin(*ROW_KINDS), kind).otherwise(
            _fail(F.concat(F.lit("unknown change message kind: "), F.coalesce(kind, F.lit("NULL"))))
        ),
    )
    # Copies are whole rows; they collapse inside each task before the shuffle.
    named = with_definition(rows.distinct(), relations)
    definition = F.col("definition")
    names, cells = definition["names"], F.col("cells")
    pairs = F.zip_with(names, cells, lambda n, c: F.struct(
        n.alias("key"), c["kind"].alias("kind"), c["value"].alias("value")))
    kept = F.filter(pairs, lambda p: p["kind"] != F.lit(UNCHANGED_CELL))
    entries = F.transform(kept, lambda p: F.struct(
        p["key"].alias("key"),
        F.when(p["kind"] == F.lit(TEXT_CELL), p["value"])
        .when(p["kind"] == F.lit(NULL_CELL), F.lit(None).cast("string"))
        .otherwise(_fail(F.concat(F.lit("unknown cell kind: "), F.coalesce(p["kind"], F.lit("NULL")))))
        .alias("value"),
    ))
    def checked(value: Column) -> Column:
        """``value``, or a failure if the message has no valid definition, kind or cells."""
        return F.when(F.col("mod_type").isNull(), F.lit(None)).when(definition.isNull(), _fail(F.concat(
            F.lit("no relation definition before lsn "), F.col("lsn").cast("string"),
            F.lit(" for relation "), F.coalesce(F.col("relation_id").cast("string"), F.lit("NULL")),
        ))).when(F.coalesce(F.size(cells), F.lit(-1)) != F.size(names), _fail(F.concat(
            F.lit("cell count differs from column count at lsn "), F.col("lsn").cast("string"),
        ))).otherwise(value)

    if event_time_us is None:
        event_time = F.unix_micros(F.current_timestamp())
    elif isinstance(event_time_us, Column):
        event_time = event_time_us
    else:
        event_time = F.lit(event_time_us).cast("bigint")
    events = named.select(
        "lsn",
        # The table name is checked too, so that choosing tables cannot hide a bad message.
        F.struct(checked(definition["table"]).alias("table"), definition["schema"].alias("schema"),
                 F.lit(database).alias("database")).alias("source_metadata"),
        "mod_type",
        checked(F.map_from_entries(entries)).alias("data"),
        F.lit(None).cast("map<string,string>").alias("old_data"),
        event_time.alias("timestamp"),
    )
    return conform(events, CHANGE_EVENT)


def change_json(events: DataFrame) -> Column:
    """The JSON line of a change event, NULL fields kept."""
    return F.to_json(
        F.struct("source_metadata", "mod_type", "data", "old_data", "timestamp"),
        {"ignoreNullFields": "false"},
    )


def cdc_route(events: DataFrame, tables: tuple[str, ...] = settings.CAPTURED_TABLES,
              after_lsn: int = 0) -> DataFrame:
    """Events of the chosen tables past ``after_lsn``, each with its JSON line."""
    chosen = events.where(
        F.col("source_metadata.table").isin(*tables) & (F.col("lsn") > F.lit(after_lsn))
    )
    return conform(
        chosen.select("lsn", F.col("source_metadata.table").alias("table"), "mod_type",
                      change_json(chosen).alias("json")),
        ROUTED_EVENT,
    )


def decode_cell(value: Column, pg_type: str) -> Column:
    """A text cell converted to the Spark type of ``pg_type``; bad values fail the job."""
    target = spark_type(pg_type)
    if target == "string":
        return value
    if pg_type == "bool":
        converted = F.when(value == F.lit("t"), F.lit(True)).when(value == F.lit("f"), F.lit(False))
    else:
        converted = value.try_cast(target)
    if target.startswith("decimal"):
        # A cast would round digits beyond the scale; only zeros may be left off there.
        scale = int(target[target.index(",") + 1:-1])
        converted = F.when(~value.rlike(rf"\.\d{{{scale}}}\d*[1-9]"), converted)
    return F.when(value.isNull(), F.lit(None).cast(target)).when(
        converted.isNull(),
        _fail(F.concat(F.lit(f"cannot convert to {pg_type}: "), value)),
    ).otherwise(converted)


def cdc_decode(events: DataFrame, columns: tuple[tuple[str, ...], ...] = ORDER_TIMESTAMPS_COLUMNS,
               table: str | None = "order_timestamps", keep_presence: bool = False,
               keep: tuple[Column, ...] = ()) -> DataFrame:
    """Typed columns from the text cells of change events.

    ``columns`` are (name, type) pairs, or (field, type, column) as :func:`table_columns` gives
    them.  A missing key or a NULL value gives NULL.  With ``keep_presence`` each column
    ``c`` also gets ``_has_c``: whether the event carried the column.  ``keep`` adds
    columns made from the event.
    """
    if table is not None:
        events = events.where(F.col("source_metadata.table") == F.lit(table))
    data = F.col("data")
    cols = [F.col("lsn"), F.col("mod_type"), *keep]
    for name, pg_type, *source in columns:
        column = source[0] if source else name
        cols.append(decode_cell(data.getItem(column), pg_type).alias(name))
        if keep_presence:
            cols.append(F.map_contains_key(data, column).alias(f"_has_{name}"))
    return events.select(cols)


def apply_changes(decoded: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Current rows of a table after applying its change events in lsn order.

    ``decoded`` comes from :func:`cdc_decode` with ``keep_presence``.  Per key, each
    column takes its value from the latest event that carried it or deleted the row
    (a delete leaves NULL), so an unchanged cell keeps the previous value.  A key whose
    latest event is a delete has no row.  One aggregation per key, with map-side
    partial aggregation, so a key with many events does not load one task.
    """
    is_delete = F.col("mod_type") == F.lit("delete")
    aggs = []
    for name in columns:
        if name == key:
            continue
        setter = F.when(is_delete | F.col(f"_has_{name}"), F.col("lsn"))
        aggs.append(F.max_by(F.when(~is_delete, F.col(name)), setter).alias(name))
    state = decoded.where(F.col(key).isNotNull()).groupBy(key).agg(
        *aggs,
        F.max_by("mod_type", "lsn").alias("_last_kind"),
        F.max("lsn").alias("last_lsn"),
    )
    return state.where(F.col("_last_kind") != F.lit("delete")).drop("_last_kind")


def replica_as_changes(replica: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Stored replica rows as insert events at their last lsn, every column present."""
    cols = [F.col("last_lsn").alias("lsn"), F.lit("insert").alias("mod_type")]
    for name in columns:
        cols.append(F.col(name))
        cols.append(F.lit(True).alias(f"_has_{name}"))
    return replica.select(cols)
