"""Typed mirrors of all captured tables, rebuilt from one change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasbook.operators import cdc

MIRRORED_ROW = "schema string, table string, id bigint, last_lsn bigint, content string"


def json_value(value: Column, pg_type: str) -> Column:
    """A typed value as JSON text: numbers exact, jsonb as it is, times as UTC text, NULL as null."""
    if pg_type == "jsonb":
        text = value
    elif pg_type == "timestamptz":
        # Shifted by whole microseconds, so the text is UTC whatever the session's zone.
        micros = F.timestamp_micros(F.unix_micros(value)).cast("timestamp")
        utc = F.to_utc_timestamp(micros, F.current_timezone())
        text = F.concat(F.lit('"'), F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit('"'))
    elif cdc.spark_type(pg_type) == "string":
        listed = F.to_json(F.array(value))
        text = F.when(value.isNotNull(), F.substring(listed, F.lit(2), F.length(listed) - 2))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("null"))


def row_json(columns: list[tuple[str, str]]) -> Column:
    """A JSON object of typed columns, every one of them, in their order."""
    members = []
    for name, pg_type in columns:
        quoted = '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '":'
        members.append(F.concat(F.lit(quoted), json_value(F.col(f"`{name}`"), pg_type)))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def last_truncations(messages: DataFrame, relations: DataFrame) -> dict[tuple[str, str], int]:
    """(schema, table) and log position of the last truncate of each table that had one."""
    cuts = messages.where(F.col("kind") == F.lit("truncate")).select("lsn", "relation_id")
    named = cdc.with_definition(cuts, relations).where(F.col("definition").isNotNull())
    last = named.groupBy("definition.schema", "definition.table").agg(F.max("lsn").alias("lsn"))
    return {(r["schema"], r["table"]): r["lsn"] for r in last.collect()}


def mirror_tables(messages: DataFrame, relations: DataFrame, target: str, key: str = "id") -> DataFrame:
    """Write one typed table per captured table under ``target``; return all rows as JSON objects.

    The log is named once and written split by table; each mirror then reads its own part.  A
    truncate empties a table, so only what follows its last one counts.  A table without
    rows has an empty mirror.
    """
    spark = messages.sparkSession
    place = [F.col("source_metadata.schema").alias("_schema"), F.col("source_metadata.table").alias("_table")]
    events = cdc.cdc_normalize(messages, relations, event_time_us=0).select("*", *place)
    events.write.partitionBy("_schema", "_table").parquet(f"{target}/_events")
    stored = spark.read.schema(events.schema).parquet(f"{target}/_events")
    cuts = last_truncations(messages, relations)
    mirrors = spark.createDataFrame([], MIRRORED_ROW)
    for (schema, table), columns in cdc.latest_definitions(relations).items():
        own = stored.where((F.col("_schema") == F.lit(schema)) & (F.col("_table") == F.lit(table))
                           & (F.col("lsn") > F.lit(cuts.get((schema, table), -1))))
        decoded = cdc.cdc_decode(own, tuple(columns), table=None, keep_presence=True)
        names = tuple(name for name, _ in columns)
        path = f"{target}/{schema}.{table}"
        cdc.apply_changes(decoded, key, names).select(*[f"`{n}`" for n in names], "last_lsn").write.parquet(path)
        mirrors = mirrors.unionByName(spark.read.parquet(path).select(
            F.lit(schema).alias("schema"), F.lit(table).alias("table"), F.col(key).cast("bigint").alias("id"), "last_lsn",
            row_json(columns).alias("content")))
    return mirrors
