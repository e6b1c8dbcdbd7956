"""Reference SQL (DuckDB dialect) stating what the change-data jobs return.

DuckDB's ASOF join states the relation lookup directly: the definition with the
same relation id and the greatest lsn below the message's.
"""

from __future__ import annotations

EVENTS = """messages AS (SELECT DISTINCT * FROM wal_messages WHERE kind IN ('insert', 'update', 'delete')),
events AS (
  SELECT m.lsn,
         {'table': r.relname, 'schema': r.namespace, 'database': 'marketplace'} AS source_metadata,
         m.kind AS mod_type,
         map_from_entries([{'key': r.column_names[i], 'value': CASE WHEN m.cells[i].kind = 't' THEN m.cells[i].value END}
                           FOR i IN range(1, len(m.cells) + 1) IF m.cells[i].kind <> 'u']) AS data,
         CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS old_data,
         CAST(1772323200000000 AS BIGINT) AS "timestamp"
  FROM messages m ASOF JOIN wal_relations r ON m.relation_id = r.relation_id AND m.lsn > r.lsn)"""

CDC_NORMALIZE_SQL = "WITH " + EVENTS + "\nSELECT * FROM events"

CDC_DECODE_SQL = "WITH " + EVENTS + """
SELECT lsn, mod_type, CAST(data['id'] AS BIGINT) AS id, CAST(data['order_id'] AS BIGINT) AS order_id,
       data['order_status'] AS order_status, CAST(data['timestamp'] AS TIMESTAMPTZ) AS "timestamp",
       data['note'] AS note
FROM events WHERE source_metadata['table'] = 'order_timestamps'"""

CDC_ROUTE_SQL = "WITH " + EVENTS + """
SELECT lsn, source_metadata['table'] AS "table", mod_type,
       to_json({'source_metadata': source_metadata, 'mod_type': mod_type, 'data': data,
                'old_data': old_data, 'timestamp': "timestamp"}) AS json
FROM events WHERE source_metadata['table'] IN ('order_timestamps') AND lsn > 0"""

CDC_CAPTURE_SQL = CDC_ROUTE_SQL
