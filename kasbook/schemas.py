"""Declared schemas of the source tables (Spark DDL, in column order)."""

from __future__ import annotations

SOURCE_SCHEMAS = {
    "shop_orders": (
        "id bigint, team_id bigint, order_mp_id bigint, created_by_id bigint, created_at timestamp, "
        "order_mp_total decimal(18,2), status string, is_partial boolean, is_order_fake boolean"
    ),
    "order_status_log": "id bigint, order_id bigint, order_status string, timestamp timestamp",
    "ledger_accounts": "id bigint, team_id bigint, account_key string, coa int, balance_type string",
    "ledger_transactions": "id bigint, created timestamp",
    "journal_entries": (
        "id bigint, transaction_id bigint, team_id bigint, account_id bigint, entry_time timestamp, "
        "debit decimal(18,2), credit decimal(18,2)"
    ),
    "transaction_shops": "transaction_id bigint, shop_id bigint",
    "inventory_log": "id bigint, action string, old_data string, new_data string, change_at timestamp",
    "wal_relations": (
        "lsn bigint, relation_id bigint, namespace string, relname string, "
        "column_names array<string>, column_types array<string>"
    ),
    "wal_messages": (
        "lsn bigint, xid bigint, kind string, relation_id bigint, "
        "cells array<struct<kind:string,value:string>>, commit_time timestamp"
    ),
}
# The log of the orders table alone has the same columns.
SOURCE_SCHEMAS["order_wal_messages"] = SOURCE_SCHEMAS["wal_messages"]

# Columns of an enriched journal entry, the input of every ledger metric.
ENRICHED_ENTRY = (
    "id bigint, transaction_id bigint, team_id bigint, account_id bigint, entry_time timestamp, "
    "day date, debit decimal(18,2), credit decimal(18,2), transaction_created timestamp, "
    "account_key string, to_team_id bigint, coa int, balance_type string"
)
SHOP_ENTRY = ENRICHED_ENTRY + ", shop_id bigint"
