"""kasbook: marketplace order-hold and double-entry ledger analytics on Spark.

The package computes daily order backlogs and the revenue on hold per team and
shop, reconciles them with the orders open now, keeps ledger balances by day,
team, counterparty, account and shop (restating closing balances when entries
arrive late), and turns database change records into typed tables.  Every job
is a composition of DataFrame operations, so Catalyst plans and Spark runs the
work; the same functions serve batch runs and Structured Streaming.
"""

__all__ = ["settings"]
