"""Business parameters shared by the jobs.

Each value is a default; every operator takes the value as an argument so a
deployment can change it without touching code.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

UTC = timezone.utc

# Orders created at or before this instant are outside the hold statistics.
ORDER_CUTOFF = datetime(2025, 9, 9, tzinfo=UTC)

# Status events that close an order ("completed" in column names means any of these).
CLOSING_STATUSES = ("completed", "return_problem", "return", "return_completed", "cancel")

# Current statuses that do not count as open: the closing statuses plus "problem".
NOT_OPEN_STATUSES = ("completed", "return_problem", "return_completed", "return", "problem", "cancel")

# Status events counted by the event-day preparation: "created" against four closing
# statuses ("return" is not among them).
PREPARED_CREATED_STATUS = "created"
PREPARED_CLOSING_STATUSES = ("completed", "return_problem", "return_completed", "cancel")

# Status of orders that are neither closed nor open.
PROBLEM_STATUS = "problem"

# Ledger transactions created at or before this instant are not part of the metrics.
LEDGER_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)

# Account keys grouped by the ledger metrics.
CASH_ACCOUNTS = ("cash", "ewallet")
STOCK_ACCOUNTS = ("stock_pending", "stock_ready", "stock_lost", "stock_broken")
SHOP_ACCOUNTS = ("selling_receivable", "sales_revenue")
PAYABLE_ACCOUNT = "payable"
RECEIVABLE_ACCOUNT = "receivable"

# Normal sides of an account: the balance is debit - credit or credit - debit.
DEBIT_SIDE = "debit"
CREDIT_SIDE = "credit"

# Day up to which dense shop closing balances are written.
CLOSING_AS_OF = date(2026, 2, 28)

# Changed-metric exports look back one year from the extraction time.
EXPORT_SINCE = datetime(2025, 3, 1, tzinfo=UTC)

# Team shown by the hold report when none is given.
REPORT_TEAM = 31

# Poll sizes of the incremental readers and the idle wait of the journal poller.
JOURNAL_POLL_ROWS = 5000
INVENTORY_POLL_ROWS = 4000
JOURNAL_IDLE_WAIT_SECONDS = 60

# Metric path prefixes used in metric keys.
DAY_SHOP_ACCOUNT_PREFIX = "day_shop_account"
SHOP_ACCOUNT_PREFIX = "shop_account"
TEAM_ACCOUNT_PREFIX = "team_account"
DAY_TEAM_ACCOUNT_PREFIX = "day_team_account"
DAY_TEAM_ACCOUNT_TOTEAM_PREFIX = "day_team_account_toteam"

# Database name stamped on change events.
CHANGE_DATABASE = "marketplace"

# Table whose change events are captured by default.
CAPTURED_TABLES = ("order_timestamps",)
