"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant is a complete query over the source tables registered as views under
their names.  Each metric aggregates the entries directly (the Spark jobs roll up
from a shared aggregation), which makes the comparison a test of that roll-up.
"""

from __future__ import annotations

from kasbook.plans import holds_sql

ENTRIES = """je AS (SELECT DISTINCT * FROM journal_entries),
tx AS (SELECT id, created FROM ledger_transactions
       WHERE created > TIMESTAMPTZ '2026-01-01 00:00:00+00'),
e AS (
  SELECT je.id, je.transaction_id, je.team_id, je.account_id, je.entry_time,
         CAST(timezone('UTC', je.entry_time) AS DATE) AS day,
         coalesce(je.debit, 0) AS debit, coalesce(je.credit, 0) AS credit,
         tx.created AS transaction_created, a.account_key AS account, a.team_id AS to_team_id,
         a.coa, a.balance_type
  FROM je JOIN tx ON tx.id = je.transaction_id JOIN ledger_accounts a ON a.id = je.account_id)"""

ENRICHED = """je AS (SELECT DISTINCT * FROM journal_entries),
tx AS (SELECT id, created FROM ledger_transactions
       WHERE created > TIMESTAMPTZ '2026-01-01 00:00:00+00'),
enriched AS (
  SELECT je.id, je.transaction_id, je.team_id, je.account_id, je.entry_time,
         CAST(timezone('UTC', je.entry_time) AS DATE) AS day, je.debit, je.credit,
         tx.created AS transaction_created, a.account_key, a.team_id AS to_team_id, a.coa, a.balance_type
  FROM je JOIN tx ON tx.id = je.transaction_id LEFT JOIN ledger_accounts a ON a.id = je.account_id)"""

SHOP_ENTRIES = ENRICHED + """,
shops AS (SELECT transaction_id, max(shop_id) AS shop_id FROM transaction_shops GROUP BY transaction_id),
with_shop AS (
  SELECT en.*, s.shop_id FROM enriched en LEFT JOIN shops s ON s.transaction_id = en.transaction_id),
shop_rows AS (
  SELECT id, day, shop_id, account_key AS account, entry_time, balance_type,
         coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM with_shop
  WHERE shop_id IS NOT NULL AND account_key IN ('selling_receivable', 'sales_revenue'))"""

SIGNED = """CASE arg_max_null(balance_type, id)
         WHEN 'debit' THEN sum(debit) - sum(credit)
         WHEN 'credit' THEN sum(credit) - sum(debit)
         ELSE 0 END"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _signed(keys: str, source: str = "e", where: str = "") -> str:
    return f"""SELECT {keys}, sum(debit) AS debit, sum(credit) AS credit, {SIGNED} AS balance
FROM {source} {where} GROUP BY {keys}"""


DAILY_TEAM_ACCOUNT_BODY = _signed("day, team_id, account")
DAILY_TEAM_TO_TEAM_BODY = _signed("day, team_id, account, to_team_id")
TEAM_ACCOUNT_BODY = _signed("team_id, account")
TEAM_COA_BODY = """SELECT team_id, CAST(coa AS VARCHAR) AS account, sum(debit) AS debit, sum(credit) AS credit,
       sum(debit) - sum(credit) AS balance
FROM e GROUP BY team_id, coa"""

ENRICH_JOURNAL_ENTRIES_SQL = _with(ENRICHED) + "SELECT * FROM enriched"
ATTACH_SHOP_SQL = _with(SHOP_ENTRIES) + "SELECT * FROM with_shop"

DAILY_TEAM_ACCOUNT_SQL = _with(ENTRIES) + DAILY_TEAM_ACCOUNT_BODY
DAILY_TEAM_TO_TEAM_ACCOUNT_SQL = _with(ENTRIES) + DAILY_TEAM_TO_TEAM_BODY
TEAM_ACCOUNT_SQL = _with(ENTRIES) + TEAM_ACCOUNT_BODY
TEAM_COA_ACCOUNT_SQL = _with(ENTRIES) + TEAM_COA_BODY
TEAM_ACCOUNT_TABLE_SQL = _with(ENTRIES) + TEAM_ACCOUNT_BODY + "\nUNION ALL\n" + TEAM_COA_BODY
DAILY_CASH_FLOW_SQL = _with(ENTRIES) + _signed("day, team_id, account", where="WHERE account IN ('cash', 'ewallet')")
DAILY_ALL_CASH_SQL = _with(ENTRIES) + """SELECT day, team_id, sum(debit) AS debit, sum(credit) AS credit,
       sum(debit) - sum(credit) AS balance
FROM e WHERE account IN ('cash', 'ewallet') GROUP BY day, team_id"""
DAILY_ALL_STOCK_SQL = _with(ENTRIES) + """SELECT day, team_id, sum(debit) AS debit, sum(credit) AS credit,
       sum(debit) - sum(credit) AS balance
FROM e WHERE account IN ('stock_pending', 'stock_ready', 'stock_lost', 'stock_broken') GROUP BY day, team_id"""


def _liability(own: str, mirror: str) -> str:
    return _with(ENTRIES) + f""", tt AS ({DAILY_TEAM_TO_TEAM_BODY})
SELECT p.day, p.team_id, p.to_team_id, p.balance + coalesce(q.balance, 0) AS amount,
       p.balance - coalesce(q.balance, 0) AS mismatch
FROM tt p LEFT JOIN tt q
  ON q.day = p.day AND q.team_id = p.to_team_id AND q.to_team_id = p.team_id AND q.account = '{mirror}'
WHERE p.account = '{own}'"""


PAYABLE_DIFF_SQL = _liability("payable", "receivable")
RECEIVABLE_DIFF_SQL = _liability("receivable", "payable")

DAILY_TRIAL_BALANCE_SQL = _with(ENTRIES) + """SELECT day, count(*) AS entry_count, sum(debit) AS total_debit,
       sum(credit) AS total_credit, sum(debit) - sum(credit) AS difference
FROM e GROUP BY day"""

ACCOUNT_BALANCE_HISTORY_SQL = f"""WITH en AS ({ENRICH_JOURNAL_ENTRIES_SQL}),
posted AS (SELECT e.*, a.team_id AS owner, CASE a.balance_type WHEN 'debit' THEN 1 WHEN 'credit' THEN -1 ELSE 0 END AS sign
  FROM en e JOIN (SELECT DISTINCT id, team_id, balance_type FROM ledger_accounts) a ON a.id = e.account_id),
days AS (SELECT DISTINCT owner, account_id, day FROM posted)
SELECT d.owner AS team_id, d.account_id, d.day AS at,
       CAST(sum(p.sign * (coalesce(p.debit, 0) - coalesce(p.credit, 0))) AS DECIMAL(38,2)) AS amount
FROM days d JOIN posted p ON p.account_id = d.account_id AND p.day <= d.day
GROUP BY d.owner, d.account_id, d.day"""

DAILY_SHOP_BODY = _signed("day, shop_id, account", source="shop_rows")
DAILY_SHOP_SQL = _with(SHOP_ENTRIES) + DAILY_SHOP_BODY

SHOP_CLOSING_BALANCE_SQL = _with(SHOP_ENTRIES) + f""", ds AS ({DAILY_SHOP_BODY}),
cut AS (SELECT * FROM ds WHERE day <= DATE '2026-02-28'),
cal AS (
  SELECT shop_id, account, CAST(unnest(generate_series(min(day), DATE '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS day
  FROM cut GROUP BY shop_id, account)
SELECT cal.day, cal.shop_id, cal.account, coalesce(c.debit, 0) AS debit, coalesce(c.credit, 0) AS credit,
       coalesce(c.balance, 0) AS balance,
       sum(coalesce(c.balance, 0)) OVER (PARTITION BY cal.shop_id, cal.account ORDER BY cal.day) AS last_balance
FROM cal LEFT JOIN cut c ON c.shop_id = cal.shop_id AND c.account = cal.account AND c.day = cal.day"""

SHOP_LAST_BALANCE_DATE_SQL = _with(SHOP_ENTRIES) + """SELECT shop_id, account, epoch_us(arg_max_null(entry_time, id)) // 1000 AS last_updated
FROM shop_rows GROUP BY shop_id, account"""

UNBALANCED_TRANSACTIONS_SQL = """WITH je AS (SELECT DISTINCT * FROM journal_entries)
SELECT transaction_id, count(*) AS entry_count, sum(coalesce(debit, 0)) AS total_debit,
       sum(coalesce(credit, 0)) AS total_credit,
       sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS difference
FROM je GROUP BY transaction_id
HAVING sum(coalesce(debit, 0)) <> sum(coalesce(credit, 0))"""

JOURNAL_ENTRY_QUARANTINE_SQL = """WITH je AS (SELECT DISTINCT * FROM journal_entries),
checked AS (
  SELECT je.id, je.transaction_id, je.account_id,
         list_sort(list_filter([
           CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_transactions t WHERE t.id = je.transaction_id)
                THEN 'unknown_transaction' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.id = je.account_id)
                THEN 'unknown_account' END,
           CASE WHEN je.debit IS NULL OR je.credit IS NULL THEN 'null_amount' END,
           CASE WHEN je.debit < 0 OR je.credit < 0 THEN 'negative_amount' END,
           CASE WHEN je.debit <> 0 AND je.credit <> 0 THEN 'two_sided' END], lambda x: x IS NOT NULL)) AS reasons
  FROM je)
SELECT * FROM checked WHERE len(reasons) > 0"""


def _export(where: str) -> str:
    return _with(ENTRIES) + f""", rows AS (
  SELECT 'day_team_account' AS metric,
         'day_team_account/' || strftime(day, '%Y-%m-%d') || '/' || team_id || '/' || account AS metric_key,
         sum(debit) AS debit, sum(credit) AS credit, {SIGNED} AS balance,
         max(transaction_created) AS updated_at
  FROM e GROUP BY day, team_id, account
  UNION ALL
  SELECT 'day_team_account_toteam',
         'day_team_account_toteam/' || strftime(day, '%Y-%m-%d') || '/' || team_id || '/' || account
           || '/' || to_team_id,
         sum(debit), sum(credit), {SIGNED}, max(transaction_created)
  FROM e GROUP BY day, team_id, account, to_team_id
  UNION ALL
  SELECT 'team_account', 'team_account/' || team_id || '/' || account, sum(debit), sum(credit),
         {SIGNED}, max(transaction_created)
  FROM e GROUP BY team_id, account
  UNION ALL
  SELECT 'team_account', 'team_account/' || team_id || '/' || CAST(coa AS VARCHAR), sum(debit), sum(credit),
         sum(debit) - sum(credit), max(transaction_created)
  FROM e GROUP BY team_id, coa)
SELECT * FROM rows {where}"""


CHANGED_METRICS_SQL = _export("WHERE updated_at > TIMESTAMPTZ '2025-03-01 00:00:00+00'")
LEDGER_SNAPSHOT_EXPORT_SQL = CHANGED_METRICS_SQL

WITH_METRIC_ID_KEYS_SQL = _with(SHOP_ENTRIES) + f""", ds AS ({DAILY_SHOP_BODY})
SELECT *, 'day_shop_account/' || strftime(day, '%Y-%m-%d') || '/' || shop_id || '/' || account AS metric_key
FROM ds"""


RECEIVABLE_AGING_SQL = _with(SHOP_ENTRIES) + """, amounts AS (
  SELECT shop_id, day, coalesce(debit, 0) - coalesce(credit, 0) AS amount FROM with_shop
  WHERE shop_id IS NOT NULL AND account_key = 'selling_receivable' AND day <= DATE '2026-02-28'),
sales AS (SELECT shop_id, day, sum(amount) AS sold FROM amounts WHERE amount > 0 GROUP BY shop_id, day),
paid AS (SELECT shop_id, -sum(amount) AS paid FROM amounts WHERE amount < 0 GROUP BY shop_id),
before AS (
  SELECT s.shop_id, s.day, s.sold, coalesce(p.paid, 0) AS paid,
         coalesce((SELECT sum(e.sold) FROM sales e WHERE e.shop_id = s.shop_id AND e.day < s.day), 0) AS earlier
  FROM sales s LEFT JOIN paid p ON p.shop_id = s.shop_id)
SELECT shop_id, day, sold AS sales_amount, sold - greatest(least(paid - earlier, sold), 0) AS open_amount,
       CAST(DATE '2026-02-28' - day AS INTEGER) AS age_days
FROM before WHERE sold > greatest(least(paid - earlier, sold), 0)"""


MONTHLY_TEAM_STATEMENTS_SQL = _with(ENTRIES) + """, known AS (
  SELECT team_id, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(coa, 0) AS coa, debit - credit AS net
  FROM e WHERE day <= DATE '2026-02-28'),
months AS (
  SELECT team_id, CAST(unnest(generate_series(min(month), DATE '2026-02-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM known GROUP BY team_id),
books AS (
  SELECT m.team_id, m.month,
         coalesce(-sum(net) FILTER (k.month = m.month AND coa = 40), 0) AS revenue,
         coalesce(sum(net) FILTER (k.month = m.month AND coa = 50), 0) AS expenses,
         coalesce(sum(net) FILTER (coa = 10), 0) AS assets,
         coalesce(-sum(net) FILTER (coa = 20), 0) AS liabilities,
         coalesce(-sum(net) FILTER (coa = 30), 0) AS equity,
         coalesce(sum(net) FILTER (coa NOT IN (10, 20, 30, 40, 50)), 0) AS other,
         coalesce(-sum(net) FILTER (coa IN (40, 50)), 0) AS retained_profit, sum(net) AS difference
  FROM months m JOIN known k ON k.team_id = m.team_id AND k.month <= m.month GROUP BY m.team_id, m.month)
SELECT team_id, month, revenue, expenses, revenue - expenses AS profit, assets, liabilities, equity, other,
       retained_profit, difference
FROM books"""


# Journal polls: distinct ids numbered in id order, 5000 per poll.
POLLS = """ids AS (SELECT DISTINCT id FROM journal_entries WHERE id > 0),
numbered AS (SELECT id, row_number() OVER (ORDER BY id) AS position FROM ids),
polls AS (SELECT id, CAST((position - 1) // 5000 + 1 AS BIGINT) AS batch_no FROM numbered),
poll_last AS (SELECT batch_no, max(id) AS last_id FROM polls GROUP BY batch_no)"""

INCREMENTAL_SCAN_SQL = """WITH batch AS (
  SELECT DISTINCT * FROM journal_entries WHERE id > 0 ORDER BY id LIMIT 5000)
SELECT *, max(id) OVER () AS next_cursor FROM batch"""

JOURNAL_CATCH_UP_SQL = _with(POLLS) + """SELECT CAST(batch_no AS INTEGER) AS batch_no, min(id) AS first_id, max(id) AS last_id,
       count(*) AS row_count
FROM polls GROUP BY batch_no"""

ARCHIVE_BATCHES_SQL = _with(SHOP_ENTRIES, POLLS) + """SELECT w.*, p.batch_no FROM with_shop w JOIN polls p ON p.id = w.id"""

REPLAY_ARCHIVE_SQL = ATTACH_SHOP_SQL



def _changes(keys: str, signed: bool = True) -> str:
    """Rows of a metric after each poll that changed one of their values.

    Later polls hold greater ids, so a poll's own last entry decides the sign of the balance.
    """
    sign = """CASE sign_type WHEN 'debit' THEN debit - credit WHEN 'credit' THEN credit - debit ELSE 0 END"""
    return f"""SELECT * FROM (
  SELECT *, lag(struct_pack(debit, credit, balance)) OVER (PARTITION BY {keys} ORDER BY batch_no) AS before
  FROM (SELECT *, {sign if signed else 'debit - credit'} AS balance FROM (
    SELECT {keys}, batch_no, arg_max_null(balance_type, id) AS sign_type,
           sum(sum(debit)) OVER w AS debit, sum(sum(credit)) OVER w AS credit
    FROM e JOIN polls USING (id) GROUP BY {keys}, batch_no WINDOW w AS (PARTITION BY {keys} ORDER BY batch_no))))
WHERE before IS DISTINCT FROM struct_pack(debit, credit, balance)"""


UPSERT_METRICS_SQL = _with(ENTRIES, POLLS) + ", changes AS (" + _changes("day, team_id, account") + """)
SELECT day, team_id, account, debit, credit, balance, last_id AS version
FROM changes JOIN poll_last USING (batch_no)
QUALIFY row_number() OVER (PARTITION BY day, team_id, account ORDER BY batch_no DESC) = 1"""


def _exported(metric: str, key: str, keys: str, signed: bool = True) -> str:
    return f"""SELECT CAST(batch_no AS INTEGER) AS tick, '{metric}' AS metric, '{metric}/' || {key} AS metric_key, debit, credit, balance
FROM ({_changes(keys, signed)})"""


_DAY = "strftime(day, '%Y-%m-%d') || '/' || "
PERIODIC_METRIC_EXPORT_SQL = _with(ENTRIES, POLLS) + "\nUNION ALL\n".join([
    _exported("day_team_account", _DAY + "team_id || '/' || account", "day, team_id, account"),
    _exported("day_team_account_toteam", _DAY + "team_id || '/' || account || '/' || to_team_id", "day, team_id, account, to_team_id"),
    _exported("team_account", "team_id || '/' || account", "team_id, account"),
    _exported("team_account", "team_id || '/' || coa", "team_id, coa", signed=False)])

SHOP_HOLD_VS_RECEIVABLE_SQL = "WITH h AS (" + holds_sql.LAST_DAILY_SHOP_HOLDS_SQL + "),\nb AS (" + \
    SHOP_CLOSING_BALANCE_SQL + """)
SELECT coalesce(h.shop_id, b.shop_id) AS shop_id, h.hold_amount, b.last_balance AS receivable_balance,
       coalesce(h.hold_amount, 0) - coalesce(b.last_balance, 0) AS gap
FROM (SELECT * FROM h WHERE shop_id IS NOT NULL) h
FULL JOIN (SELECT * FROM b WHERE account = 'selling_receivable' AND day = DATE '2026-02-28'
           AND shop_id IS NOT NULL) b ON h.shop_id = b.shop_id"""
