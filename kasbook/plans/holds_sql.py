"""Reference SQL (DuckDB dialect) stating what the order-hold jobs return.

Each constant is a complete query over the source tables registered as views under
their names (``shop_orders``, ``order_status_log``).  They keep the straightforward
relational shape: the latest-day rows are found with a join to ``max(day)``, and the
full outer join aligns flows.  The tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


ELIGIBLE = """eligible AS (
  SELECT * FROM shop_orders
  WHERE is_partial = false AND is_order_fake = false
    AND created_at > TIMESTAMPTZ '2025-09-09 00:00:00+00')"""

CREATED = """created AS (
  SELECT id AS order_id, team_id, order_mp_id AS shop_id, created_by_id AS user_id,
         created_at AS at, order_mp_total AS revenue_amount
  FROM eligible)"""

COMPLETED = """closing AS (
  SELECT DISTINCT id, order_id, order_status, "timestamp" FROM order_status_log
  WHERE order_status IN ('completed', 'return_problem', 'return', 'return_completed', 'cancel')),
completed AS (
  SELECT o.team_id, o.order_mp_id AS shop_id, o.created_by_id AS user_id, o.id AS order_id,
         min(c."timestamp") AS at, count(DISTINCT c.id) AS change_count,
         o.order_mp_total AS revenue_amount
  FROM closing c JOIN eligible o ON o.id = c.order_id
  GROUP BY o.team_id, o.order_mp_id, o.created_by_id, o.id, o.order_mp_total)"""


def _flow(name: str, source: str, key: str) -> str:
    return f"""{name} AS (
  SELECT {key}, {_day('"at"')} AS day, count(*) AS tx_count, sum(revenue_amount) AS revenue_amount
  FROM {source} GROUP BY {key}, {_day('"at"')})"""


def _holds_log(key: str) -> str:
    return f"""holds_log AS (
  SELECT coalesce(a.{key}, b.{key}) AS {key}, coalesce(a.day, b.day) AS day,
         coalesce(b.tx_count, 0) AS completed_count,
         coalesce(b.revenue_amount, 0) AS completed_revenue_amount,
         coalesce(a.tx_count, 0) AS created_count,
         coalesce(a.revenue_amount, 0) AS created_revenue_amount
  FROM created_flow a FULL JOIN completed_flow b ON a.{key} = b.{key} AND a.day = b.day)"""


def _daily(key: str) -> str:
    return f"""daily AS (
  SELECT *, sum(created_count - completed_count) OVER w AS hold_count,
         sum(created_revenue_amount - completed_revenue_amount) OVER w AS hold_amount,
         now() AS sync_at
  FROM holds_log
  WINDOW w AS (PARTITION BY {key} ORDER BY day ASC NULLS LAST))"""


def _last(key: str) -> str:
    return f"""last_daily AS (
  SELECT d.* FROM daily d
  JOIN (SELECT {key}, max(day) AS day FROM daily WHERE {key} IS NOT NULL GROUP BY {key}) m
    ON d.{key} = m.{key} AND d.day = m.day)"""


OPEN_DAILY = f"""open_daily AS (
  SELECT {_day('created_at')} AS day, team_id, order_mp_id AS shop_id, created_by_id AS user_id,
         count(*) AS tx_count, sum(order_mp_total) AS revenue_amount
  FROM eligible
  WHERE status IS NOT NULL
    AND status NOT IN ('completed', 'return_problem', 'return_completed', 'return', 'problem', 'cancel')
  GROUP BY 1, 2, 3, 4)"""


def _open_key(key: str) -> str:
    return f"""open_key AS (
  SELECT {key}, sum(tx_count) AS tx_count, sum(revenue_amount) AS revenue_amount
  FROM open_daily GROUP BY {key})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _chain(key: str) -> list[str]:
    return [ELIGIBLE, CREATED, COMPLETED, _flow("created_flow", "created", key),
            _flow("completed_flow", "completed", key), _holds_log(key), _daily(key)]


def _hold_err(key: str) -> str:
    return _with(*_chain(key), _last(key), OPEN_DAILY, _open_key(key)) + f"""SELECT l.{key},
       l.hold_count - o.tx_count AS hold_count_err,
       l.hold_amount - o.revenue_amount AS hold_amount_err,
       now() AS sync_at
FROM last_daily l LEFT JOIN open_key o ON l.{key} = o.{key}"""


def _rupiah(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN NULL ELSE
       (CASE WHEN {col} < 0 THEN '-' ELSE '' END)
       || replace(format('{{:,}}', CAST(trunc(abs({col})) AS HUGEINT)), ',', '.')
       || ',' || lpad(CAST(CAST(abs({col}) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0') END"""


PREPARED = """events AS (
  SELECT DISTINCT id, order_id, order_status, "timestamp" FROM order_status_log
  WHERE order_status IN ('created', 'completed', 'return_problem', 'return_completed', 'cancel')),
prepared AS (
  SELECT CAST(timezone('UTC', e."timestamp") AS DATE) AS day, o.team_id, o.order_mp_id AS shop_id,
         o.created_by_id,
         count(*) FILTER (WHERE e.order_status = 'created') AS created_count,
         sum(o.order_mp_total) FILTER (WHERE e.order_status = 'created') AS created_revenue_amount,
         count(*) FILTER (WHERE e.order_status IN ('completed', 'return_problem', 'return_completed', 'cancel'))
           AS completed_count,
         sum(o.order_mp_total) FILTER (WHERE e.order_status IN ('completed', 'return_problem',
           'return_completed', 'cancel')) AS completed_revenue_amount
  FROM events e JOIN shop_orders o ON o.id = e.order_id
  WHERE o.created_at > TIMESTAMPTZ '2025-09-09 00:00:00+00'
  GROUP BY 1, 2, 3, 4)"""


def _reverse(key: str) -> str:
    hold_count = "sum(created_count - completed_count) OVER w AS hold_count,\n       " if key == "team_id" else ""
    return _with(PREPARED) + f""", rolled AS (
  SELECT day, {key}, sum(created_count) AS created_count, sum(created_revenue_amount) AS created_revenue_amount,
         sum(completed_count) AS completed_count, sum(completed_revenue_amount) AS completed_revenue_amount
  FROM prepared GROUP BY day, {key})
SELECT day, {key}, created_count, created_revenue_amount, completed_count, completed_revenue_amount,
       {hold_count}sum(created_revenue_amount - completed_revenue_amount) OVER w AS hold_amount
FROM rolled
WINDOW w AS (PARTITION BY {key} ORDER BY day DESC NULLS FIRST)"""


ORDER_CREATED_LOG_SQL = _with(ELIGIBLE, CREATED) + "SELECT * FROM created"

ORDER_COMPLETED_LOG_SQL = _with(ELIGIBLE, COMPLETED) + "SELECT * FROM completed"

TEAM_CREATED_LOG_SQL = _with(ELIGIBLE, CREATED, _flow("f", "created", "team_id")) + "SELECT * FROM f"
SHOP_CREATED_LOG_SQL = _with(ELIGIBLE, CREATED, _flow("f", "created", "shop_id")) + "SELECT * FROM f"
TEAM_COMPLETED_LOG_SQL = _with(ELIGIBLE, COMPLETED, _flow("f", "completed", "team_id")) + "SELECT * FROM f"
SHOP_COMPLETED_LOG_SQL = _with(ELIGIBLE, COMPLETED, _flow("f", "completed", "shop_id")) + "SELECT * FROM f"

TEAM_ORDER_HOLDS_LOG_SQL = _with(*_chain("team_id")[:-1]) + "SELECT * FROM holds_log"
SHOP_ORDER_HOLDS_LOG_SQL = _with(*_chain("shop_id")[:-1]) + "SELECT * FROM holds_log"

DAILY_TEAM_HOLDS_SQL = _with(*_chain("team_id")) + "SELECT * FROM daily"
DAILY_SHOP_HOLDS_SQL = _with(*_chain("shop_id")) + "SELECT * FROM daily"

LAST_DAILY_TEAM_HOLDS_SQL = _with(*_chain("team_id"), _last("team_id")) + "SELECT * FROM last_daily"
LAST_DAILY_SHOP_HOLDS_SQL = _with(*_chain("shop_id"), _last("shop_id")) + "SELECT * FROM last_daily"

CREATED_DAILY_ORDER_HOLDS_SQL = _with(ELIGIBLE, OPEN_DAILY) + "SELECT * FROM open_daily"
CREATED_TEAM_ORDER_HOLDS_SQL = _with(ELIGIBLE, OPEN_DAILY, _open_key("team_id")) + "SELECT * FROM open_key"
CREATED_SHOP_ORDER_HOLDS_SQL = _with(ELIGIBLE, OPEN_DAILY, _open_key("shop_id")) + "SELECT * FROM open_key"
DAILY_TEAM_ORDER_HOLDS_SQL = _with(ELIGIBLE, OPEN_DAILY) + """SELECT team_id, day, sum(tx_count) AS tx_count,
       sum(revenue_amount) AS revenue_amount
FROM open_daily GROUP BY team_id, day"""

TEAM_HOLD_ERR_SQL = _hold_err("team_id")
SHOP_HOLD_ERR_SQL = _hold_err("shop_id")

PREPARED_DAILY_SQL = _with(PREPARED) + "SELECT * FROM prepared"
REVERSE_TEAM_HOLDS_SQL = _reverse("team_id")
REVERSE_SHOP_HOLDS_SQL = _reverse("shop_id")

TEAM_HOLD_REPORT_SQL = _with(*_chain("team_id")) + f"""SELECT CAST(row_number() OVER (ORDER BY day ASC NULLS LAST) AS INTEGER) AS row_no,
       day, created_count, {_rupiah('created_revenue_amount')} AS created_amount_text,
       completed_count, {_rupiah('completed_revenue_amount')} AS completed_amount_text,
       hold_count, {_rupiah('hold_amount')} AS hold_amount_text
FROM daily WHERE team_id = 31"""

TEAM_HOLDS_REPORT_JOB_SQL = _with(*_chain("team_id"), OPEN_DAILY) + f""", open_team AS (
  SELECT team_id, day, sum(tx_count) AS tx_count, sum(revenue_amount) AS revenue_amount
  FROM open_daily GROUP BY team_id, day)
SELECT 'backlog' AS report, CAST(row_number() OVER (ORDER BY day ASC NULLS LAST) AS INTEGER) AS row_no,
       day, hold_count AS count, {_rupiah('hold_amount')} AS amount_text
FROM daily WHERE team_id = 31
UNION ALL
SELECT 'open', CAST(row_number() OVER (ORDER BY day ASC NULLS LAST) AS INTEGER), day, tx_count,
       {_rupiah('revenue_amount')}
FROM open_team WHERE team_id = 31"""

PROBLEM_ORDER_HOLDS_SQL = _with(ELIGIBLE) + """SELECT team_id, count(*) AS problem_count, sum(order_mp_total) AS problem_amount,
       min(created_at) AS oldest_created_at
FROM eligible WHERE status = 'problem' GROUP BY team_id"""

ORDER_STATUS_DRIFT_SQL = """WITH usable AS (
  SELECT DISTINCT id, order_id, order_status, "timestamp" FROM order_status_log
  WHERE order_status IS NOT NULL AND "timestamp" IS NOT NULL),
ranked AS (
  SELECT order_id, order_status, "timestamp",
         row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS n
  FROM usable)
SELECT o.id AS order_id, o.status, r.order_status AS last_status, r."timestamp" AS last_at,
       coalesce(r.n, 0) AS event_count
FROM shop_orders o LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.order_id = o.id
WHERE o.status IS DISTINCT FROM r.order_status"""

TOP_SHOPS_BY_HOLD_SQL = _with(*_chain("shop_id"), _last("shop_id")) + """SELECT CAST(row_number() OVER (ORDER BY hold_amount DESC, shop_id ASC) AS INTEGER) AS rank_no,
       shop_id, day, hold_count, hold_amount
FROM last_daily WHERE hold_amount IS NOT NULL
ORDER BY hold_amount DESC, shop_id ASC LIMIT 20"""

ORDER_HOLDS_BATCH_SQL = "SELECT 'team' AS grain, team_id AS key_id, hold_count_err, hold_amount_err, sync_at FROM (" + \
    TEAM_HOLD_ERR_SQL + ") t UNION ALL SELECT 'shop', shop_id, hold_count_err, hold_amount_err, sync_at FROM (" + \
    SHOP_HOLD_ERR_SQL + ") s"


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"


PUBLISH_TABLES_SQL = "\nUNION ALL\n".join(_count(n, s) for n, s in (
    ("order_created_log", ORDER_CREATED_LOG_SQL), ("order_completed_log", ORDER_COMPLETED_LOG_SQL),
    ("team_created_log", TEAM_CREATED_LOG_SQL), ("shop_created_log", SHOP_CREATED_LOG_SQL),
    ("team_completed_log", TEAM_COMPLETED_LOG_SQL), ("shop_completed_log", SHOP_COMPLETED_LOG_SQL),
    ("team_order_holds_log", TEAM_ORDER_HOLDS_LOG_SQL), ("shop_order_holds_log", SHOP_ORDER_HOLDS_LOG_SQL),
    ("daily_team_holds", DAILY_TEAM_HOLDS_SQL), ("daily_shop_holds", DAILY_SHOP_HOLDS_SQL),
    ("last_daily_team_holds", LAST_DAILY_TEAM_HOLDS_SQL), ("last_daily_shop_holds", LAST_DAILY_SHOP_HOLDS_SQL),
    ("created_daily_order_holds", CREATED_DAILY_ORDER_HOLDS_SQL),
    ("created_team_order_holds", CREATED_TEAM_ORDER_HOLDS_SQL),
    ("created_shop_order_holds", CREATED_SHOP_ORDER_HOLDS_SQL),
    ("team_hold_err", TEAM_HOLD_ERR_SQL), ("shop_hold_err", SHOP_HOLD_ERR_SQL),
))

SOURCE_SCAN_SQL = "SELECT * FROM shop_orders"

ORDER_STATUS_FLOW_SQL = "WITH " + ELIGIBLE + """,
events AS (
  SELECT DISTINCT l.id, l.order_id, o.team_id, l.order_status AS status, l."timestamp" AS entered
  FROM order_status_log l JOIN eligible o ON o.id = l.order_id
  WHERE l.order_status IS NOT NULL AND l."timestamp" IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY entered, id) AS place FROM events),
starts AS (
  SELECT a.* FROM placed a LEFT JOIN placed b ON b.order_id = a.order_id AND b.place = a.place - 1
  WHERE b.status IS DISTINCT FROM a.status),
stays AS (
  SELECT s.team_id, s.status, n.status AS next_status, (epoch_us(n.entered) - epoch_us(s.entered)) / 3.6e9 AS hours
  FROM starts s LEFT JOIN starts n ON n.order_id = s.order_id
   AND n.place = (SELECT min(x.place) FROM starts x WHERE x.order_id = s.order_id AND x.place > s.place))
SELECT team_id, status, next_status, count(*) AS stay_count, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM stays GROUP BY team_id, status, next_status"""
