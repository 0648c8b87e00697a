"""DuckDB SQL stating what some queries return, used to test the Spark plans.

The SQL is deliberately naive (correlated NOT EXISTS for deduplication, a
date x account as-of join for net worth) so it checks the distributed
plans by a different route. The input tables are views named after them.
"""

_MISSING = "('N/A','n/a','NA','null','NULL','NaN','nan','None')"
_DAY_FIRST = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"
_MONEY = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches({c}, '^\\s*$') OR {c} IN {_MISSING})"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DAY_FIRST}) THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"


def _cents(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {_MONEY}) "
        f"THEN TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,20)) * 100) AS BIGINT) END"
    )


def _status(c: str, value: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN 'missing' WHEN {value} IS NOT NULL THEN 'ok' ELSE 'malformed' END"


_SIX_EQUAL = " AND ".join(
    f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}"
    for a, b in [("x", "y")]
    for k in ["txn_date", "amount_cents", "description", "balance_cents", "account_name", "account_type"]
)

# Common table expressions from raw lines to the ingested ledger.
LEDGER_CTES = f"""
parsed AS (
  SELECT upload_id, line_no, date_text, amount_text, description, balance_text,
         {_date('date_text')} AS txn_date,
         {_status('date_text', _date('date_text'))} AS date_status,
         {_cents('amount_text')} AS amount_cents,
         {_status('amount_text', _cents('amount_text'))} AS amount_status,
         {_cents('balance_text')} AS balance_cents,
         {_status('balance_text', _cents('balance_text'))} AS balance_status
  FROM statement_lines
),
kept AS (
  SELECT * FROM parsed
  WHERE date_status <> 'missing' AND amount_status <> 'missing' AND balance_status <> 'missing'
),
rejected AS (
  SELECT DISTINCT upload_id FROM kept
  WHERE date_status = 'malformed' OR amount_status = 'malformed' OR balance_status = 'malformed'
     OR description IS NULL OR description = ''
),
clean AS (
  SELECT upload_id, line_no,
         row_number() OVER (PARTITION BY upload_id ORDER BY txn_date, line_no DESC) AS seq,
         txn_date, amount_cents, description, balance_cents
  FROM kept WHERE upload_id NOT IN (SELECT upload_id FROM rejected)
),
tagged AS (
  SELECT c.upload_id, c.line_no, c.txn_date, c.amount_cents, c.description, c.balance_cents,
         u.account_name, u.account_type, u.uploaded_at
  FROM clean c JOIN uploads u ON u.upload_id = c.upload_id
  WHERE u.account_name IS NOT NULL
),
stored AS (
  SELECT file_row, {_date('date_text')} AS txn_date, amount_cents, description, balance_cents,
         account_name, account_type
  FROM master_record
),
added AS (
  SELECT y.* FROM tagged y
  WHERE NOT EXISTS (SELECT 1 FROM stored x WHERE {_SIX_EQUAL})
    AND NOT EXISTS (
      SELECT 1 FROM tagged x
      WHERE {_SIX_EQUAL}
        AND (x.uploaded_at < y.uploaded_at OR (x.uploaded_at = y.uploaded_at AND x.upload_id < y.upload_id))
    )
),
ledger AS (
  SELECT row_number() OVER (ORDER BY src, file_row, uploaded_at, upload_id, txn_date, line_no DESC) AS entry_seq,
         txn_date, amount_cents, description, balance_cents, account_name, account_type, upload_id, line_no
  FROM (
    SELECT 0 AS src, file_row, NULL::TIMESTAMP AS uploaded_at, NULL::BIGINT AS upload_id, NULL::BIGINT AS line_no,
           txn_date, amount_cents, description, balance_cents, account_name, account_type
    FROM stored
    UNION ALL
    SELECT 1, NULL, uploaded_at, upload_id, line_no,
           txn_date, amount_cents, description, balance_cents, account_name, account_type
    FROM added
  )
)
"""

CLEAN_STATEMENT_SQL = f"WITH {LEDGER_CTES} SELECT * FROM clean"

NEW_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTES}
SELECT upload_id, line_no, txn_date, amount_cents, description, balance_cents, account_name, account_type
FROM added"""

INGESTED_LEDGER_SQL = f"WITH {LEDGER_CTES} SELECT * FROM ledger"

CLOSING_BALANCE_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, account_name, arg_max(balance_cents, entry_seq) AS balance_cents
FROM ledger GROUP BY txn_date, account_name"""

NET_WORTH_SQL = f"""WITH {LEDGER_CTES},
closing AS (
  SELECT account_name, txn_date, arg_max(balance_cents, entry_seq) AS balance_cents
  FROM ledger GROUP BY account_name, txn_date
),
days AS (SELECT DISTINCT txn_date FROM ledger),
names AS (SELECT DISTINCT account_name FROM ledger),
grid AS (SELECT d.txn_date, n.account_name FROM days d CROSS JOIN names n),
carried AS (
  SELECT g.txn_date, c.balance_cents
  FROM grid g ASOF JOIN closing c ON g.account_name = c.account_name AND g.txn_date >= c.txn_date
)
SELECT txn_date, CAST(SUM(balance_cents) AS BIGINT) AS net_worth_cents,
       CAST(SUM(balance_cents) AS DECIMAL(20,2)) / 100 AS net_worth
FROM carried GROUP BY txn_date"""

DAILY_EXPENSES_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, CAST(SUM(amount_cents) AS BIGINT) AS expenses_cents,
       CAST(SUM(amount_cents) AS DECIMAL(20,2)) / 100 AS expenses
FROM ledger WHERE amount_cents < 0 GROUP BY txn_date"""

DAILY_INCOME_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, CAST(SUM(amount_cents) AS BIGINT) AS income_cents,
       CAST(SUM(amount_cents) AS DECIMAL(20,2)) / 100 AS income
FROM ledger WHERE amount_cents > 0 GROUP BY txn_date"""

ACCOUNT_DAILY_FLOW_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, account_name, CAST(SUM(amount_cents) AS BIGINT) AS amount_cents, COUNT(*) AS n_rows
FROM ledger GROUP BY txn_date, account_name"""

VALIDATE_STATEMENT_SQL = f"""WITH {LEDGER_CTES},
rules AS (
  SELECT upload_id, 'date_type' AS rule, 'date_text' AS "column" FROM kept WHERE date_status = 'malformed'
  UNION ALL SELECT upload_id, 'amount_type', 'amount_text' FROM kept WHERE amount_status = 'malformed'
  UNION ALL SELECT upload_id, 'balance_type', 'balance_text' FROM kept WHERE balance_status = 'malformed'
  UNION ALL SELECT upload_id, 'description_missing', 'description' FROM kept
            WHERE description IS NULL OR description = ''
)
SELECT upload_id, rule, "column", COUNT(*) AS n_rows FROM rules GROUP BY ALL"""

MONTHLY_CASHFLOW_SQL = f"""WITH {LEDGER_CTES}
SELECT account_name, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(COALESCE(SUM(amount_cents) FILTER (WHERE amount_cents > 0), 0) AS BIGINT) AS income_cents,
       CAST(COALESCE(SUM(amount_cents) FILTER (WHERE amount_cents < 0), 0) AS BIGINT) AS expenses_cents,
       CAST(SUM(amount_cents) AS BIGINT) AS net_cents,
       COUNT(*) AS n_rows
FROM ledger GROUP BY ALL"""

LEDGER_REPEATS_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, amount_cents, description, balance_cents, account_name, account_type,
       COUNT(*) AS n_rows, MIN(entry_seq) AS first_entry_seq
FROM ledger GROUP BY ALL HAVING COUNT(*) > 1"""

_OWNERS = """
owners AS (
  SELECT n.account_name,
         COALESCE((SELECT MIN(u.owner_id) FROM uploads u WHERE u.account_name = n.account_name),
                  (SELECT MIN(a.owner_id) FROM accounts a WHERE a.account_name = n.account_name)) AS owner_id
  FROM (SELECT DISTINCT account_name FROM ledger) n
)"""

_STATUS = """
status AS (
  SELECT u.upload_id, u.account_name, u.uploaded_at,
         CASE WHEN u.account_name IS NULL THEN 'abandoned'
              WHEN u.upload_id IN (SELECT upload_id FROM rejected) THEN 'rejected'
              ELSE 'ingested' END AS status
  FROM uploads u
)"""

UPLOAD_REPORT_SQL = f"""WITH {LEDGER_CTES}, {_STATUS}
SELECT s.upload_id, s.status,
       (SELECT COUNT(*) FROM parsed p WHERE p.upload_id = s.upload_id) AS n_lines,
       (SELECT COUNT(*) FROM parsed p WHERE p.upload_id = s.upload_id
          AND (p.date_status = 'missing' OR p.amount_status = 'missing' OR p.balance_status = 'missing')) AS n_dropped,
       CASE WHEN s.status = 'ingested' THEN (SELECT COUNT(*) FROM clean c WHERE c.upload_id = s.upload_id) ELSE 0 END AS n_clean,
       CASE WHEN s.status = 'ingested' THEN (SELECT COUNT(*) FROM ledger l WHERE l.upload_id = s.upload_id) ELSE 0 END AS n_added
FROM status s"""

DUPLICATE_UPLOADS_SQL = """WITH files AS (
  SELECT u.upload_id, u.uploaded_at, (SELECT COUNT(*) FROM statement_lines l WHERE l.upload_id = u.upload_id) AS n_lines
  FROM uploads u
),
copies AS (
  SELECT a.upload_id, b.upload_id AS original_upload_id, a.n_lines,
         row_number() OVER (PARTITION BY a.upload_id ORDER BY b.uploaded_at, b.upload_id) AS k
  FROM files a JOIN files b
    ON a.n_lines = b.n_lines
   AND (b.uploaded_at < a.uploaded_at OR (b.uploaded_at = a.uploaded_at AND b.upload_id < a.upload_id))
  WHERE NOT EXISTS (
    SELECT 1 FROM statement_lines x
    WHERE x.upload_id = a.upload_id AND NOT EXISTS (
      SELECT 1 FROM statement_lines y
      WHERE y.upload_id = b.upload_id AND y.line_no = x.line_no
        AND y.date_text IS NOT DISTINCT FROM x.date_text AND y.amount_text IS NOT DISTINCT FROM x.amount_text
        AND y.description IS NOT DISTINCT FROM x.description AND y.balance_text IS NOT DISTINCT FROM x.balance_text))
)
SELECT upload_id, original_upload_id, n_lines FROM copies WHERE k = 1"""

LATE_UPLOADS_SQL = f"""WITH {LEDGER_CTES}, {_STATUS},
periods AS (
  SELECT s.upload_id, s.account_name, s.uploaded_at, MAX(c.txn_date) AS last_date
  FROM status s JOIN clean c ON c.upload_id = s.upload_id
  WHERE s.status = 'ingested' GROUP BY ALL
)
SELECT * FROM (
  SELECT p.upload_id, p.account_name, p.last_date,
         (SELECT MAX(q.last_date) FROM periods q
           WHERE q.account_name = p.account_name
             AND (q.uploaded_at < p.uploaded_at OR (q.uploaded_at = p.uploaded_at AND q.upload_id < p.upload_id))) AS prior_last_date
  FROM periods p
) WHERE last_date < prior_last_date"""

STATEMENT_GAPS_SQL = f"""WITH {LEDGER_CTES}, {_STATUS},
ranges AS (
  SELECT s.account_name, MIN(c.txn_date) AS lo, MAX(c.txn_date) AS hi
  FROM status s JOIN clean c ON c.upload_id = s.upload_id WHERE s.status = 'ingested' GROUP BY s.upload_id, s.account_name
  UNION ALL
  SELECT account_name, MIN(txn_date), MAX(txn_date) FROM stored GROUP BY account_name
),
covered AS (
  SELECT DISTINCT account_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM ranges
),
bounds AS (SELECT account_name, MIN(d) AS lo, MAX(d) AS hi FROM covered GROUP BY account_name),
every_day AS (
  SELECT account_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
),
uncovered AS (
  SELECT e.account_name, e.d FROM every_day e
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.account_name = e.account_name AND c.d = e.d)
),
runs AS (
  SELECT account_name, d, d - CAST(row_number() OVER (PARTITION BY account_name ORDER BY d) AS INTEGER) AS grp FROM uncovered
)
SELECT account_name, MIN(d) AS gap_start, MAX(d) AS gap_end, COUNT(*) AS n_days FROM runs GROUP BY account_name, grp"""

BALANCE_BREAKS_SQL = f"""WITH {LEDGER_CTES},
ordered AS (
  SELECT *, LAG(balance_cents) OVER (PARTITION BY account_name ORDER BY txn_date, entry_seq) AS prev_balance
  FROM ledger
)
SELECT entry_seq, account_name, txn_date, prev_balance + amount_cents AS expected_cents, balance_cents,
       balance_cents - (prev_balance + amount_cents) AS gap_cents
FROM ordered WHERE prev_balance IS NOT NULL AND balance_cents <> prev_balance + amount_cents"""

INTERNAL_TRANSFERS_SQL = f"""WITH {LEDGER_CTES}, {_OWNERS},
moves AS (
  SELECT o.owner_id, l.txn_date, ABS(l.amount_cents) AS amount_cents, l.amount_cents < 0 AS debit,
         l.entry_seq, l.account_name,
         row_number() OVER (PARTITION BY o.owner_id, l.txn_date, ABS(l.amount_cents), l.amount_cents < 0
                            ORDER BY l.entry_seq) AS k
  FROM ledger l JOIN owners o ON o.account_name = l.account_name
  WHERE o.owner_id IS NOT NULL AND l.amount_cents <> 0
)
SELECT d.owner_id, d.txn_date, d.amount_cents, d.entry_seq AS debit_entry, c.entry_seq AS credit_entry,
       d.account_name AS from_account, c.account_name AS to_account
FROM moves d JOIN moves c
  ON d.owner_id = c.owner_id AND d.txn_date = c.txn_date AND d.amount_cents = c.amount_cents AND d.k = c.k
WHERE d.debit AND NOT c.debit AND d.account_name <> c.account_name"""

NET_WORTH_BY_OWNER_SQL = f"""WITH {LEDGER_CTES}, {_OWNERS},
closing AS (
  SELECT account_name, txn_date, arg_max(balance_cents, entry_seq) AS balance_cents FROM ledger GROUP BY ALL
),
owner_days AS (
  SELECT DISTINCT o.owner_id, l.txn_date FROM ledger l JOIN owners o ON o.account_name = l.account_name
),
grid AS (
  SELECT od.owner_id, od.txn_date, o.account_name
  FROM owner_days od JOIN owners o ON o.owner_id IS NOT DISTINCT FROM od.owner_id
)
SELECT g.owner_id, g.txn_date, CAST(SUM(c.balance_cents) AS BIGINT) AS net_worth_cents
FROM grid g ASOF LEFT JOIN closing c ON g.account_name = c.account_name AND g.txn_date >= c.txn_date
GROUP BY g.owner_id, g.txn_date"""

ROLLING_EXPENSES_30D_SQL = f"""WITH {LEDGER_CTES},
days AS (SELECT DISTINCT account_name, txn_date FROM ledger)
SELECT d.account_name, d.txn_date,
       CAST(COALESCE((SELECT SUM(l.amount_cents) FROM ledger l WHERE l.account_name = d.account_name
          AND l.amount_cents < 0 AND l.txn_date BETWEEN d.txn_date - INTERVAL 29 DAY AND d.txn_date), 0) AS BIGINT)
          AS expenses_30d_cents,
       (SELECT COUNT(*) FROM ledger l WHERE l.account_name = d.account_name
          AND l.amount_cents < 0 AND l.txn_date BETWEEN d.txn_date - INTERVAL 29 DAY AND d.txn_date) AS n_expenses
FROM days d"""

TOP_EXPENSES_SQL = f"""WITH {LEDGER_CTES},
ranked AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month,
         CAST(row_number() OVER (PARTITION BY date_trunc('month', txn_date) ORDER BY amount_cents, entry_seq) AS INTEGER) AS rank,
         entry_seq, txn_date, account_name, amount_cents, description
  FROM ledger WHERE amount_cents < 0
)
SELECT * FROM ranked WHERE rank <= 10"""

CALENDAR_NET_WORTH_SQL = f"""WITH {LEDGER_CTES},
closing AS (
  SELECT account_name, txn_date, arg_max(balance_cents, entry_seq) AS balance_cents FROM ledger GROUP BY ALL
),
days AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(txn_date) FROM ledger), (SELECT MAX(txn_date) FROM ledger), INTERVAL 1 DAY)) AS DATE) AS txn_date
),
names AS (SELECT DISTINCT account_name FROM ledger),
carried AS (
  SELECT g.txn_date, c.balance_cents
  FROM (SELECT d.txn_date, n.account_name FROM days d CROSS JOIN names n) g
  ASOF JOIN closing c ON g.account_name = c.account_name AND g.txn_date >= c.txn_date
)
SELECT d.txn_date, CAST(COALESCE(SUM(c.balance_cents), 0) AS BIGINT) AS net_worth_cents,
       CAST(COALESCE(SUM(c.balance_cents), 0) AS DECIMAL(20,2)) / 100 AS net_worth
FROM days d LEFT JOIN carried c ON c.txn_date = d.txn_date GROUP BY d.txn_date"""

CALENDAR_BALANCES_SQL = f"""WITH {LEDGER_CTES},
closing AS (
  SELECT account_name, txn_date, arg_max(balance_cents, entry_seq) AS balance_cents FROM ledger GROUP BY ALL
),
spans AS (
  SELECT account_name, CAST(unnest(generate_series(MIN(txn_date), (SELECT MAX(txn_date) FROM ledger), INTERVAL 1 DAY)) AS DATE) AS txn_date
  FROM ledger GROUP BY account_name
)
SELECT s.account_name, s.txn_date, c.balance_cents,
       EXISTS (SELECT 1 FROM closing o WHERE o.account_name = s.account_name AND o.txn_date = s.txn_date) AS observed
FROM spans s ASOF JOIN closing c ON s.account_name = c.account_name AND s.txn_date >= c.txn_date"""

ACCOUNT_REGISTER_SQL = f"""WITH {LEDGER_CTES},
counted AS (
  SELECT * FROM uploads WHERE account_name IS NOT NULL AND upload_id NOT IN (SELECT upload_id FROM rejected)
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY account_name ORDER BY uploaded_at, upload_id) AS k FROM counted
)
SELECT account_name, account_type, last_updated, owner_id, false AS added FROM accounts
UNION ALL
SELECT account_name, account_type, uploaded_at, owner_id, true FROM firsts
WHERE k = 1 AND account_name NOT IN (SELECT account_name FROM accounts)"""

ACCOUNT_TOUCH_SQL = f"""WITH {LEDGER_CTES}
SELECT a.account_name, a.account_type,
       COALESCE((SELECT MAX(u.uploaded_at) FROM uploads u
                 WHERE u.account_name = a.account_name AND u.account_type = a.account_type
                   AND u.upload_id NOT IN (SELECT upload_id FROM rejected)), a.last_updated) AS last_updated,
       a.owner_id
FROM accounts a"""

STATEMENT_SUMMARY_SQL = f"""WITH {LEDGER_CTES}
SELECT upload_id, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date, COUNT(*) AS n_rows,
       arg_min(balance_cents - amount_cents, seq) AS opening_cents, arg_max(balance_cents, seq) AS closing_cents,
       CAST(SUM(amount_cents) AS BIGINT) AS net_cents,
       arg_min(balance_cents - amount_cents, seq) + SUM(amount_cents) = arg_max(balance_cents, seq) AS reconciles
FROM clean GROUP BY upload_id"""

ACCOUNT_OVERVIEW_SQL = f"""WITH {LEDGER_CTES}
SELECT account_name, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date, COUNT(*) AS n_rows,
       COUNT(DISTINCT account_type) AS n_types,
       arg_max(balance_cents, (txn_date, entry_seq)) AS latest_balance_cents,
       COUNT(DISTINCT upload_id) AS n_uploads
FROM ledger GROUP BY account_name"""

QUARANTINE_ROWS_SQL = f"""WITH {LEDGER_CTES}
SELECT * FROM (
  SELECT upload_id, line_no,
         list_filter([
           CASE WHEN date_status = 'missing' THEN 'date_missing' END,
           CASE WHEN amount_status = 'missing' THEN 'amount_missing' END,
           CASE WHEN balance_status = 'missing' THEN 'balance_missing' END,
           CASE WHEN date_status = 'malformed' THEN 'date_malformed' END,
           CASE WHEN amount_status = 'malformed' THEN 'amount_malformed' END,
           CASE WHEN balance_status = 'malformed' THEN 'balance_malformed' END,
           CASE WHEN description IS NULL OR description = '' THEN 'description_missing' END], lambda x: x IS NOT NULL) AS reasons,
         upload_id IN (SELECT upload_id FROM rejected) AS file_rejected
  FROM parsed
) WHERE len(reasons) > 0"""

PARSE_DATES_SQL = f"""WITH {LEDGER_CTES} SELECT upload_id, line_no, txn_date, date_status FROM parsed"""

TO_CENTS_SQL = f"""WITH {LEDGER_CTES}
SELECT upload_id, line_no, amount_cents, amount_status, balance_cents, balance_status FROM parsed"""

DROP_INCOMPLETE_SQL = f"""WITH {LEDGER_CTES}
SELECT upload_id, line_no, date_text, amount_text, description, balance_text FROM kept"""

TRANSACTION_ORDER_SQL = f"""WITH {LEDGER_CTES}
SELECT upload_id, line_no, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS txn_order FROM kept"""

CHRONOLOGICAL_ORDER_SQL = f"""WITH {LEDGER_CTES} SELECT upload_id, line_no, txn_date, seq FROM clean"""

TAG_ACCOUNT_SQL = f"""WITH {LEDGER_CTES}
SELECT upload_id, line_no, txn_date, amount_cents, description, balance_cents, account_name, account_type FROM tagged"""

STATEMENT_SCAN_SQL = """SELECT l.upload_id, l.line_no, u.file_name, u.uploaded_at, l.date_text, l.amount_text, l.description, l.balance_text
FROM statement_lines l LEFT JOIN uploads u ON u.upload_id = l.upload_id"""

LEDGER_SCAN_SQL = f"""WITH {LEDGER_CTES}
SELECT row_number() OVER (ORDER BY file_row) AS entry_seq, txn_date, amount_cents, description, balance_cents,
       account_name, account_type
FROM stored"""

ACCOUNT_LOOKUP_SQL = """SELECT u.upload_id, u.account_name, u.account_type,
       (SELECT COUNT(*) FROM accounts a WHERE a.account_name = u.account_name) AS n_matches,
       (SELECT COUNT(*) FROM accounts a WHERE a.account_name = u.account_name) > 0 AS known,
       EXISTS (SELECT 1 FROM accounts a WHERE a.account_name = u.account_name AND a.account_type = u.account_type) AS type_matches
FROM uploads u WHERE u.account_name IS NOT NULL"""

EXPENSE_ROWS_SQL = f"WITH {LEDGER_CTES} SELECT * FROM ledger WHERE amount_cents < 0"

INCOME_ROWS_SQL = f"WITH {LEDGER_CTES} SELECT * FROM ledger WHERE amount_cents > 0"

TO_UNITS_SQL = f"""WITH {LEDGER_CTES}
SELECT entry_seq, CAST(amount_cents AS DECIMAL(20,2)) / 100 AS amount, CAST(balance_cents AS DECIMAL(20,2)) / 100 AS balance
FROM ledger"""

SUM_ACROSS_ACCOUNTS_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, CAST(SUM(amount_cents) AS BIGINT) AS total_cents, COUNT(DISTINCT account_name) AS n_accounts
FROM ledger GROUP BY txn_date"""

BALANCE_FORWARD_FILL_SQL = f"""WITH {LEDGER_CTES},
closing AS (
  SELECT account_name, txn_date, arg_max(balance_cents, entry_seq) AS balance_cents FROM ledger GROUP BY ALL
),
days AS (SELECT DISTINCT txn_date FROM ledger),
firsts AS (SELECT account_name, MIN(txn_date) AS first_date FROM ledger GROUP BY account_name),
grid AS (SELECT d.txn_date, f.account_name FROM days d JOIN firsts f ON d.txn_date >= f.first_date)
SELECT g.txn_date, g.account_name, c.balance_cents,
       EXISTS (SELECT 1 FROM closing o WHERE o.account_name = g.account_name AND o.txn_date = g.txn_date) AS observed
FROM grid g ASOF JOIN closing c ON g.account_name = c.account_name AND g.txn_date >= c.txn_date"""

MONTH_END_NET_WORTH_SQL = f"""WITH nw AS ({NET_WORTH_SQL}),
months AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, MAX(txn_date) AS last_date FROM nw GROUP BY 1
),
valued AS (SELECT m.month, m.last_date, n.net_worth_cents FROM months m JOIN nw n ON n.txn_date = m.last_date)
SELECT month, last_date, net_worth_cents,
       net_worth_cents - LAG(net_worth_cents) OVER (ORDER BY month) AS change_cents
FROM valued"""

OWNER_DAILY_FLOW_SQL = f"""WITH {LEDGER_CTES}, {_OWNERS}
SELECT o.owner_id, l.txn_date,
       CAST(COALESCE(SUM(l.amount_cents) FILTER (WHERE l.amount_cents > 0), 0) AS BIGINT) AS income_cents,
       CAST(COALESCE(SUM(l.amount_cents) FILTER (WHERE l.amount_cents < 0), 0) AS BIGINT) AS expenses_cents
FROM ledger l JOIN owners o ON o.account_name = l.account_name
GROUP BY o.owner_id, l.txn_date HAVING COUNT(*) FILTER (WHERE l.amount_cents <> 0) > 0"""

EXPENSES_EXCLUDING_TRANSFERS_SQL = f"""WITH t AS ({INTERNAL_TRANSFERS_SQL}), {LEDGER_CTES}
SELECT txn_date, CAST(SUM(amount_cents) AS BIGINT) AS expenses_cents,
       CAST(SUM(amount_cents) AS DECIMAL(20,2)) / 100 AS expenses
FROM ledger
WHERE amount_cents < 0
  AND entry_seq NOT IN (SELECT debit_entry FROM t) AND entry_seq NOT IN (SELECT credit_entry FROM t)
GROUP BY txn_date"""

INCOME_EXCLUDING_TRANSFERS_SQL = f"""WITH t AS ({INTERNAL_TRANSFERS_SQL}), {LEDGER_CTES}
SELECT txn_date, CAST(SUM(amount_cents) AS BIGINT) AS income_cents,
       CAST(SUM(amount_cents) AS DECIMAL(20,2)) / 100 AS income
FROM ledger
WHERE amount_cents > 0
  AND entry_seq NOT IN (SELECT debit_entry FROM t) AND entry_seq NOT IN (SELECT credit_entry FROM t)
GROUP BY txn_date"""

SERIES_LABELS_SQL = f"""WITH nw AS ({NET_WORTH_SQL})
SELECT txn_date,
       CASE WHEN month(txn_date) = 1 THEN strftime(txn_date, '%b') || ' ' || chr(10) || ' ' || strftime(txn_date, '%Y')
            ELSE strftime(txn_date, '%b') END AS month_label,
       strftime(txn_date, '%d') AS day_label,
       '$' || CASE WHEN net_worth_cents < 0 THEN '-' ELSE '' END || CAST(abs(net_worth_cents) // 100 AS VARCHAR)
           || '.' || lpad(CAST(abs(net_worth_cents) % 100 AS VARCHAR), 2, '0') AS amount_label
FROM nw"""

REPEAT_CATEGORIES_SQL = f"""WITH {LEDGER_CTES},
current AS (
  SELECT upload_id, line_no, arg_max(category, (labelled_at, label_id)) AS category
  FROM txn_labels GROUP BY upload_id, line_no
),
votes AS (
  SELECT lower(trim(regexp_replace(s.description, '\\s+', ' ', 'g'))) AS d, c.category, COUNT(*) AS n_votes
  FROM current c JOIN statement_lines s ON s.upload_id = c.upload_id AND s.line_no = c.line_no
  WHERE s.description IS NOT NULL GROUP BY ALL
),
winner AS (
  SELECT d, category, n_votes FROM (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY n_votes DESC, category) AS k FROM votes) WHERE k = 1
)
SELECT l.entry_seq, w.category, w.n_votes
FROM ledger l JOIN winner w ON w.d = lower(trim(regexp_replace(l.description, '\\s+', ' ', 'g')))"""

VALIDATE_LEDGER_SQL = f"""WITH rules AS (
  SELECT 'not_null' AS rule, 'date_text' AS "column", COUNT(*) FILTER (WHERE date_text IS NULL) AS n_rows FROM master_record
  UNION ALL SELECT 'not_null', 'amount_cents', COUNT(*) FILTER (WHERE amount_cents IS NULL) FROM master_record
  UNION ALL SELECT 'not_null', 'description', COUNT(*) FILTER (WHERE description IS NULL) FROM master_record
  UNION ALL SELECT 'not_null', 'balance_cents', COUNT(*) FILTER (WHERE balance_cents IS NULL) FROM master_record
  UNION ALL SELECT 'not_null', 'account_name', COUNT(*) FILTER (WHERE account_name IS NULL) FROM master_record
  UNION ALL SELECT 'not_null', 'account_type', COUNT(*) FILTER (WHERE account_type IS NULL) FROM master_record
  UNION ALL SELECT 'date_type', 'date_text',
               COUNT(*) FILTER (WHERE date_text IS NOT NULL AND ({_date('date_text')}) IS NULL) FROM master_record
  UNION ALL SELECT 'description_length', 'description', COUNT(*) FILTER (WHERE description = '') FROM master_record
)
SELECT * FROM rules WHERE n_rows > 0"""

VALIDATE_ACCOUNTS_SQL = """WITH rules AS (
  SELECT 'not_null' AS rule, 'account_name' AS "column", COUNT(*) FILTER (WHERE account_name IS NULL) AS n_rows FROM accounts
  UNION ALL SELECT 'not_null', 'account_type', COUNT(*) FILTER (WHERE account_type IS NULL) FROM accounts
  UNION ALL SELECT 'not_null', 'last_updated', COUNT(*) FILTER (WHERE last_updated IS NULL) FROM accounts
)
SELECT * FROM rules WHERE n_rows > 0"""

ACCOUNTS_SCAN_SQL = "SELECT account_name, account_type, last_updated, owner_id FROM accounts"

REGISTRY_AFTER_INGEST_SQL = f"""WITH registered AS ({ACCOUNT_REGISTER_SQL}), {LEDGER_CTES}
SELECT r.account_name, r.account_type,
       COALESCE((SELECT MAX(u.uploaded_at) FROM uploads u
                 WHERE u.account_name = r.account_name AND u.account_type = r.account_type
                   AND u.upload_id NOT IN (SELECT upload_id FROM rejected)), r.last_updated) AS last_updated,
       r.owner_id
FROM registered r"""

LEDGER_UNION_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_date, amount_cents, description, balance_cents, account_name, account_type, 'stored' AS source FROM stored
UNION ALL
SELECT txn_date, amount_cents, description, balance_cents, account_name, account_type, 'new' FROM added"""

LEDGER_EXPORT_SQL = f"""WITH {LEDGER_CTES}
SELECT entry_seq AS row_no, strftime(txn_date, '%d/%m/%Y') AS date_text, CAST(amount_cents AS VARCHAR) AS amount_text,
       description, CAST(balance_cents AS VARCHAR) AS balance_text, account_name, account_type
FROM ledger"""

BALANCE_FORECAST_SQL = f"""WITH {LEDGER_CTES},
closing AS (
  SELECT account_name, txn_date, arg_max(balance_cents, entry_seq) AS balance_cents FROM ledger GROUP BY ALL
),
fit AS (
  SELECT account_name, COUNT(*) AS n_points,
         regr_slope(balance_cents, date_diff('day', DATE '2021-01-01', txn_date)) AS slope,
         regr_intercept(balance_cents, date_diff('day', DATE '2021-01-01', txn_date)) AS intercept
  FROM closing GROUP BY account_name
)
SELECT account_name, n_points,
       CASE WHEN n_points >= 2 THEN slope END AS slope,
       CASE WHEN n_points >= 2 THEN intercept END AS intercept,
       CASE WHEN n_points >= 2 THEN intercept + slope * date_diff('day', DATE '2021-01-01', DATE '2026-06-30') END AS forecast_cents
FROM fit"""

NET_WORTH_FORECAST_SQL = f"""WITH nw AS ({NET_WORTH_SQL}),
fit AS (
  SELECT COUNT(*) AS n_points,
         regr_slope(net_worth_cents, date_diff('day', DATE '2021-01-01', txn_date)) AS slope,
         regr_intercept(net_worth_cents, date_diff('day', DATE '2021-01-01', txn_date)) AS intercept
  FROM nw
)
SELECT n_points,
       CASE WHEN n_points >= 2 THEN slope END AS slope,
       CASE WHEN n_points >= 2 THEN intercept END AS intercept,
       CASE WHEN n_points >= 2 THEN intercept + slope * date_diff('day', DATE '2021-01-01', DATE '2026-06-30') END AS forecast_cents
FROM fit"""

RECURRING_PAYMENTS_SQL = f"""WITH t AS ({INTERNAL_TRANSFERS_SQL}), {LEDGER_CTES},
months AS (
  SELECT account_name, trim(regexp_replace(lower(description), '[^\\p{{L}}\\p{{M}}]+', ' ', 'g')) AS payee,
         CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(amount_cents) AS cents
  FROM ledger WHERE amount_cents < 0 AND entry_seq NOT IN (SELECT debit_entry FROM t)
  GROUP BY ALL HAVING COUNT(DISTINCT txn_date) = 1
),
starts AS (
  SELECT * FROM months m WHERE payee <> '' AND NOT EXISTS (
    SELECT 1 FROM months b WHERE b.account_name = m.account_name AND b.payee = m.payee AND b.month = m.month - INTERVAL 1 MONTH)
),
ends AS (
  SELECT s.account_name, s.payee, s.month AS first_month, MIN(m.month) AS last_month
  FROM starts s JOIN months m ON m.account_name = s.account_name AND m.payee = s.payee AND m.month >= s.month
  WHERE NOT EXISTS (
    SELECT 1 FROM months a WHERE a.account_name = m.account_name AND a.payee = m.payee AND a.month = m.month + INTERVAL 1 MONTH)
  GROUP BY ALL
)
SELECT e.account_name, e.payee, e.first_month, e.last_month, COUNT(*) AS n_months, CAST(SUM(m.cents) AS BIGINT) AS total_cents
FROM ends e JOIN months m ON m.account_name = e.account_name AND m.payee = e.payee AND m.month BETWEEN e.first_month AND e.last_month
GROUP BY ALL HAVING COUNT(*) >= 3"""

UPLOAD_OVERLAP_DAYS_SQL = f"""WITH report AS ({UPLOAD_REPORT_SQL}), {LEDGER_CTES},
periods AS (
  SELECT upload_id, account_name, uploaded_at, MIN(txn_date) AS lo, MAX(txn_date) AS hi FROM tagged GROUP BY ALL
),
covered AS (
  SELECT p.upload_id, p.account_name, CAST(d.day AS DATE) AS day,
         EXISTS (SELECT 1 FROM periods e WHERE e.account_name = p.account_name AND d.day BETWEEN e.lo AND e.hi
                 AND (e.uploaded_at, e.upload_id) < (p.uploaded_at, p.upload_id)) AS before,
         EXISTS (SELECT 1 FROM stored s WHERE s.account_name = p.account_name AND s.txn_date <= d.day)
         AND EXISTS (SELECT 1 FROM stored s WHERE s.account_name = p.account_name AND s.txn_date >= d.day) AS imported
  FROM periods p, LATERAL (SELECT unnest(generate_series(p.lo, p.hi, INTERVAL 1 DAY)) AS day) d
)
SELECT c.upload_id, c.account_name, COUNT(*) AS n_days, COUNT(*) FILTER (WHERE before) AS overlap_days,
       COUNT(*) FILTER (WHERE imported AND NOT before) AS imported_days, ANY_VALUE(r.n_clean - r.n_added) AS n_removed
FROM covered c JOIN report r ON r.upload_id = c.upload_id GROUP BY ALL"""

CUSTOMER_MONTHLY_REPORT_SQL = f"""WITH t AS ({INTERNAL_TRANSFERS_SQL}), {LEDGER_CTES}, {_OWNERS},
owned AS (
  SELECT l.*, o.owner_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         entry_seq IN (SELECT debit_entry FROM t UNION ALL SELECT credit_entry FROM t) AS moved
  FROM ledger l LEFT JOIN owners o ON o.account_name = l.account_name
),
spine AS (
  SELECT owner_id, CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM owned GROUP BY owner_id
),
latest AS (
  SELECT s.owner_id, s.month, l.account_name, arg_max(l.balance_cents, (l.txn_date, l.entry_seq)) AS balance_cents
  FROM spine s JOIN owned l ON l.owner_id IS NOT DISTINCT FROM s.owner_id AND l.month <= s.month GROUP BY ALL
)
SELECT s.owner_id, s.month,
       CAST(COALESCE((SELECT SUM(amount_cents) FROM owned l WHERE l.owner_id IS NOT DISTINCT FROM s.owner_id
             AND l.month = s.month AND NOT moved AND amount_cents > 0), 0) AS BIGINT) AS income_cents,
       CAST(COALESCE((SELECT SUM(amount_cents) FROM owned l WHERE l.owner_id IS NOT DISTINCT FROM s.owner_id
             AND l.month = s.month AND NOT moved AND amount_cents < 0), 0) AS BIGINT) AS expenses_cents,
       CAST(SUM(e.balance_cents) AS BIGINT) AS net_worth_cents, COUNT(*) AS n_accounts
FROM spine s JOIN latest e ON e.owner_id IS NOT DISTINCT FROM s.owner_id AND e.month = s.month GROUP BY s.owner_id, s.month"""

NET_WORTH_CHANGES_SQL = f"""WITH report AS ({CUSTOMER_MONTHLY_REPORT_SQL}), breaks AS ({BALANCE_BREAKS_SQL}), {LEDGER_CTES}, {_OWNERS},
firsts AS (
  SELECT account_name, arg_min(balance_cents - amount_cents, (txn_date, entry_seq)) AS held,
         date_trunc('month', MIN(txn_date)) AS month FROM ledger GROUP BY account_name
)
SELECT r.owner_id, r.month,
       LAG(net_worth_cents, 1, 0) OVER (PARTITION BY r.owner_id ORDER BY r.month) AS start_cents, income_cents, expenses_cents,
       CAST(COALESCE((SELECT SUM(held) FROM firsts f LEFT JOIN owners o ON o.account_name = f.account_name
             WHERE o.owner_id IS NOT DISTINCT FROM r.owner_id AND f.month = r.month), 0) AS BIGINT) AS opened_cents,
       CAST(COALESCE((SELECT SUM(gap_cents) FROM breaks b LEFT JOIN owners o ON o.account_name = b.account_name
             WHERE o.owner_id IS NOT DISTINCT FROM r.owner_id AND date_trunc('month', b.txn_date) = r.month), 0) AS BIGINT) AS gap_cents,
       net_worth_cents AS end_cents
FROM report r"""

TRANSFER_CANDIDATES_UNPAIRED_SQL = f"""WITH t AS ({INTERNAL_TRANSFERS_SQL}), {LEDGER_CTES}, {_OWNERS},
owned AS (
  SELECT l.*, o.owner_id FROM ledger l JOIN owners o ON o.account_name = l.account_name
  WHERE o.owner_id IS NOT NULL AND l.amount_cents <> 0
)
SELECT entry_seq, owner_id, txn_date, account_name, amount_cents, description FROM owned a
WHERE entry_seq NOT IN (SELECT debit_entry FROM t UNION ALL SELECT credit_entry FROM t)
  AND EXISTS (SELECT 1 FROM owned b WHERE b.owner_id = a.owner_id AND b.txn_date = a.txn_date
              AND b.amount_cents = -a.amount_cents AND b.account_name <> a.account_name)"""

ACCOUNT_TYPE_CANONICAL_SQL = """WITH texts AS (
  SELECT account_type FROM accounts UNION SELECT account_type FROM uploads UNION SELECT account_type FROM master_record
),
words AS (
  SELECT account_type, trim(regexp_replace(lower(account_type), '[^\\p{L}\\p{M}\\p{Nd}]+', ' ', 'g')) AS w
  FROM texts WHERE account_type IS NOT NULL
)
SELECT account_type, CASE w WHEN 'saving' THEN 'savings' WHEN '' THEN NULL ELSE w END AS kind,
       (SELECT COUNT(*) FROM accounts a WHERE a.account_type = words.account_type) AS n_registrations
FROM words"""

DOUBTFUL_LABELS_SQL = f"""WITH {LEDGER_CTES},
current AS (
  SELECT upload_id, line_no, arg_max(category, (labelled_at, label_id)) AS category, arg_max(label_id, (labelled_at, label_id)) AS label_id
  FROM txn_labels GROUP BY upload_id, line_no
),
c AS (
  SELECT current.*, amount_cents > 0 AS money_in, trim(regexp_replace(lower(description), '[^\\p{{L}}\\p{{M}}]+', ' ', 'g')) AS payee
  FROM current JOIN parsed USING (upload_id, line_no) WHERE amount_cents <> 0
)
SELECT c.label_id, c.upload_id, c.line_no, c.category, u.category AS usual_category, u.n AS n_usual,
       (SELECT COUNT(*) FROM c x WHERE x.payee = c.payee AND x.money_in = c.money_in) AS n_labels
FROM c JOIN (SELECT payee, money_in, category, COUNT(*) AS n FROM c GROUP BY ALL) u ON u.payee = c.payee AND u.money_in = c.money_in
WHERE c.payee <> '' AND c.category <> u.category
  AND 2 * u.n > (SELECT COUNT(*) FROM c x WHERE x.payee = c.payee AND x.money_in = c.money_in)"""

PAYMENTS_AHEAD_SQL = f"""WITH r AS ({RECURRING_PAYMENTS_SQL}), t AS ({INTERNAL_TRANSFERS_SQL}), closing AS ({CLOSING_BALANCE_SQL}), {LEDGER_CTES},
latest AS (SELECT account_name, MAX(txn_date) AS day, arg_max(balance_cents, txn_date) AS balance FROM closing GROUP BY ALL),
due AS (
  SELECT r.account_name, r.payee, a.day, a.balance, CAST(MAX(l.txn_date) + INTERVAL 1 MONTH AS DATE) AS due_date, SUM(l.amount_cents) AS cents
  FROM r JOIN latest a USING (account_name) JOIN ledger l ON l.account_name = r.account_name AND l.amount_cents < 0
    AND date_trunc('month', l.txn_date) = r.last_month AND l.entry_seq NOT IN (SELECT debit_entry FROM t)
    AND trim(regexp_replace(lower(l.description), '[^\\p{{L}}\\p{{M}}]+', ' ', 'g')) = r.payee
  WHERE r.last_month >= date_trunc('month', a.day) - INTERVAL 1 MONTH GROUP BY ALL
)
SELECT account_name, payee, due_date, CAST(cents AS BIGINT) AS amount_cents,
       CAST(balance + (SELECT SUM(o.cents) FROM due o WHERE o.account_name = due.account_name AND o.due_date > o.day AND o.due_date <= due.due_date)
            AS BIGINT) AS balance_after_cents
FROM due WHERE due_date > day"""

FORECAST_BACKTEST_SQL = f"""WITH p AS ({CLOSING_BALANCE_SQL}),
months AS (
  SELECT account_name, last_day, CAST(unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT account_name, MIN(txn_date) AS first_day, MAX(txn_date) AS last_day FROM p GROUP BY ALL)
),
asked AS (SELECT *, last_day(month) AS e, last_day(month + INTERVAL 6 MONTH) AS t FROM months),
fit AS (
  SELECT a.account_name, a.month, a.t, COUNT(*) AS n_points, arg_max(p.balance_cents, p.txn_date) AS unchanged_cents,
         regr_slope(p.balance_cents, date_diff('day', a.t, p.txn_date)) AS slope, regr_intercept(p.balance_cents, date_diff('day', a.t, p.txn_date)) AS at_t
  FROM asked a JOIN p ON p.account_name = a.account_name AND p.txn_date <= a.e WHERE a.t <= a.last_day GROUP BY ALL
)
SELECT account_name, month, n_points, at_t AS forecast_cents, unchanged_cents,
       (SELECT arg_max(p.balance_cents, p.txn_date) FROM p WHERE p.account_name = fit.account_name AND p.txn_date <= fit.t) AS actual_cents
FROM fit WHERE n_points >= 2"""

LEDGER_CLEANUP_SQL = f"""WITH {LEDGER_CTES},
sets AS (
  SELECT entry_seq, upload_id, first_value(entry_seq) OVER s AS first_seq, first_value(upload_id) OVER s AS first_upload
  FROM ledger WINDOW s AS (
    PARTITION BY account_name, txn_date, amount_cents, balance_cents, lower(trim(regexp_replace(description, '\\s+', ' ', 'g'))) ORDER BY entry_seq)
)
SELECT entry_seq, CASE WHEN upload_id IS DISTINCT FROM first_upload THEN first_seq END AS duplicate_of FROM sets"""

WITHOUT_TENTH_UPLOADS_SQL = f"""WITH {LEDGER_CTES.replace("JOIN uploads u", "JOIN (SELECT * FROM uploads WHERE upload_id % 10 <> 0) u")} SELECT * FROM ledger"""

WITHDRAW_UPLOADS_SQL = f"""WITH l AS ({INGESTED_LEDGER_SQL}), k AS ({WITHOUT_TENTH_UPLOADS_SQL})
SELECT * EXCLUDE (entry_seq), 'removed' AS change FROM l WHERE upload_id % 10 = 0
UNION ALL BY NAME
SELECT * EXCLUDE (entry_seq), 'restored' AS change FROM k
WHERE upload_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l WHERE l.upload_id = k.upload_id AND l.line_no = k.line_no)"""
