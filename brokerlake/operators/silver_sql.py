"""DuckDB statements of the silver model and of the reports built on it.

They restate, in plain SQL over the raw `bronze_transactions` and `instrument_rules` tables, what
each Spark operator computes, and serve as independent checks in the tests. Each constant is a
complete query whose columns match the operator of the same name.
"""

from __future__ import annotations

from brokerlake.operators.staging import STAGED_ROWS_SQL

SILVER_CTES = STAGED_ROWS_SQL.rstrip() + r""",
keyed_trades AS (
  SELECT *, coalesce(isin, instrument_name) AS natural_key FROM staged_trades
),
firsts AS (
  SELECT * FROM (
    SELECT natural_key, isin, instrument_name, instrument_currency, loaded_at, source_file,
           row_number() OVER (PARTITION BY natural_key ORDER BY loaded_at NULLS LAST, source_file NULLS LAST,
                                instrument_name NULLS LAST, instrument_currency NULLS LAST) AS rn
    FROM keyed_trades WHERE natural_key IS NOT NULL
  ) WHERE rn = 1
),
rules AS (
  SELECT attribute, priority, upper(regexp_replace(pattern, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS word, value
  FROM instrument_rules
  WHERE attribute IS NOT NULL AND priority IS NOT NULL AND pattern IS NOT NULL AND value IS NOT NULL
),
name_words AS (
  SELECT DISTINCT name, word FROM (
    SELECT instrument_name AS name, unnest(regexp_extract_all(upper(instrument_name), '[\p{L}\p{N}\p{M}]+')) AS word
    FROM (SELECT DISTINCT instrument_name FROM staged WHERE instrument_name IS NOT NULL)
  )
),
matches AS (
  SELECT name, attribute, value FROM (
    SELECT w.name, r.attribute, r.value,
           row_number() OVER (PARTITION BY w.name, r.attribute ORDER BY r.priority, r.value) AS rn
    FROM name_words w JOIN rules r ON r.word = w.word
  ) WHERE rn = 1
),
classes AS (
  SELECT n.instrument_name,
         max(CASE WHEN m.attribute = 'asset' THEN m.value END) AS asset,
         max(CASE WHEN m.attribute = 'direction' THEN m.value END) AS direction,
         max(CASE WHEN m.attribute = 'issuer' THEN m.value END) AS issuer
  FROM (SELECT DISTINCT instrument_name FROM staged WHERE instrument_name IS NOT NULL) n
  LEFT JOIN matches m ON m.name = n.instrument_name
  GROUP BY n.instrument_name
),
dim_instrument AS (
  SELECT CAST(row_number() OVER (ORDER BY f.loaded_at NULLS LAST, f.source_file NULLS LAST, f.natural_key) AS BIGINT)
           AS instrument_key,
         f.isin, f.instrument_name, f.instrument_currency, c.asset, c.direction, c.issuer, f.natural_key
  FROM firsts f LEFT JOIN classes c ON c.instrument_name = f.instrument_name
),
fact_trades AS (
  SELECT t.transaction_date, t.account, d.instrument_key, t.transaction_type, t.quantity, t.price, t.amount,
         t.fee, t.result, t.transaction_currency
  FROM keyed_trades t LEFT JOIN dim_instrument d ON d.natural_key = t.natural_key
),
fact_cash_movements AS (
  SELECT * FROM staged
  WHERE transaction_type IS NULL
     OR nfc_normalize(upper(regexp_replace(transaction_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) NOT IN ('KÖP', 'SÄLJ')
)
"""


def _q(select: str) -> str:
    return "WITH " + SILVER_CTES + select


MEASURES = """count(*) AS n_trades, count(result) AS n_closed, count(*) FILTER (WHERE result > 0) AS n_wins,
       CAST(coalesce(sum(result), 0) AS DECIMAL(20,2)) AS realized_result,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS fees"""

CLASSIFY_INSTRUMENTS_SQL = _q("SELECT instrument_name, asset, direction, issuer FROM classes")

DIM_INSTRUMENT_SQL = _q(
    "SELECT instrument_key, isin, instrument_name, instrument_currency, asset, direction, issuer FROM dim_instrument"
)

GOLD_INSTRUMENT_PERFORMANCE_SQL = _q(f"""
SELECT coalesce(d.asset, 'Unknown') AS asset, coalesce(d.direction, 'Unknown') AS direction,
       coalesce(d.issuer, 'Unknown') AS issuer, t.transaction_currency, {MEASURES}
FROM fact_trades t LEFT JOIN dim_instrument d USING (instrument_key)
GROUP BY 1, 2, 3, 4
""")

GOLD_WEEKLY_PERFORMANCE_SQL = _q(f"""
SELECT CAST(isoyear(transaction_date) AS INTEGER) AS iso_year, CAST(week(transaction_date) AS INTEGER) AS iso_week,
       transaction_currency, {MEASURES}
FROM fact_trades GROUP BY 1, 2, 3
""")

WEEKDAY_ACTIVITY_SQL = _q(f"""
SELECT CAST(isodow(transaction_date) AS INTEGER) AS iso_weekday, transaction_currency, {MEASURES}
FROM fact_trades GROUP BY 1, 2
""")

MONTHLY_TURNOVER_SQL = _q("""
SELECT account, transaction_currency, month, n_buys, n_sells, bought, sold, fees,
       CASE WHEN bought + sold <> 0 THEN CAST(fees AS DOUBLE) / CAST(bought + sold AS DOUBLE) END AS fee_ratio
FROM (
  SELECT account, transaction_currency, strftime(transaction_date, '%Y-%m') AS month,
         count(*) FILTER (WHERE k = 'KÖP') AS n_buys, count(*) FILTER (WHERE k = 'SÄLJ') AS n_sells,
         CAST(coalesce(sum(-amount) FILTER (WHERE k = 'KÖP'), 0) AS DECIMAL(20,2)) AS bought,
         CAST(coalesce(sum(amount) FILTER (WHERE k = 'SÄLJ'), 0) AS DECIMAL(20,2)) AS sold,
         CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS fees
  FROM (SELECT *, nfc_normalize(upper(regexp_replace(transaction_type, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) AS k
        FROM fact_trades)
  WHERE account IS NOT NULL AND transaction_currency IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY 1, 2, 3
)
""")

CASH_FLOW_MONTHLY_SQL = _q("""
SELECT account, transaction_currency, strftime(transaction_date, '%Y-%m') AS month,
       nfc_normalize(upper(transaction_type)) AS movement_type,
       count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total
FROM fact_cash_movements GROUP BY 1, 2, 3, 4
""")

ACCOUNT_SUMMARY_SQL = _q("""
SELECT account, transaction_currency, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) FILTER (WHERE trade) AS n_trades, count(*) FILTER (WHERE NOT trade) AS n_cash,
       CAST(coalesce(sum(result) FILTER (WHERE trade), 0) AS DECIMAL(20,2)) AS realized_result,
       CAST(coalesce(sum(fee) FILTER (WHERE trade), 0) AS DECIMAL(20,2)) AS fees,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT trade), 0) AS DECIMAL(20,2)) AS net_cash
FROM (SELECT *, coalesce(nfc_normalize(upper(transaction_type)) IN ('KÖP', 'SÄLJ'), false) AS trade FROM staged)
WHERE account IS NOT NULL AND transaction_currency IS NOT NULL
GROUP BY 1, 2
""")

ACCOUNT_INSTRUMENT_PERFORMANCE_SQL = _q(f"""
SELECT account, instrument_key, transaction_currency, {MEASURES},
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS net_quantity
FROM fact_trades WHERE account IS NOT NULL AND instrument_key IS NOT NULL GROUP BY 1, 2, 3
""")

TOP_INSTRUMENTS_BY_RESULT_SQL = _q("""
SELECT account, transaction_currency, CAST(rank AS INTEGER) AS rank, instrument_key, instrument_name, realized_result
FROM (
  SELECT p.*, d.instrument_name,
         row_number() OVER (PARTITION BY p.account, p.transaction_currency
                            ORDER BY p.realized_result DESC, p.instrument_key) AS rank
  FROM (SELECT account, transaction_currency, instrument_key, CAST(sum(result) AS DECIMAL(20,2)) AS realized_result
        FROM fact_trades
        WHERE account IS NOT NULL AND transaction_currency IS NOT NULL AND instrument_key IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(result) > 0) p
  LEFT JOIN dim_instrument d USING (instrument_key)
) WHERE rank <= 5
""")

UNCLASSIFIED_INSTRUMENTS_SQL = _q("""
SELECT d.instrument_key, d.instrument_name, d.isin, d.direction, d.issuer,
       CAST((SELECT count(*) FROM fact_trades t WHERE t.instrument_key = d.instrument_key) AS BIGINT) AS n_trades
FROM dim_instrument d WHERE d.asset IS NULL
""")

ISIN_NAME_CONFLICTS_SQL = _q("""
SELECT isin, count(*) AS n_names, list_sort(list(instrument_name)) AS names
FROM (SELECT DISTINCT isin, instrument_name FROM staged_trades WHERE isin IS NOT NULL AND instrument_name IS NOT NULL)
GROUP BY isin HAVING count(*) >= 2
""")

DAILY_TRADE_PRICES_SQL = _q("""
SELECT instrument_key, transaction_date, count(*) AS n_trades, CAST(sum(abs(quantity)) AS BIGINT) AS units,
       CAST(sum(abs(quantity) * price) AS DOUBLE) / sum(abs(quantity)) AS vwap,
       min(price) AS low_price, max(price) AS high_price
FROM fact_trades
WHERE instrument_key IS NOT NULL AND transaction_date IS NOT NULL AND price IS NOT NULL
  AND quantity IS NOT NULL AND quantity <> 0
GROUP BY 1, 2
""")

ACCOUNT_CASH_BALANCE_SQL = _q("""
SELECT account, transaction_currency, transaction_date, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY account, transaction_currency ORDER BY transaction_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS balance
FROM (SELECT account, transaction_currency, transaction_date, CAST(sum(amount) AS DECIMAL(20,2)) AS day_amount
      FROM staged
      WHERE account IS NOT NULL AND transaction_currency IS NOT NULL AND transaction_date IS NOT NULL
        AND amount IS NOT NULL
      GROUP BY 1, 2, 3)
""")

OPEN_POSITIONS_SQL = _q("""
SELECT account, instrument_key, CAST(sum(quantity) AS BIGINT) AS net_quantity, count(*) AS n_trades
FROM fact_trades WHERE account IS NOT NULL AND instrument_key IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2 HAVING sum(quantity) <> 0
""")

POSITION_HISTORY_SQL = _q("""
SELECT account, instrument_key, transaction_date, day_quantity,
       CAST(sum(day_quantity) OVER (PARTITION BY account, instrument_key ORDER BY transaction_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS position
FROM (SELECT account, instrument_key, transaction_date, CAST(sum(quantity) AS BIGINT) AS day_quantity
      FROM fact_trades
      WHERE account IS NOT NULL AND instrument_key IS NOT NULL AND transaction_date IS NOT NULL
        AND quantity IS NOT NULL
      GROUP BY 1, 2, 3)
""")

ROLLING_30D_RESULT_SQL = _q("""
SELECT account, transaction_currency, transaction_date,
       CAST(sum(n) OVER w AS BIGINT) AS n_trades_30d,
       CAST(coalesce(sum(r) OVER w, 0) AS DECIMAL(20,2)) AS result_30d,
       CAST(coalesce(sum(f) OVER w, 0) AS DECIMAL(20,2)) AS fees_30d
FROM (SELECT account, transaction_currency, transaction_date, count(*) AS n, sum(result) AS r, sum(fee) AS f
      FROM fact_trades
      WHERE account IS NOT NULL AND transaction_currency IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY account, transaction_currency ORDER BY transaction_date
             RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
""")

REALIZED_RESULT_DRAWDOWN_SQL = _q("""
SELECT account, transaction_currency,
       CAST(arg_max(c, transaction_date) AS DECIMAL(20,2)) AS final_result,
       CAST(greatest(0, max(c)) AS DECIMAL(20,2)) AS best_result,
       CAST(max(dd) AS DECIMAL(20,2)) AS max_drawdown,
       CASE WHEN max(dd) > 0 THEN min(transaction_date) FILTER (WHERE dd = mdd) END AS drawdown_date
FROM (
  SELECT *, max(dd) OVER (PARTITION BY account, transaction_currency) AS mdd FROM (
    SELECT *, greatest(0, max(c) OVER run) - c AS dd FROM (
      SELECT account, transaction_currency, transaction_date,
             sum(day_result) OVER (PARTITION BY account, transaction_currency ORDER BY transaction_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
      FROM (SELECT account, transaction_currency, transaction_date, sum(result) AS day_result
            FROM fact_trades
            WHERE account IS NOT NULL AND transaction_currency IS NOT NULL AND transaction_date IS NOT NULL
              AND result IS NOT NULL
            GROUP BY 1, 2, 3)
    ) WINDOW run AS (PARTITION BY account, transaction_currency ORDER BY transaction_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  )
) GROUP BY 1, 2
""")

LOAD_RECONCILIATION_SQL = _q("""
SELECT source_file, count(*) AS bronze_rows, count(*) AS staged_rows,
       count(*) FILTER (WHERE trade) AS trade_rows, count(*) FILTER (WHERE NOT trade) AS cash_rows,
       count(*) FILTER (WHERE d IS NULL AND datum IS NOT NULL) AS null_dates,
       count(*) FILTER (WHERE a IS NULL AND belopp IS NOT NULL) AS null_amounts
FROM (
  SELECT source_file, datum, belopp,
         coalesce(nfc_normalize(upper(regexp_replace(typ_av_transaktion, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')))
                  IN ('KÖP', 'SÄLJ'), false) AS trade,
         CASE WHEN regexp_full_match(regexp_replace(datum, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(regexp_replace(datum, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS DATE) END AS d,
         CASE WHEN regexp_full_match(regexp_replace(belopp, '[ \\x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
              THEN 1 END AS a
  FROM bronze_transactions
) GROUP BY 1
""")

LEDGER_FILES_SQL = """
SELECT source_file, count(*) AS rows, min(loaded_at) AS first_loaded_at
FROM bronze_transactions WHERE source_file IS NOT NULL GROUP BY 1
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT datum, konto, typ_av_transaktion, vardepapper_beskrivning, antal, kurs, belopp, transaktionsvaluta,
       courtage, valutakurs, instrumentvaluta, isin, resultat, count(*) AS copies,
       count(DISTINCT source_file) AS files
FROM bronze_transactions GROUP BY ALL HAVING count(*) > 1
"""

RULE_CONFLICTS_SQL = _q("""
SELECT attribute, word AS pattern, list_sort(list(DISTINCT value)) AS values,
       arg_min(value, (priority, value)) AS winner
FROM rules GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
""")

_RAW = ("datum, konto, typ_av_transaktion, vardepapper_beskrivning, antal, kurs, belopp, transaktionsvaluta, "
        "courtage, valutakurs, instrumentvaluta, isin, resultat")

# Every pair of files joined on all 13 fields: the brute-force statement of the overlap report.
OVERLAPPING_EXPORTS_SQL = (
    "WITH v AS (SELECT DISTINCT source_file, " + _RAW + " FROM bronze_transactions WHERE source_file IS NOT NULL)\n"
    "SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_rows\n"
    "FROM v a JOIN v b ON a.source_file < b.source_file AND "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _RAW.split(", "))
    + "\nGROUP BY 1, 2"
)

LATE_ROWS_REPORT_SQL = "WITH " + SILVER_CTES + """, s AS (SELECT loaded_at, account, transaction_date AS d FROM staged
        WHERE account IS NOT NULL AND transaction_date IS NOT NULL),
loads AS (SELECT account, loaded_at, max(d) AS load_max FROM s GROUP BY 1, 2),
prior AS (SELECT account, loaded_at,
                 max(load_max) OVER (PARTITION BY account ORDER BY loaded_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM loads)
SELECT s.loaded_at, s.account, count(*) AS late_rows, min(s.d) AS earliest_date,
       CAST(datediff('day', min(s.d), any_value(p.prior_max)) AS INTEGER) AS lag_days
FROM s JOIN prior p USING (account, loaded_at)
WHERE s.d < p.prior_max
GROUP BY 1, 2
"""

_TRIMMED = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
_CLEAN = "length(NULLIF(NULLIF(" + _TRIMMED + ", ''), '-'))"
_OK = "regexp_full_match(regexp_replace({c}, '[ \\x{{00A0}}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')"
_DEC = ("CASE WHEN " + _OK + " THEN TRY_CAST(replace(regexp_replace({c}, '[ \\x{{00A0}}]', '', 'g'), ',', '.') "
        "AS DECIMAL(38,16)) END")


def _money(c: str) -> str:
    return (f"({_OK.format(c=c)} AND ({_DEC.format(c=c)} IS NULL "
            f"OR abs(round({_DEC.format(c=c)}, 2)) >= 100000000))")


# Rule counts over the raw bronze rows, one row per staging constraint.
STAGING_CONSTRAINT_REPORT_SQL = (
    "SELECT rule, violations FROM (SELECT\n"
    + ",\n".join(
        [f"  count(*) FILTER (WHERE {_CLEAN.format(c=src)} > {width}) AS {name}_width"
         for name, src, width in [("account", "konto", 50), ("transaction_type", "typ_av_transaktion", 50),
                                  ("instrument_name", "vardepapper_beskrivning", 150),
                                  ("transaction_currency", "transaktionsvaluta", 3),
                                  ("instrument_currency", "instrumentvaluta", 3), ("isin", "isin", 12)]]
        + [
            "  count(*) FILTER (WHERE length(" + _TRIMMED.format(c="source_file") + ") > 255) AS source_file_width",
            "  count(*) FILTER (WHERE source_file IS NULL) AS source_file_null",
            "  count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at_null",
            f"  count(*) FILTER (WHERE {_OK.format(c='antal')} AND ({_DEC.format(c='antal')} IS NULL "
            f"OR trunc({_DEC.format(c='antal')}) NOT BETWEEN -2147483648 AND 2147483647)) AS quantity_range",
            f"  count(*) FILTER (WHERE {_OK.format(c='kurs')} AND ({_DEC.format(c='kurs')} IS NULL "
            f"OR abs(round({_DEC.format(c='kurs')}, 4)) >= 1000000)) AS price_range",
            f"  count(*) FILTER (WHERE {_money('belopp')} OR {_money('courtage')} OR {_money('resultat')}) "
            "AS money_range",
        ]
    )
    + "\nFROM bronze_transactions) UNPIVOT (violations FOR rule IN (account_width, transaction_type_width, "
    "instrument_name_width, transaction_currency_width, instrument_currency_width, isin_width, source_file_width, "
    "source_file_null, loaded_at_null, quantity_range, price_range, money_range))"
)

FX_CONVERTED_PERFORMANCE_SQL = _q("""
SELECT account, strftime(transaction_date, '%Y-%m') AS month, count(*) AS n_trades, count(result) AS n_closed,
       count(*) FILTER (WHERE result > 0) AS n_wins,
       CAST(coalesce(sum(round(result * rate, 2)), 0) AS DECIMAL(20,2)) AS realized_result_sek,
       CAST(coalesce(sum(round(fee * rate, 2)), 0) AS DECIMAL(20,2)) AS fees_sek,
       count(*) FILTER (WHERE rate IS NULL) AS n_unconverted
FROM (SELECT *, CAST(CASE WHEN upper(transaction_currency) = 'SEK' THEN 1
                          WHEN upper(transaction_currency) = upper(instrument_currency) AND fx_rate > 0 THEN fx_rate
                     END AS DECIMAL(18,4)) AS rate
      FROM staged_trades)
GROUP BY 1, 2
""")

MONTH_END_PORTFOLIO_VALUE_SQL = f"""
WITH history AS ({POSITION_HISTORY_SQL}), prices AS ({DAILY_TRADE_PRICES_SQL}), dim AS ({DIM_INSTRUMENT_SQL}),
ends AS (SELECT DISTINCT last_day(transaction_date) AS day FROM history),
held AS (
  SELECT account, instrument_key, day, arg_max(position, transaction_date) AS position
  FROM history JOIN ends ON transaction_date <= day GROUP BY 1, 2, 3
),
valued AS (
  SELECT h.account, h.instrument_key, h.day, any_value(h.position) AS position, arg_max(p.vwap, p.transaction_date) AS price
  FROM held h LEFT JOIN prices p ON p.instrument_key = h.instrument_key AND p.transaction_date <= h.day
  WHERE h.position <> 0 GROUP BY 1, 2, 3
)
SELECT account, instrument_currency, strftime(day, '%Y-%m') AS month, count(*) AS n_positions,
       coalesce(sum(position * price) FILTER (WHERE position > 0), 0) AS long_value,
       coalesce(sum(position * price) FILTER (WHERE position < 0), 0) AS short_value,
       count(*) FILTER (WHERE price IS NULL) AS n_unpriced
FROM valued JOIN dim USING (instrument_key) GROUP BY 1, 2, 3
"""

MERGE_SPLIT_INSTRUMENTS_SQL = _q(r"""
, forms AS (
  SELECT DISTINCT instrument_name,
         regexp_replace(nfc_normalize(upper(regexp_replace(instrument_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), '[\s\p{Z}]+', ' ', 'g') AS form
  FROM staged WHERE instrument_name IS NOT NULL
),
candidates AS (
  SELECT form, count(DISTINCT isin) AS n, min(isin) AS isin
  FROM staged_trades JOIN forms USING (instrument_name) WHERE isin IS NOT NULL GROUP BY form
),
split AS (
  SELECT instrument_key, instrument_name, form, min(instrument_key) OVER (PARTITION BY form) AS first_key
  FROM dim_instrument JOIN forms USING (instrument_name) WHERE isin IS NULL
)
SELECT s.instrument_key, s.instrument_name, coalesce(c.n, 0) AS n_candidates,
       CASE coalesce(c.n, 0) WHEN 0 THEN s.first_key WHEN 1 THEN d.instrument_key ELSE s.instrument_key END AS merged_key
FROM split s LEFT JOIN candidates c USING (form) LEFT JOIN dim_instrument d ON coalesce(d.isin, d.instrument_name) = c.isin
""")
