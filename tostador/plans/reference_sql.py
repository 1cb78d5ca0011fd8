"""DuckDB SQL stating what the sales jobs return, over the raw tables registered as views.

Each constant is a complete query over ``pos_sales``, ``till_exports`` or ``landing_lines``
and is used to check the Spark job of the same name. The SQL spells the rules out with
integer cents where DuckDB's decimal division or rounding would differ from exact
decimal arithmetic.
"""

from __future__ import annotations

# Outer characters up to U+0020 are removed before parsing numbers and dates.
_STRIP = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"
_DATE = r"([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?"


def _s(c: str) -> str:
    return _STRIP.format(c=c)


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_s(c)}, '{_INT}') THEN TRY_CAST({_s(c)} AS INTEGER) END"


def _money(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({_s(c)}, '{_DEC}') "
        f"THEN TRY_CAST(ROUND(TRY_CAST({_s(c)} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END"
    )


def _sale_date(c: str) -> str:
    s = _s(c)
    y = f"regexp_extract({s}, '^([0-9]{{4}})', 1)"
    m = f"coalesce(nullif(regexp_extract({s}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1')"
    d = f"coalesce(nullif(regexp_extract({s}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1')"
    iso = f"{y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0')"
    return f"CASE WHEN regexp_full_match({s}, '{_DATE}') THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END"


_UTC_DATE = "CAST(timezone('UTC', ingest_datetime) AS DATE)"
_TRIMMED = "trim(item, ' ')"

# Spain's fixed-date national holidays keyed by month-day.
_HOLIDAY = """CASE strftime(date, '%m-%d')
    WHEN '01-01' THEN 'Año Nuevo'
    WHEN '01-06' THEN 'Epifanía del Señor / Reyes'
    WHEN '05-01' THEN 'Fiesta del Trabajo'
    WHEN '08-15' THEN 'Asunción de la Virgen'
    WHEN '10-12' THEN 'Fiesta Nacional de España'
    WHEN '11-01' THEN 'Todos los Santos'
    WHEN '12-06' THEN 'Día de la Constitución Española'
    WHEN '12-08' THEN 'Inmaculada Concepción'
    WHEN '12-25' THEN 'Navidad' END"""

# Raw rows standardised, priced, repaired and flagged, then the calendar and facts.
SALES_CTES = f"""
WITH std AS (
  SELECT transaction_id,
    CASE WHEN item IS NULL OR {_TRIMMED} IN ('ERROR', 'UNKNOWN') THEN 'Other' ELSE {_TRIMMED} END AS item,
    {_int('quantity')} AS pq,
    {_money('price_per_unit')} AS pp,
    {_money('total_spent')} AS pt,
    CASE WHEN payment_method IS NULL OR payment_method IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE payment_method END
      AS payment_method,
    CASE WHEN location IS NULL OR location IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE location END AS location,
    {_sale_date('transaction_date')} AS parsed_date,
    {_UTC_DATE} AS load_date,
    ingest_datetime, file_name
  FROM pos_sales
),
votes AS (
  SELECT {_TRIMMED} AS item, {_money('price_per_unit')} AS price FROM pos_sales
),
prices AS (
  SELECT item, CAST(quantile_disc(price, 0.5) AS DECIMAL(18,2)) AS master_price
  FROM votes
  WHERE item IS NOT NULL AND item NOT IN ('ERROR', 'UNKNOWN') AND price IS NOT NULL
  GROUP BY item
),
r1 AS (
  SELECT s.*, p.master_price, coalesce(s.pp, p.master_price) AS pf,
    coalesce(s.parsed_date, s.load_date) AS transaction_date, s.parsed_date IS NULL AS is_fallback
  FROM std s LEFT JOIN prices p ON s.item = p.item
),
r2 AS (
  SELECT *, coalesce(pt, CASE WHEN pq IS NOT NULL AND pf IS NOT NULL THEN TRY_CAST(pq * pf AS DECIMAL(18,2)) END)
    AS total_spent
  FROM r1
),
r3 AS (
  SELECT *, coalesce(pq, CASE WHEN total_spent IS NOT NULL AND pf > 0 THEN TRY_CAST(
      sign(total_spent) * (CAST(abs(total_spent) * 100 AS BIGINT) // CAST(pf * 100 AS BIGINT)) AS INTEGER) END)
    AS quantity
  FROM r2
),
rep AS (
  SELECT *, coalesce(pf, CASE WHEN total_spent IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0 THEN
      TRY_CAST(CAST(sign(total_spent) * sign(quantity)
        * ((2 * CAST(abs(total_spent) * 100 AS BIGINT) + abs(quantity)) // (2 * abs(quantity))) AS DECIMAL(20,0))
        * 0.01 AS DECIMAL(18,2)) END) AS price_per_unit,
    total_spent IS NOT NULL AND quantity IS NOT NULL AS kept
  FROM r3
),
silver AS (
  SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location,
    transaction_date, ingest_datetime AS bronze_ingest_datetime, is_fallback
  FROM rep WHERE kept
),
cal AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)
),
calendar AS (
  SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(date) AS INTEGER) AS year,
    monthname(date) AS month_name, dayname(date) AS day_of_week, dayofweek(date) IN (0, 6) AS is_weekend,
    {_HOLIDAY} AS holiday_name
  FROM cal
),
facts AS (
  SELECT transaction_id, sha256(item) AS item_key, sha256(location) AS location_key,
    CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key, quantity, total_spent
  FROM silver
)
"""

_SUMMARY_SELECT = """
  SELECT c.year, c.month_name, c.day_of_week, c.holiday_name IS NOT NULL AS is_holiday, c.holiday_name,
    CAST(sum(f.quantity) AS BIGINT) AS total_items_sold,
    CAST(sum(f.total_spent) AS DECIMAL(28,2)) AS total_revenue,
    CAST(count(f.transaction_id) AS BIGINT) AS total_transactions
"""

MASTER_PRICES = SALES_CTES + "SELECT item, master_price FROM prices"

CLEAN_SALES = SALES_CTES + """
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
  bronze_ingest_datetime, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS silver_processed_timestamp
FROM silver
"""

FACT_SALES = SALES_CTES + "SELECT * FROM facts"

DIM_ITEM = SALES_CTES + "SELECT DISTINCT item, price_per_unit, sha256(item) AS item_key FROM silver"

DIM_LOCATION = SALES_CTES + "SELECT DISTINCT location, sha256(location) AS location_key FROM silver"

DIM_ITEM_UNIQUE = SALES_CTES + """
SELECT item, sha256(item) AS item_key, CAST(count(DISTINCT price_per_unit) AS BIGINT) AS price_count
FROM silver GROUP BY item
"""

SALES_SUMMARY = SALES_CTES + _SUMMARY_SELECT + """
FROM facts f JOIN calendar c ON f.date_key = c.date_key
GROUP BY ALL
"""

SALES_SUMMARY_ALL_DATES = SALES_CTES + _SUMMARY_SELECT.replace(
    "c.holiday_name IS NOT NULL AS is_holiday",
    "CASE WHEN c.date_key IS NOT NULL THEN c.holiday_name IS NOT NULL END AS is_holiday",
) + """
FROM facts f LEFT JOIN calendar c ON f.date_key = c.date_key
GROUP BY ALL
"""

QUALITY_GATE = SALES_CTES + """
SELECT 'financial_integrity' AS rule_name, CAST(count(*) AS BIGINT) AS input_rows,
  CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_rows,
  CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS dropped_rows
FROM rep
"""

REJECTED_SALES = SALES_CTES + """
SELECT transaction_id, item, quantity, price_per_unit, total_spent, file_name, ingest_datetime,
  'financial_integrity' AS failed_rule
FROM rep WHERE NOT kept
"""

REPAIR_CASE_COUNTS = SALES_CTES + """
SELECT pq IS NOT NULL AS has_quantity, pp IS NOT NULL AS has_price, pt IS NOT NULL AS has_total,
  master_price IS NOT NULL AS has_master, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_rows
FROM rep GROUP BY ALL
"""

DAILY_SALES = SALES_CTES + """
SELECT transaction_date, CAST(count(*) AS BIGINT) AS rows, CAST(sum(quantity) AS BIGINT) AS items_sold,
  CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue, CAST(count(transaction_id) AS BIGINT) AS transactions
FROM silver GROUP BY transaction_date
"""

REVENUE_BY_LOCATION = SALES_CTES + """
SELECT location, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS items_sold,
  CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue, CAST(count(transaction_id) AS BIGINT) AS transactions
FROM silver GROUP BY location
"""

REVENUE_BY_ITEM = SALES_CTES + """
SELECT item, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS items_sold,
  CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue
FROM silver GROUP BY item
"""

MONTHLY_SALES_BY_LOCATION = SALES_CTES + """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  location, CAST(count(*) AS BIGINT) AS rows, CAST(sum(quantity) AS BIGINT) AS items_sold,
  CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue
FROM silver GROUP BY ALL
"""

PAYMENT_METHOD_MIX = SALES_CTES + """
SELECT payment_method, CAST(count(*) AS BIGINT) AS rows, CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue,
  CAST(sum(total_spent) AS DOUBLE) / nullif(CAST(sum(sum(total_spent)) OVER () AS DOUBLE), 0) AS revenue_share
FROM silver GROUP BY payment_method
"""

HOLIDAY_VS_REGULAR_SALES = SALES_CTES + """
, per_day AS (SELECT date_key, sum(quantity) AS q, sum(total_spent) AS t FROM facts GROUP BY date_key)
SELECT c.holiday_name IS NOT NULL AS is_holiday, CAST(count(*) AS BIGINT) AS days,
  CAST(coalesce(sum(q), 0) AS BIGINT) AS items_sold, CAST(coalesce(sum(t), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(t), 0) AS DOUBLE) / count(*) AS revenue_per_day
FROM calendar c LEFT JOIN per_day p ON c.date_key = p.date_key GROUP BY ALL
"""

WEEKDAY_WEEKEND_SALES = SALES_CTES + """
, per_day AS (SELECT date_key, sum(quantity) AS q, sum(total_spent) AS t FROM facts GROUP BY date_key)
SELECT c.day_of_week, c.is_weekend, CAST(count(*) AS BIGINT) AS days,
  CAST(coalesce(sum(q), 0) AS BIGINT) AS items_sold, CAST(coalesce(sum(t), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(t), 0) AS DOUBLE) / count(*) AS revenue_per_day
FROM calendar c LEFT JOIN per_day p ON c.date_key = p.date_key GROUP BY ALL
"""

TOP_ITEMS_BY_REVENUE = SALES_CTES + """
, per_item AS (SELECT location, item, CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue FROM silver GROUP BY ALL),
ranked AS (
  SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY revenue DESC, item ASC) AS INTEGER) AS rank,
    item, revenue FROM per_item
)
SELECT * FROM ranked WHERE rank <= 5
"""

ITEM_PRICE_SPREAD = SALES_CTES + """
SELECT s.item, max(p.master_price) AS master_price, min(s.price_per_unit) AS min_price,
  max(s.price_per_unit) AS max_price, CAST(count(DISTINCT s.price_per_unit) AS BIGINT) AS distinct_prices,
  CAST(count(*) FILTER (WHERE p.master_price IS NOT NULL AND s.price_per_unit <> p.master_price) AS BIGINT)
    AS off_master_rows
FROM silver s LEFT JOIN prices p ON s.item = p.item
WHERE s.price_per_unit IS NOT NULL GROUP BY s.item
"""

OUT_OF_CALENDAR_SALES = SALES_CTES + """
SELECT transaction_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_fallback) AS BIGINT) AS fallback_rows,
  CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue
FROM silver WHERE transaction_date < DATE '2024-01-01' OR transaction_date > DATE '2025-12-31'
GROUP BY transaction_date
"""

CALENDAR_JOIN = SALES_CTES + """
SELECT f.*, c.year, c.month_name, c.day_of_week, c.is_weekend, c.holiday_name IS NOT NULL AS is_holiday,
  c.holiday_name
FROM facts f JOIN calendar c ON f.date_key = c.date_key
"""

REPAIR_SOURCE_COUNTS = SALES_CTES + """
, kept_rows AS (SELECT * FROM rep WHERE kept)
SELECT 'quantity' AS field, CASE WHEN pq IS NOT NULL THEN 'original' ELSE 'derived' END AS source,
  CAST(count(*) AS BIGINT) AS rows FROM kept_rows GROUP BY ALL
UNION ALL
SELECT 'total_spent', CASE WHEN pt IS NOT NULL THEN 'original' ELSE 'derived' END, CAST(count(*) AS BIGINT)
FROM kept_rows GROUP BY ALL
UNION ALL
SELECT 'price_per_unit', CASE WHEN pp IS NOT NULL THEN 'original' WHEN master_price IS NOT NULL THEN 'master'
  WHEN price_per_unit IS NOT NULL THEN 'derived' ELSE 'missing' END, CAST(count(*) AS BIGINT)
FROM kept_rows GROUP BY ALL
"""

STRICT_QUALITY_GATE = SALES_CTES + """
, flags AS (
  SELECT coalesce(total_spent IS NOT NULL AND quantity IS NOT NULL, false) AS f1,
    coalesce(quantity > 0, false) AS f2, coalesce(total_spent >= 0, false) AS f3,
    coalesce(abs(total_spent - quantity * price_per_unit) <= 0.01, false) AS f4
  FROM rep
)
SELECT 'financial_integrity' AS rule_name, CAST(count(*) FILTER (WHERE NOT f1) AS BIGINT) AS failed_rows FROM flags
UNION ALL SELECT 'positive_quantity', CAST(count(*) FILTER (WHERE NOT f2) AS BIGINT) FROM flags
UNION ALL SELECT 'nonnegative_total', CAST(count(*) FILTER (WHERE NOT f3) AS BIGINT) FROM flags
UNION ALL SELECT 'consistent_total', CAST(count(*) FILTER (WHERE NOT f4) AS BIGINT) FROM flags
UNION ALL SELECT 'all', CAST(count(*) FILTER (WHERE NOT (f1 AND f2 AND f3 AND f4)) AS BIGINT) FROM flags
"""

TRIM_ITEM = "SELECT item AS item_raw, trim(item, ' ') AS item FROM pos_sales"

STANDARDIZE_ITEM = f"""
SELECT item AS item_raw,
  CASE WHEN item IS NULL OR {_TRIMMED} IN ('ERROR', 'UNKNOWN') THEN 'Other' ELSE {_TRIMMED} END AS item
FROM pos_sales
"""

STANDARDIZE_CATEGORIES = """
SELECT payment_method AS payment_method_raw, location AS location_raw,
  CASE WHEN payment_method IS NULL OR payment_method IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE payment_method END
    AS payment_method,
  CASE WHEN location IS NULL OR location IN ('ERROR', 'UNKNOWN') THEN 'Unknown' ELSE location END AS location
FROM pos_sales
"""

SAFE_CAST_MEASURES = f"""
SELECT quantity AS quantity_text, price_per_unit AS price_text, total_spent AS total_text,
  {_int('quantity')} AS quantity, {_money('price_per_unit')} AS price_per_unit, {_money('total_spent')} AS total_spent
FROM pos_sales
"""

DATE_FALLBACK = f"""
SELECT transaction_date AS transaction_date_raw, ingest_datetime,
  coalesce({_sale_date('transaction_date')}, {_UTC_DATE}) AS transaction_date,
  {_sale_date('transaction_date')} IS NULL AS is_fallback
FROM pos_sales
"""

PRICE_LEARNING_ROWS = f"""
SELECT item, price FROM (SELECT {_TRIMMED} AS item, {_money('price_per_unit')} AS price FROM pos_sales)
WHERE item IS NOT NULL AND item NOT IN ('ERROR', 'UNKNOWN') AND price IS NOT NULL
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT CAST({_UTC_DATE} - d AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT *, {_sale_date('transaction_date')} AS d FROM pos_sales) WHERE d IS NOT NULL GROUP BY 1
"""

EXACT_DUPLICATE_ROWS = """
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
  file_name, ingest_datetime, CAST(count(*) AS BIGINT) AS copies
FROM pos_sales GROUP BY ALL HAVING count(*) > 1
"""

REPEATED_TRANSACTION_IDS = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
  CAST(count(DISTINCT (item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date))
    AS BIGINT) AS variants
FROM pos_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2
"""

SNAPSHOT_DIFF_KEYLESS = """
WITH c AS (
  SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
    count(*) FILTER (WHERE export_no = 1) AS k, count(*) FILTER (WHERE export_no = 2) AS j
  FROM till_exports GROUP BY ALL
)
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
  CASE WHEN k > j THEN 'deleted' ELSE 'inserted' END AS change_type
FROM c, range(CAST(abs(k - j) AS BIGINT)) r WHERE k <> j
"""

SNAPSHOT_DIFF_KEYED = """
WITH rows AS (
  SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
    bool_or(export_no = 1) AS in_old, bool_or(export_no = 2) AS in_new
  FROM till_exports WHERE transaction_id IS NOT NULL GROUP BY ALL
)
SELECT transaction_id,
  CASE WHEN NOT bool_or(in_old) THEN 'inserted' WHEN NOT bool_or(in_new) THEN 'deleted' ELSE 'updated' END
    AS change_type
FROM rows GROUP BY transaction_id HAVING bool_or(in_old <> in_new)
"""

UPSERT_EXPORT_CORRECTIONS = """
WITH old AS (SELECT * FROM till_exports WHERE export_no = 1),
new AS (SELECT * FROM till_exports WHERE export_no = 2)
SELECT * FROM new WHERE transaction_id IS NOT NULL
UNION ALL
SELECT * FROM old WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM new WHERE transaction_id IS NOT NULL)
UNION ALL
SELECT * FROM old WHERE transaction_id IS NULL
UNION ALL
SELECT * FROM new WHERE transaction_id IS NULL
"""

AUDIT_TIMESTAMPS = """
SELECT file_name, ingest_datetime AS bronze_ingest_datetime,
  TIMESTAMPTZ '2026-05-01 00:00:00+00' AS silver_processed_timestamp
FROM pos_sales
"""

FILL_PRICE_FROM_MASTER = SALES_CTES + "SELECT item, pp AS parsed_price, master_price, pf AS price_per_unit FROM rep"

REPAIR_TOTAL = SALES_CTES + "SELECT pq AS quantity, pf AS price_per_unit, pt AS parsed_total, total_spent FROM rep"

REPAIR_QUANTITY = SALES_CTES + """
SELECT pq AS parsed_quantity, pf AS price_per_unit, total_spent, quantity FROM rep
"""

BACKSOLVE_PRICE = SALES_CTES + "SELECT pf AS price_before, total_spent, quantity, price_per_unit FROM rep"

SURROGATE_KEY = SALES_CTES + "SELECT DISTINCT item AS value, sha256(item) AS key FROM std"

DATE_KEY = SALES_CTES + """
SELECT DISTINCT transaction_date AS date, CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key FROM r1
"""

SALES_DATE_ATTRIBUTES = SALES_CTES + """
, d AS (SELECT DISTINCT transaction_date AS date FROM r1)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter, CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year, dayname(date) AS day_of_week, monthname(date) AS month_name,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year, dayofweek(date) IN (0, 6) AS is_weekend,
  """ + _HOLIDAY + """ AS holiday_name
FROM d
"""

ORPHAN_FACT_KEYS = SALES_CTES + """
SELECT transaction_id, item_key, location_key,
  CASE WHEN item_key NOT IN (SELECT sha256(item) FROM silver) AND location_key NOT IN (SELECT sha256(location) FROM silver)
    THEN 'both' WHEN item_key NOT IN (SELECT sha256(item) FROM silver) THEN 'dim_item' ELSE 'dim_location' END
    AS missing_in
FROM facts
WHERE item_key NOT IN (SELECT sha256(item) FROM silver) OR location_key NOT IN (SELECT sha256(location) FROM silver)
"""

SUMMARY_RECONCILIATION = SALES_CTES + """
, rpt AS (
  SELECT sum(f.quantity) AS items, sum(f.total_spent) AS revenue, count(f.transaction_id) AS tx
  FROM facts f JOIN calendar c ON f.date_key = c.date_key
),
fa AS (
  SELECT count(*) AS n, sum(total_spent) AS revenue,
    count(*) FILTER (WHERE date_key BETWEEN 20240101 AND 20251231) AS n_in,
    sum(total_spent) FILTER (WHERE date_key BETWEEN 20240101 AND 20251231) AS revenue_in,
    sum(quantity) FILTER (WHERE date_key BETWEEN 20240101 AND 20251231) AS items_in
  FROM facts
)
SELECT CAST(fa.n AS BIGINT) AS fact_rows, CAST(fa.revenue AS DECIMAL(28,2)) AS fact_revenue,
  CAST(fa.n_in AS BIGINT) AS in_range_rows, CAST(fa.revenue_in AS DECIMAL(28,2)) AS in_range_revenue,
  CAST(rpt.items AS BIGINT) AS report_items, CAST(rpt.revenue AS DECIMAL(28,2)) AS report_revenue,
  CAST(rpt.tx AS BIGINT) AS report_transactions,
  coalesce(rpt.revenue, 0) = coalesce(fa.revenue_in, 0) AND coalesce(rpt.items, 0) = coalesce(fa.items_in, 0)
    AS matches
FROM fa, rpt
"""

RAW_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE upper({_s(c)}) IN ('ERROR', 'UNKNOWN')) AS BIGINT) AS sentinel_values,
  CAST(count(*) FILTER (WHERE regexp_full_match({c}, '[\x00-\x20]*')) AS BIGINT) AS blank_values,
  CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values
FROM pos_sales"""
    for c in (
        "transaction_id", "item", "quantity", "price_per_unit", "total_spent", "payment_method", "location",
        "transaction_date",
    )
)

RESENT_FILE_ROWS = """
WITH tagged AS (
  SELECT *, ends_with(file_name, '-resend.csv') AS resend,
    CASE WHEN ends_with(file_name, '-resend.csv') THEN left(file_name, length(file_name) - 11) || '.csv'
      ELSE file_name END AS original_file
  FROM pos_sales
),
resent AS (SELECT DISTINCT original_file, file_name FROM tagged WHERE resend),
per_row AS (
  SELECT original_file, count(*) FILTER (WHERE resend) AS a, count(*) FILTER (WHERE NOT resend) AS b
  FROM tagged WHERE original_file IN (SELECT original_file FROM resent)
  GROUP BY original_file, transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location,
    transaction_date
)
SELECT r.file_name, r.original_file, CAST(sum(a) AS BIGINT) AS rows, CAST(sum(b) AS BIGINT) AS original_rows,
  CAST(sum(least(a, b)) AS BIGINT) AS matching_rows
FROM per_row p JOIN resent r USING (original_file) GROUP BY r.file_name, r.original_file
"""

RAW_ROWS = "SELECT * FROM pos_sales"

_FIELDS = "transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date"
_IDENTIFIED = """(transaction_id IS NOT NULL AND transaction_id NOT IN ('ERROR', 'UNKNOWN')
    AND NOT regexp_full_match(transaction_id, '[\\s\\p{Z}]*'))"""
DEDUPLICATED_SALES = CLEAN_SALES.replace("FROM pos_sales", "FROM once").replace("WITH std", f"""WITH once AS (
  SELECT {_FIELDS}, min(ingest_datetime) AS ingest_datetime, '' AS file_name FROM pos_sales
  WHERE {_IDENTIFIED} GROUP BY ALL
  UNION ALL SELECT {_FIELDS}, ingest_datetime, file_name FROM pos_sales WHERE NOT {_IDENTIFIED}
), std""")

QUARANTINE_BY_FILE = SALES_CTES + """,
failures AS (
  SELECT file_name, unnest([
    CASE WHEN NOT kept THEN 'financial_integrity' END,
    CASE WHEN NOT coalesce(quantity > 0, false) THEN 'positive_quantity' END,
    CASE WHEN NOT coalesce(total_spent >= 0, false) THEN 'nonnegative_total' END,
    CASE WHEN NOT coalesce(abs(total_spent - CAST(quantity AS DECIMAL(10,0)) * price_per_unit) <= 0.01, false)
      THEN 'consistent_total' END]) AS failed_rule
  FROM rep
)
SELECT file_name, failed_rule, count(*) AS dropped_rows, any_value(file_rows) AS file_rows
FROM failures JOIN (SELECT file_name, count(*) AS file_rows FROM pos_sales GROUP BY file_name) USING (file_name)
WHERE failed_rule IS NOT NULL GROUP BY file_name, failed_rule
"""

_DELIVERY = "/(store-[0-9]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/(till-[0-9]+)_[^/]*$"
_TILL = f"""CASE WHEN regexp_matches(file_name, '{_DELIVERY}')
    THEN regexp_extract(file_name, '{_DELIVERY}', 1) || '/' || regexp_extract(file_name, '{_DELIVERY}', 3) END"""
DAILY_SALES_BY_PAYMENT_METHOD = SALES_CTES + f"""
SELECT {_TILL} AS till, transaction_date, payment_method, count(*) AS rows,
  CAST(sum(total_spent) AS DECIMAL(28,2)) AS revenue
FROM rep WHERE kept GROUP BY ALL
"""

MISSING_TILL_FILES = f"""
WITH delivered AS (
  SELECT DISTINCT {_TILL} AS till,
    CAST(try_strptime(regexp_extract(file_name, '{_DELIVERY}', 2), '%Y/%m/%d') AS DATE) AS day
  FROM pos_sales
),
known AS (SELECT till, day FROM delivered WHERE till IS NOT NULL AND day IS NOT NULL),
missing AS (
  SELECT till, CAST(d AS DATE) AS day
  FROM (SELECT till, min(day) AS first FROM known GROUP BY till), (SELECT max(day) AS last FROM known),
    generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
  WHERE (till, CAST(d AS DATE)) NOT IN (SELECT (till, day) FROM known)
),
grouped AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY till ORDER BY day) AS INTEGER) AS island FROM missing)
SELECT till, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM grouped GROUP BY till, island
"""

ITEM_SPELLINGS = SALES_CTES + """,
texts AS (
  SELECT item, count(*) AS rows,
    trim(regexp_replace(nfc_normalize(lower(item)), '[ \\t\\r\\n\u00a0]+', ' ', 'g'), ' ') AS same
  FROM silver GROUP BY item
)
SELECT item, first_value(item) OVER (PARTITION BY same ORDER BY rows DESC, item) AS canonical_item, rows FROM texts
"""

QUERIES = {
    "master_prices": MASTER_PRICES,
    "clean_sales": CLEAN_SALES,
    "fact_sales": FACT_SALES,
    "dim_item": DIM_ITEM,
    "dim_item_unique": DIM_ITEM_UNIQUE,
    "dim_location": DIM_LOCATION,
    "sales_summary": SALES_SUMMARY,
    "sales_summary_all_dates": SALES_SUMMARY_ALL_DATES,
    "quality_gate": QUALITY_GATE,
    "rejected_sales": REJECTED_SALES,
    "repair_case_counts": REPAIR_CASE_COUNTS,
    "repair_source_counts": REPAIR_SOURCE_COUNTS,
    "strict_quality_gate": STRICT_QUALITY_GATE,
    "daily_sales": DAILY_SALES,
    "revenue_by_location": REVENUE_BY_LOCATION,
    "revenue_by_item": REVENUE_BY_ITEM,
    "monthly_sales_by_location": MONTHLY_SALES_BY_LOCATION,
    "payment_method_mix": PAYMENT_METHOD_MIX,
    "holiday_vs_regular_sales": HOLIDAY_VS_REGULAR_SALES,
    "weekday_weekend_sales": WEEKDAY_WEEKEND_SALES,
    "top_items_by_revenue": TOP_ITEMS_BY_REVENUE,
    "item_price_spread": ITEM_PRICE_SPREAD,
    "out_of_calendar_sales": OUT_OF_CALENDAR_SALES,
    "calendar_join": CALENDAR_JOIN,
    "trim_item": TRIM_ITEM,
    "standardize_item": STANDARDIZE_ITEM,
    "standardize_categories": STANDARDIZE_CATEGORIES,
    "safe_cast_measures": SAFE_CAST_MEASURES,
    "date_fallback": DATE_FALLBACK,
    "price_learning_rows": PRICE_LEARNING_ROWS,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "repeated_transaction_ids": REPEATED_TRANSACTION_IDS,
    "snapshot_diff_keyless": SNAPSHOT_DIFF_KEYLESS,
    "snapshot_diff_keyed": SNAPSHOT_DIFF_KEYED,
    "upsert_export_corrections": UPSERT_EXPORT_CORRECTIONS,
    "audit_timestamps": AUDIT_TIMESTAMPS,
    "fill_price_from_master": FILL_PRICE_FROM_MASTER,
    "repair_total": REPAIR_TOTAL,
    "repair_quantity": REPAIR_QUANTITY,
    "backsolve_price": BACKSOLVE_PRICE,
    "surrogate_key": SURROGATE_KEY,
    "date_key": DATE_KEY,
    "sales_date_attributes": SALES_DATE_ATTRIBUTES,
    "orphan_fact_keys": ORPHAN_FACT_KEYS,
    "summary_reconciliation": SUMMARY_RECONCILIATION,
    "raw_value_profile": RAW_VALUE_PROFILE,
    "resent_file_rows": RESENT_FILE_ROWS,
    "deduplicated_sales": DEDUPLICATED_SALES,
    "quarantine_by_file": QUARANTINE_BY_FILE,
    "daily_sales_by_payment_method": DAILY_SALES_BY_PAYMENT_METHOD,
    "missing_till_files": MISSING_TILL_FILES,
    "item_spellings": ITEM_SPELLINGS,
    "balanced_write": RAW_ROWS,
    "table_write_with_metadata": CLEAN_SALES,
}

# Queries whose input is first laid out as files or arrivals, with the SQL of their final rows.
STAGED_QUERIES = {
    "compact_files": RAW_ROWS,
    "streaming_sales_summary": SALES_SUMMARY,
    "silver_incremental_refresh": CLEAN_SALES,
}
