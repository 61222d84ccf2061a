"""DuckDB statements that state what the named queries return.

Each statement runs over views named after the input tables
(``landing_objects``, ``order_rows``, ``upload_events``, and
``upload_events_ordered``: the notifications with their row position in the
file as ``file_row_number``) and is used by the
tests to cross-check the Spark jobs. They are written independently of the
Spark code: plain SQL, one CTE per pipeline stage.

Row rounding follows Spark's: a double is rounded from its shortest decimal
text, written here as ``round(x::VARCHAR::DECIMAL(38,18), 2)``. Totals are
exact decimal sums; means are rounded half away from zero in integer
arithmetic on hundredths.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"round(({x})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"


def _dec(x: str) -> str:
    return f"({x})::VARCHAR::DECIMAL(38,6)"


def _sum(x: str) -> str:
    """Exact sum rounded half away from zero to cents, as a double."""
    return f"round(sum({_dec(x)}), 2)::DOUBLE"


def _mean(x: str) -> str:
    """Exact mean of values with at most two decimals, rounded to cents."""
    s = f"sum(round(({x}) * 100)::HUGEINT)"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) END)::DOUBLE / 100"
    )


_REQUIRED = (
    "['order_id', 'order_date', 'customer_id', 'product_category', 'region', 'quantity', "
    "'unit_price', 'discount', 'payment_method', 'delivery_days', 'customer_rating', 'revenue']"
)

_FIELDS = (
    "order_id, order_date, customer_id, product_category, region, quantity, unit_price, "
    "discount, payment_method, delivery_days, customer_rating, revenue"
)

_MISSING_ANY = " OR ".join(
    [f"{f.strip()} IS NULL" for f in _FIELDS.split(",")]
    + [f"isnan({f})" for f in ("unit_price", "discount", "customer_rating", "revenue")]
)

_FAILURE = f"""CASE WHEN {_MISSING_ANY} THEN 'null'
         WHEN quantity <= 0 THEN 'quantity'
         WHEN revenue < 0 THEN 'revenue'
         WHEN unit_price <= 0 THEN 'unit_price'
         WHEN customer_rating < 0 OR customer_rating > 5 THEN 'rating' END"""

_PARSED_DATE = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(order_date, '%m/%d/%Y')::DATE END"
)

# Intake, admission, cleaning and enrichment as CTEs, ending in `curated`.
PIPELINE_CTES = rf"""
bad AS (
  SELECT object_id, bool_or(try(decode(bad_line)) IS NULL) AS bad_utf8
  FROM order_rows WHERE bad_line IS NOT NULL GROUP BY object_id
),
hdr AS (
  SELECT o.object_id, o.object_key, o.size_bytes, o.header, b.bad_utf8,
         try(decode(o.header)) AS htext
  FROM {{objects}} o LEFT JOIN bad b USING (object_id)
),
names AS (
  SELECT *, list_filter({_REQUIRED}, lambda x: NOT list_contains(list_transform(
      regexp_extract_all(
        ',' || regexp_replace(regexp_replace(coalesce(htext, ''), '^\x{{FEFF}}', ''), '\r$', ''),
        ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                THEN replace(f[2:-2], '""', '"') ELSE f END), x)) AS missing
  FROM hdr
),
verdicts AS (
  SELECT object_id, object_key,
         CASE WHEN NOT starts_with(object_key, 'landing/') THEN 'ignored'
              WHEN NOT suffix(lower(object_key), '.csv') THEN 'wrong_type'
              WHEN size_bytes = 0 THEN 'empty'
              WHEN (header IS NOT NULL AND htext IS NULL) OR coalesce(bad_utf8, false) THEN 'unreadable'
              WHEN len(missing) > 0 THEN 'missing_columns'
              ELSE 'accepted' END AS reason,
         missing
  FROM names
),
raw AS (
  SELECT r.*, 'raw/' || regexp_extract(v.object_key, '[^/]*$') AS raw_key
  FROM order_rows r JOIN verdicts v USING (object_id) WHERE v.reason = 'accepted'
),
tagged AS (
  SELECT {{keys}}{_FIELDS}, count(*) AS copies, min(object_id) AS first_object_id,
         {_FAILURE} AS failure
  FROM raw GROUP BY {{keys}}{_FIELDS}
),
clean AS (SELECT {{keys}}{_FIELDS} FROM tagged WHERE failure IS NULL),
e1 AS (
  SELECT * REPLACE ({_PARSED_DATE} AS order_date),
         {_r2('quantity * unit_price')} AS gross_amount
  FROM clean
),
e2 AS (SELECT *, {_r2('gross_amount * discount')} AS discount_amount FROM e1),
e3 AS (SELECT *, {_r2('gross_amount - discount_amount')} AS net_amount FROM e2),
e4 AS (SELECT *, {_r2('net_amount * 0.18::DOUBLE')} AS gst FROM e3),
curated AS (
  SELECT {{keys}}{_FIELDS}, gross_amount, discount_amount, net_amount, gst,
         {_r2('net_amount + gst')} AS final_amount,
         CASE WHEN gross_amount <> 0 THEN {_r2('revenue / gross_amount * 100')} ELSE 0.0 END AS profit_margin,
         CASE WHEN delivery_days <= 2 THEN 'Fast' WHEN delivery_days <= 5 THEN 'Medium' ELSE 'Slow' END
           AS delivery_category,
         year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month
  FROM e4
)"""


# Landing objects that a creation notification announces (same bucket and
# key, upload time equal to the event time).
ANNOUNCED_OBJECTS = """(SELECT * FROM landing_objects lo WHERE EXISTS (
  SELECT 1 FROM upload_events ev
  WHERE ev.event_name = 'object_created' AND ev.bucket = lo.bucket
    AND ev.object.key = lo.object_key AND ev.event_time = lo.uploaded_at))"""


def _with(body: str, extra: str = "", objects: str = "landing_objects", keys: str = "") -> str:
    ctes = PIPELINE_CTES.replace("{objects}", objects).replace("{keys}", keys)
    ctes += ",\n" + extra if extra else ""
    return f"WITH {ctes}\n{body}"


SUMMARY_SELECT = f"""
SELECT region, product_category, year, month,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity_sold,
       {_sum('revenue')} AS total_revenue,
       {_mean('customer_rating')} AS average_customer_rating,
       {_mean('delivery_days')} AS average_delivery_days,
       {_sum('gross_amount')} AS gross_sales,
       {_sum('discount_amount')} AS total_discount,
       {_sum('net_amount')} AS net_sales,
       {_sum('gst')} AS total_gst,
       {_sum('final_amount')} AS final_sales,
       {_mean('profit_margin')} AS average_profit_margin
FROM curated GROUP BY region, product_category, year, month"""

VALIDATE_LANDING_OBJECTS = _with(
    """
SELECT object_id, object_key,
       (CASE reason WHEN 'ignored' THEN 200 WHEN 'accepted' THEN 200 WHEN 'unreadable' THEN 500 ELSE 400 END)::INTEGER
         AS status,
       reason,
       CASE WHEN reason = 'missing_columns' THEN missing ELSE []::VARCHAR[] END AS missing_columns,
       CASE WHEN reason = 'accepted' THEN 'raw/' || regexp_extract(object_key, '[^/]*$') END AS raw_key
FROM verdicts"""
)

ADMIT_ACCEPTED_OBJECTS = _with(f"SELECT {_FIELDS}, object_id, bad_line, raw_key FROM raw")

CLEAN_ORDERS = _with(f"SELECT {_FIELDS} FROM clean")

DATA_QUALITY_REPORT = _with(
    """
SELECT coalesce(sum(copies), 0)::BIGINT AS rows_read,
       (coalesce(sum(copies), 0) - count(*))::BIGINT AS duplicate_rows_removed,
       count(*) FILTER (WHERE failure = 'null') AS null_rows_removed,
       count(*) FILTER (WHERE failure = 'quantity') AS invalid_quantity_removed,
       count(*) FILTER (WHERE failure = 'revenue') AS invalid_revenue_removed,
       count(*) FILTER (WHERE failure = 'unit_price') AS invalid_unit_price_removed,
       count(*) FILTER (WHERE failure = 'rating') AS invalid_rating_removed,
       count(*) FILTER (WHERE failure IS NULL) AS rows_written
FROM tagged"""
)

ENRICH_ORDERS = _with("SELECT * FROM curated")

MONTHLY_SALES_SUMMARY = _with(SUMMARY_SELECT)

SUMMARY_FOR_YEAR = _with(f"SELECT * FROM ({SUMMARY_SELECT}) WHERE year = 2024")

REGISTER_CURATED_TABLE = _with("SELECT year, month, count(*) AS rows FROM curated GROUP BY year, month")

TOP_SUMMARY_ROWS = _with(
    f"""
SELECT (row_number() OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST,
                                   region ASC NULLS FIRST, product_category ASC NULLS FIRST))::INTEGER AS position, *
FROM ({SUMMARY_SELECT})
ORDER BY position LIMIT 20"""
)

REJECTED_ROWS_QUARANTINE = _with(
    f"""
SELECT {_FIELDS}, first_object_id AS object_id, 'duplicate' AS reason, (copies - 1)::BIGINT AS copies
FROM tagged WHERE copies > 1
UNION ALL
SELECT {_FIELDS}, first_object_id AS object_id, failure AS reason, 1::BIGINT AS copies
FROM tagged WHERE failure IS NOT NULL"""
)

RULE_VIOLATION_COUNTS = _with(
    f"""
SELECT * FROM (VALUES
  ('null', (SELECT count(*) FROM tagged WHERE {_MISSING_ANY})),
  ('quantity', (SELECT count(*) FROM tagged WHERE quantity <= 0)),
  ('revenue', (SELECT count(*) FROM tagged WHERE NOT isnan(revenue) AND revenue < 0)),
  ('unit_price', (SELECT count(*) FROM tagged WHERE NOT isnan(unit_price) AND unit_price <= 0)),
  ('rating', (SELECT count(*) FROM tagged
              WHERE NOT isnan(customer_rating) AND (customer_rating < 0 OR customer_rating > 5))),
  ('discount', (SELECT count(*) FROM tagged WHERE NOT isnan(discount) AND (discount < 0 OR discount > 1))),
  ('delivery_days', (SELECT count(*) FROM tagged WHERE delivery_days < 0))
) AS t(rule, violations)"""
)

QUALITY_REPORT_BY_OBJECT = _with(
    """
SELECT v.object_id, v.object_key,
       coalesce(sum(copies), 0)::BIGINT AS rows_read,
       (coalesce(sum(copies), 0) - count(t.object_id))::BIGINT AS duplicate_rows_removed,
       count(*) FILTER (WHERE failure = 'null') AS null_rows_removed,
       count(*) FILTER (WHERE failure = 'quantity') AS invalid_quantity_removed,
       count(*) FILTER (WHERE failure = 'revenue') AS invalid_revenue_removed,
       count(*) FILTER (WHERE failure = 'unit_price') AS invalid_unit_price_removed,
       count(*) FILTER (WHERE failure = 'rating') AS invalid_rating_removed,
       count(*) FILTER (WHERE t.object_id IS NOT NULL AND failure IS NULL) AS rows_written
FROM verdicts v LEFT JOIN obj_tagged t USING (object_id)
WHERE v.reason = 'accepted'
GROUP BY v.object_id, v.object_key""",
    f"""obj_tagged AS (
  SELECT object_id, {_FIELDS}, count(*) AS copies, {_FAILURE} AS failure
  FROM raw GROUP BY object_id, {_FIELDS}
)""",
)

QUALITY_REPORT_BY_SOURCE_SYSTEM = f"""
SELECT o.source_system, count(*) AS objects,
       sum(rows_read)::BIGINT AS rows_read, sum(duplicate_rows_removed)::BIGINT AS duplicate_rows_removed,
       sum(null_rows_removed)::BIGINT AS null_rows_removed,
       sum(invalid_quantity_removed)::BIGINT AS invalid_quantity_removed,
       sum(invalid_revenue_removed)::BIGINT AS invalid_revenue_removed,
       sum(invalid_unit_price_removed)::BIGINT AS invalid_unit_price_removed,
       sum(invalid_rating_removed)::BIGINT AS invalid_rating_removed,
       sum(rows_written)::BIGINT AS rows_written
FROM ({QUALITY_REPORT_BY_OBJECT}) q JOIN landing_objects o USING (object_id)
GROUP BY o.source_system"""

UNPARSED_DATES_BY_OBJECT = _with(
    f"""
SELECT t.object_id, v.object_key, count(*) AS rows,
       count(*) FILTER (WHERE ({_PARSED_DATE}) IS NULL) AS unparsed,
       count(*) FILTER (WHERE ({_PARSED_DATE}) IS NULL) / count(*) AS share
FROM obj_clean t JOIN verdicts v USING (object_id)
GROUP BY t.object_id, v.object_key""",
    f"""obj_clean AS (
  SELECT DISTINCT object_id, {_FIELDS} FROM raw
  WHERE ({_FAILURE}) IS NULL
)""",
)

LATE_ROWS_BY_OBJECT = _with(
    """
SELECT object_id, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', d, up_day) > 30) AS late_rows,
       count(*) FILTER (WHERE d > up_day) AS future_rows,
       count(DISTINCT date_trunc('month', d)) AS partitions,
       min(d) AS oldest_date
FROM dated GROUP BY object_id""",
    f"""dated AS (
  SELECT r.object_id, {_PARSED_DATE} AS d,
         (o.uploaded_at AT TIME ZONE 'UTC')::DATE AS up_day
  FROM raw r JOIN landing_objects o USING (object_id)
  WHERE ({_FAILURE}) IS NULL AND ({_PARSED_DATE}) IS NOT NULL
)""",
)

CONFLICTING_ORDER_LINES = _with(
    """
SELECT order_id, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_date) AS dates, count(DISTINCT region) AS regions,
       count(DISTINCT payment_method) AS payment_methods
FROM clean GROUP BY order_id
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_date) > 1
    OR count(DISTINCT region) > 1 OR count(DISTINCT payment_method) > 1"""
)

LATEST_OBJECT_VERSIONS = """
SELECT bucket, object_key,
       arg_max(object_id, (uploaded_at, object_id)) AS object_id,
       arg_max(etag, (uploaded_at, object_id)) AS etag,
       (max(uploaded_at) AT TIME ZONE 'UTC') AS uploaded_at,
       count(*) AS versions, count(DISTINCT etag) AS distinct_contents
FROM landing_objects GROUP BY bucket, object_key"""

DUPLICATE_CONTENT_OBJECTS = """
SELECT etag, count(*) AS objects, count(DISTINCT object_key) AS keys,
       arg_min(object_id, (uploaded_at, object_id)) AS first_object_id,
       (max(uploaded_at) AT TIME ZONE 'UTC') AS last_uploaded_at,
       max(size_bytes) AS size_bytes
FROM landing_objects GROUP BY etag HAVING count(*) >= 2"""

RAW_NAME_COLLISIONS = _with(
    """
SELECT 'raw/' || regexp_extract(v.object_key, '[^/]*$') AS raw_key, count(*) AS objects,
       list_sort(list(v.object_id)) AS object_ids,
       arg_max(v.object_id, (o.uploaded_at, v.object_id)) AS survivor_id,
       count(DISTINCT o.etag) AS distinct_contents
FROM verdicts v JOIN landing_objects o USING (object_id)
WHERE v.reason = 'accepted'
GROUP BY 1 HAVING count(*) >= 2"""
)

VALIDATION_OUTCOMES_DAILY = _with(
    """
SELECT (o.uploaded_at AT TIME ZONE 'UTC')::DATE AS day,
       (CASE v.reason WHEN 'ignored' THEN 200 WHEN 'accepted' THEN 200 WHEN 'unreadable' THEN 500 ELSE 400 END)::INTEGER
         AS status,
       v.reason, count(*) AS objects, sum(o.size_bytes)::BIGINT AS bytes, min(o.object_key) AS sample_key
FROM verdicts v JOIN landing_objects o USING (object_id)
GROUP BY 1, 2, 3"""
)

MISSING_COLUMNS_BY_OBJECT = _with(
    r"""
SELECT v.object_id, v.object_key, array_to_string(v.missing, ',') AS missing,
       len(v.missing)::INTEGER AS n_missing,
       regexp_replace(decode(o.header), '^\x{FEFF}', '') AS header_text
FROM verdicts v JOIN landing_objects o USING (object_id)
WHERE v.reason = 'missing_columns'"""
)

MALFORMED_LINES_BY_OBJECT = _with(
    """
SELECT r.object_id, v.object_key, count(*) AS bad_lines,
       count(*) FILTER (WHERE try(decode(r.bad_line)) IS NULL) AS invalid_utf8,
       max(octet_length(r.bad_line))::INTEGER AS max_bytes, v.reason AS verdict
FROM order_rows r JOIN verdicts v USING (object_id)
WHERE r.bad_line IS NOT NULL
GROUP BY r.object_id, v.object_key, v.reason"""
)

# Delivery first, then all fields; sizes and etags may be NULL and come first then.
_FIRST_COPY = (
    "(delivered_at, event_name, event_time, bucket, object.key, coalesce(object.size, -1), coalesce(object.etag, ''))"
)

DISTINCT_NOTIFICATIONS = f"""
SELECT notification_id, arg_min(event_name, {_FIRST_COPY}) AS event_name,
       (arg_min(event_time, {_FIRST_COPY}) AT TIME ZONE 'UTC') AS event_time,
       arg_min(bucket, {_FIRST_COPY}) AS bucket, arg_min(object.key, {_FIRST_COPY}) AS key,
       arg_min(object.size, {_FIRST_COPY}) AS size, arg_min(object.etag, {_FIRST_COPY}) AS etag,
       (min(delivered_at) AT TIME ZONE 'UTC') AS first_delivered_at, count(*) AS deliveries
FROM upload_events GROUP BY notification_id"""

NOTIFICATION_OBJECT_MATCH = """
WITH n AS (
  SELECT DISTINCT notification_id, bucket, object.key AS key, event_time
  FROM upload_events WHERE event_name = 'object_created'
)
SELECT n.notification_id, o.object_id,
       CASE WHEN n.notification_id IS NOT NULL AND o.object_id IS NOT NULL THEN 'matched'
            WHEN o.object_id IS NULL THEN 'orphan_notification' ELSE 'unannounced_object' END AS status
FROM n FULL OUTER JOIN landing_objects o
  ON n.bucket = o.bucket AND n.key = o.object_key AND n.event_time = o.uploaded_at"""

NOTIFICATION_DELIVERY_LAG = f"""
WITH n AS (
  SELECT notification_id, arg_min(event_time, {_FIRST_COPY}) AS event_time, count(*) AS deliveries,
         (epoch_us(min(delivered_at)) - epoch_us(arg_min(event_time, {_FIRST_COPY}))) / 1e6 AS lag
  FROM upload_events GROUP BY notification_id
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS notifications,
       avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM n GROUP BY 1"""

REVENUE_BY_REGION = _with(f"SELECT region, {_sum('revenue')} AS total_revenue FROM curated GROUP BY region")

REVENUE_BY_CATEGORY = _with(
    f"SELECT product_category, {_sum('revenue')} AS total_revenue FROM curated GROUP BY product_category"
)

MONTHLY_REVENUE = _with(f"SELECT year, month, {_sum('revenue')} AS total_revenue FROM curated GROUP BY year, month")

OVERALL_KPIS = _with(
    f"""
SELECT {_sum('revenue')} AS total_revenue, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
       {_mean('customer_rating')} AS average_customer_rating,
       {_mean('delivery_days')} AS average_delivery_days
FROM curated"""
)

DELIVERY_PERFORMANCE = _with(
    f"""
SELECT delivery_category, count(DISTINCT order_id) AS total_orders, count(*) AS lines,
       {_mean('delivery_days')} AS average_delivery_days
FROM curated GROUP BY delivery_category"""
)

GST_BY_MONTH = _with(
    f"""
SELECT year, month, count(*) AS lines, {_sum('net_amount')} AS net_sales, {_sum('gst')} AS total_gst,
       {_sum('final_amount')} AS final_sales
FROM curated GROUP BY year, month"""
)

PAYMENT_METHOD_MIX = _with(
    f"""
SELECT payment_method, count(DISTINCT order_id) AS total_orders, {_sum('final_amount')} AS final_sales,
       sum({_dec('final_amount')})::DOUBLE / (SELECT sum({_dec('final_amount')}) FROM curated)::DOUBLE AS share
FROM curated GROUP BY payment_method"""
)

REGION_CATEGORY_ROLLUP = _with(
    f"""
SELECT (grouping(region) + grouping(product_category))::INTEGER AS level, region, product_category,
       count(DISTINCT order_id) AS total_orders, {_sum('net_amount')} AS net_sales
FROM curated GROUP BY ROLLUP (region, product_category)"""
)

DISCOUNT_BAND_SUMMARY = _with(
    f"""
SELECT band, count(*) AS lines, {_sum('gross_amount')} AS gross_sales, {_sum('discount_amount')} AS total_discount,
       {_sum('net_amount')} AS net_sales, {_mean('profit_margin')} AS average_profit_margin
FROM (SELECT *, CASE WHEN {_dec('discount')} < 0 THEN 'negative'
                     WHEN {_dec('discount')} = 0 THEN 'none'
                     WHEN {_dec('discount')} <= 0.10 THEN '0-10%'
                     WHEN {_dec('discount')} <= 0.20 THEN '10-20%'
                     WHEN {_dec('discount')} <= 0.30 THEN '20-30%'
                     WHEN {_dec('discount')} <= 0.50 THEN '30-50%'
                     ELSE 'over 50%' END AS band FROM curated)
GROUP BY band"""
)

RATING_HISTOGRAM = _with(
    """
SELECT product_category, floor(customer_rating)::INTEGER AS bucket, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS share
FROM curated GROUP BY 1, 2"""
)

DELIVERY_BAND_BY_REGION = _with(
    f"""
SELECT region, delivery_category, count(*) AS lines, count(DISTINCT order_id) AS total_orders,
       {_mean('delivery_days')} AS average_delivery_days,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM curated GROUP BY 1, 2"""
)

CATEGORY_RANK_BY_REGION = _with(
    f"""
SELECT region, product_category, round(net, 2)::DOUBLE AS net_sales,
       (rank() OVER (PARTITION BY region ORDER BY net DESC))::INTEGER AS rank,
       CASE WHEN sum(net) OVER (PARTITION BY region) <> 0
            THEN net::DOUBLE / (sum(net) OVER (PARTITION BY region))::DOUBLE END AS share
FROM (SELECT region, product_category, sum({_dec('net_amount')}) AS net FROM curated GROUP BY 1, 2)"""
)

MONTH_OVER_MONTH_GROWTH = _with(
    """
SELECT a.region, a.year, a.month, a.net::DOUBLE AS net_sales, b.net::DOUBLE AS previous_net_sales,
       CASE WHEN b.net IS NOT NULL AND b.net <> 0
            THEN round((a.net - b.net) * 100 / b.net, 2)::DOUBLE END AS growth_pct
FROM m a LEFT JOIN m b ON a.region IS NOT DISTINCT FROM b.region AND a.idx = b.idx + 1""",
    f"""m AS (
  SELECT region, year, month, year * 12 + month - 1 AS idx,
         round(sum({_dec('net_amount')}), 2)::DECIMAL(28,2) AS net
  FROM curated WHERE year IS NOT NULL GROUP BY region, year, month
)""",
)

DISTINCT_CUSTOMERS_BY_MONTH = _with(
    """
SELECT year, month, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM curated GROUP BY year, month"""
)

REVENUE_MISMATCH_ROWS = _with(
    f"""
SELECT order_id, customer_id, revenue, net_amount,
       round({_dec('revenue')} - {_dec('net_amount')}, 2)::DOUBLE AS difference
FROM curated WHERE abs({_dec('revenue')} - {_dec('net_amount')}) > 0.01"""
)

PRICE_OUTLIER_LINES = _with(
    """
SELECT c.order_id, c.customer_id, c.product_category, c.unit_price, p.p99 AS category_p99,
       c.unit_price / p.p99 AS ratio
FROM curated c JOIN p USING (product_category)
WHERE c.unit_price > 10 * p.p99""",
    """p AS (
  SELECT product_category, min(unit_price) AS p99 FROM (
    SELECT product_category, unit_price,
           count(*) OVER (PARTITION BY product_category ORDER BY unit_price
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY product_category) AS n
    FROM curated)
  WHERE cum * 100 >= 99 * n
  GROUP BY product_category
)""",
)

CUSTOMER_SALES_TOTALS = _with(
    f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity)::BIGINT AS units,
       {_sum('final_amount')} AS final_sales, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM curated GROUP BY customer_id"""
)

TOP_CUSTOMERS_BY_SALES = _with(
    f"""
SELECT (row_number() OVER (ORDER BY s DESC, customer_id ASC))::INTEGER AS rank, customer_id, orders,
       round(s, 2)::DOUBLE AS final_sales
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders, sum({_dec('final_amount')}) AS s
      FROM curated GROUP BY customer_id)
ORDER BY rank LIMIT 100"""
)

CUSTOMER_FIRST_ORDER_COHORTS = _with(
    """
SELECT year(first)::INTEGER AS year, month(first)::INTEGER AS month, count(*) AS new_customers,
       count(*) FILTER (WHERE last_idx > year(first) * 12 + month(first) - 1) AS returning,
       round(sum(s), 2)::DOUBLE AS final_sales
FROM per GROUP BY 1, 2""",
    f"""per AS (
  SELECT customer_id, min(order_date) AS first, max(year * 12 + month - 1) AS last_idx,
         sum({_dec('final_amount')}) AS s
  FROM curated WHERE order_date IS NOT NULL GROUP BY customer_id
)""",
)

_ORDER_TOTALS_SELECT = f"""
SELECT order_id, count(*) AS lines, sum(quantity)::BIGINT AS units,
       {_sum('gross_amount')} AS gross_amount, {_sum('net_amount')} AS net_amount, {_sum('gst')} AS gst,
       {_sum('final_amount')} AS final_amount, count(DISTINCT customer_id) AS customers,
       min(order_date) AS order_date
FROM curated GROUP BY order_id"""

ORDER_TOTALS = _with(_ORDER_TOTALS_SELECT)

AVERAGE_ORDER_VALUE_BY_MONTH = _with(
    f"""
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS orders,
       {_mean('final_amount')} AS average_order_value, {_mean('lines')} AS average_lines
FROM ({_ORDER_TOTALS_SELECT}) GROUP BY 1, 2"""
)

STREAMING_NOTIFICATION_DEDUP = """
SELECT notification_id, arg_min(event_name, file_row_number) AS event_name,
       (arg_min(event_time, file_row_number) AT TIME ZONE 'UTC') AS event_time,
       arg_min(bucket, file_row_number) AS bucket, arg_min(object.key, file_row_number) AS key,
       (arg_min(delivered_at, file_row_number) AT TIME ZONE 'UTC') AS delivered_at
FROM upload_events_ordered GROUP BY notification_id"""

STREAMING_HOURLY_UPLOADS = """
SELECT (date_trunc('hour', event_time) AT TIME ZONE 'UTC') AS window_start,
       count(DISTINCT notification_id) AS uploads,
       sum(size)::BIGINT AS bytes
FROM (SELECT notification_id, event_time, min(object.size) AS size, min(delivered_at) AS first_delivered_at
      FROM upload_events WHERE event_name = 'object_created' GROUP BY notification_id, event_time)
WHERE first_delivered_at <= event_time + INTERVAL 24 HOUR
GROUP BY 1"""

STREAMING_OBJECT_INGEST = _with(
    """
SELECT v.object_id,
       coalesce(sum(copies), 0)::BIGINT AS rows_read,
       (coalesce(sum(copies), 0) - count(t.object_id))::BIGINT AS duplicate_rows_removed,
       count(*) FILTER (WHERE failure = 'null') AS null_rows_removed,
       count(*) FILTER (WHERE failure = 'quantity') AS invalid_quantity_removed,
       count(*) FILTER (WHERE failure = 'revenue') AS invalid_revenue_removed,
       count(*) FILTER (WHERE failure = 'unit_price') AS invalid_unit_price_removed,
       count(*) FILTER (WHERE failure = 'rating') AS invalid_rating_removed,
       count(*) FILTER (WHERE t.object_id IS NOT NULL AND failure IS NULL) AS rows_written
FROM verdicts v LEFT JOIN obj_tagged t USING (object_id)
WHERE v.reason = 'accepted'
GROUP BY v.object_id""",
    f"""obj_tagged AS (
  SELECT object_id, {_FIELDS}, count(*) AS copies, {_FAILURE} AS failure
  FROM raw GROUP BY object_id, {_FIELDS}
)""",
    objects=ANNOUNCED_OBJECTS,
)

STREAMING_MONTHLY_SUMMARY = _with(SUMMARY_SELECT, objects=ANNOUNCED_OBJECTS)

# The newest version of each (bucket, key): latest upload, ties by larger id.
LATEST_VERSION_OBJECTS = """(SELECT * FROM landing_objects lo WHERE object_id IN (
  SELECT arg_max(object_id, (uploaded_at, object_id)) FROM landing_objects GROUP BY bucket, object_key))"""

CURATED_UPSERT_LATEST_VERSION = _with("SELECT * FROM curated", objects=LATEST_VERSION_OBJECTS, keys="object_id, ")

def _profile_select(name: str, is_double: bool) -> str:
    value = f"CASE WHEN NOT isnan({name}) THEN {name} END" if is_double else name
    nans = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "0::BIGINT"
    return (
        f"SELECT '{name}' AS field, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
        f"{nans} AS nans, count(DISTINCT {value}) AS distinct_values, "
        f"min({value})::VARCHAR AS min_value, max({value})::VARCHAR AS max_value FROM raw"
    )


COLUMN_PROFILE = _with(
    "\nUNION ALL\n".join(
        _profile_select(f.strip(), f.strip() in ("unit_price", "discount", "customer_rating", "revenue"))
        for f in _FIELDS.split(",")
    )
)

SALES_RESTATEMENT_BY_UPLOAD_MONTH = _with(
    """
SELECT year, month, upload_month, count(*) AS lines_added, round(sum(net), 2)::DOUBLE AS net_sales_added,
       round(sum(sum(net)) OVER (PARTITION BY year, month ORDER BY upload_month), 2)::DOUBLE AS net_sales_to_date
FROM known GROUP BY year, month, upload_month""",
    f"""first_upload AS (
  SELECT {_FIELDS}, date_trunc('month', min(o.uploaded_at) AT TIME ZONE 'UTC')::DATE AS upload_month
  FROM raw JOIN landing_objects o USING (object_id) WHERE ({_FAILURE}) IS NULL GROUP BY {_FIELDS}
),
known AS (
  SELECT year(d) AS year, month(d) AS month, upload_month, {_dec('gross - ' + _r2('gross * discount'))}::DECIMAL(38,2) AS net
  FROM (SELECT *, {_PARSED_DATE} AS d, {_r2('quantity * unit_price')} AS gross FROM first_upload) WHERE d IS NOT NULL
)""",
)

CATEGORIES_BOUGHT_TOGETHER = _with(
    """
SELECT a.product_category AS category_a, b.product_category AS category_b, count(*) AS orders_together,
       count(*) / any_value(na.n) AS share_of_a, count(*) / any_value(nb.n) AS share_of_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_category < b.product_category
JOIN per_category na ON na.product_category = a.product_category
JOIN per_category nb ON nb.product_category = b.product_category
GROUP BY 1, 2""",
    """held AS (SELECT DISTINCT order_id, product_category FROM curated),
per_category AS (SELECT product_category, count(*) AS n FROM held GROUP BY 1)""",
)

_KNOWN_DATE = f"""coalesce({_PARSED_DATE},
  CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
       THEN try_strptime(order_date, '%m-%d-%Y')::DATE
       WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN try_strptime(order_date, '%Y-%m-%d')::DATE END)"""

REPAIR_UNPARSED_DATES = ENRICH_ORDERS.replace(_PARSED_DATE, _KNOWN_DATE)

# Rule counters under the old rules and with quantity 0 allowed, side by side.
QUARANTINE_REPLAY = f"""
SELECT counter, before::BIGINT AS before, after::BIGINT AS after, (after - before)::BIGINT AS change
FROM ({DATA_QUALITY_REPORT}) b, ({DATA_QUALITY_REPORT.replace("quantity <= 0", "quantity < 0")}) a, LATERAL (VALUES
  ('Rows Read', b.rows_read, a.rows_read),
  ('Duplicate Rows Removed', b.duplicate_rows_removed, a.duplicate_rows_removed),
  ('Null Rows Removed', b.null_rows_removed, a.null_rows_removed),
  ('Invalid Quantity Removed', b.invalid_quantity_removed, a.invalid_quantity_removed),
  ('Invalid Revenue Removed', b.invalid_revenue_removed, a.invalid_revenue_removed),
  ('Invalid Unit Price Removed', b.invalid_unit_price_removed, a.invalid_unit_price_removed),
  ('Invalid Rating Removed', b.invalid_rating_removed, a.invalid_rating_removed),
  ('Rows Written', b.rows_written, a.rows_written)
) AS v(counter, before, after)"""

ERASE_CUSTOMER = f"""
SELECT zone, count(*) AS rows_before, count(*) FILTER (WHERE customer_id = 100000) AS rows_erased,
       count(*) FILTER (WHERE customer_id IS DISTINCT FROM 100000) AS rows_left
FROM (
  SELECT 'raw' AS zone, customer_id FROM ({ADMIT_ACCEPTED_OBJECTS})
  UNION ALL SELECT 'quarantine', customer_id FROM ({REJECTED_ROWS_QUARANTINE})
  UNION ALL SELECT 'processed', customer_id FROM ({CLEAN_ORDERS})
  UNION ALL SELECT 'curated', customer_id FROM ({ENRICH_ORDERS})
) GROUP BY zone"""

_SUMMARY_BEFORE_2024 = _with(
    SUMMARY_SELECT, objects="(SELECT * FROM landing_objects WHERE uploaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"
)

_GROSS = _r2("quantity * unit_price")
_NET = _r2(f"{_GROSS} - {_r2(f'{_GROSS} * discount')}")

WITHDRAW_REMOVED_OBJECTS = _with(
    """
SELECT object_id, count(*) FILTER (NOT kept) AS rows_removed, count(*) FILTER (kept) AS rows_kept,
       coalesce(sum(net_amount) FILTER (NOT kept), 0)::DOUBLE AS net_sales_removed
FROM gone LEFT JOIN held USING (object_id) GROUP BY object_id""",
    f"""gone AS (
  SELECT object_id FROM landing_objects lo JOIN verdicts v USING (object_id)
  WHERE v.reason = 'accepted' AND EXISTS (
    SELECT 1 FROM upload_events ev
    WHERE ev.event_name = 'object_removed' AND ev.bucket = lo.bucket
      AND ev.object.key = lo.object_key AND ev.event_time >= lo.uploaded_at)
),
held AS (
  SELECT object_id, {_NET}::DECIMAL(18,2) AS net_amount,
         bool_or(object_id NOT IN (SELECT object_id FROM gone)) OVER (PARTITION BY {_FIELDS}) AS kept
  FROM clean
)""",
    keys="object_id, ",
)

INCREMENTAL_SUMMARY_CHANGES = f"""
SELECT n.region, n.product_category, n.year, n.month, CASE WHEN o.region IS NULL THEN 'new' ELSE 'changed' END AS change,
       n.* EXCLUDE (region, product_category, year, month)
FROM ({MONTHLY_SALES_SUMMARY}) n LEFT JOIN ({_SUMMARY_BEFORE_2024}) o
  ON n.region = o.region AND n.product_category = o.product_category
  AND n.year IS NOT DISTINCT FROM o.year AND n.month IS NOT DISTINCT FROM o.month
WHERE o.region IS NULL OR n IS DISTINCT FROM o"""

REGISTER_SUMMARY_TABLE = f"""
SELECT year, count(*) AS summary_rows, {_sum('total_revenue')} AS total_revenue, {_sum('final_sales')} AS final_sales
FROM ({MONTHLY_SALES_SUMMARY}) GROUP BY year"""

SUMMARY_BY_SOURCE_SYSTEM = _with(
    SUMMARY_SELECT.replace("region, product_category, year, month", "source_system, region, product_category, year, month"),
    keys="",
).replace(f"clean AS (SELECT {_FIELDS} FROM tagged WHERE failure IS NULL)", f"""clean AS (
  SELECT o.source_system, {_FIELDS} FROM tagged JOIN landing_objects o ON o.object_id = first_object_id WHERE failure IS NULL
)""").replace(f"curated AS (\n  SELECT {_FIELDS}", f"curated AS (\n  SELECT source_system, {_FIELDS}")

CUSTOMER_RFM_SCORES = _with(
    """
SELECT customer_id, recency_days::INTEGER AS recency_days, orders, sales::DOUBLE AS final_sales,
       (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) / n))::INTEGER AS recency_score,
       (1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / n))::INTEGER AS frequency_score,
       (1 + floor(5 * (rank() OVER (ORDER BY sales) - 1) / n))::INTEGER AS monetary_score
FROM buyers, (SELECT count(*) AS n FROM buyers)""",
    f"""buyers AS (
  SELECT customer_id, (SELECT max(order_date) FROM curated) - max(order_date) AS recency_days,
         count(DISTINCT order_id) AS orders, round(sum({_dec('final_amount')}), 2) AS sales
  FROM curated GROUP BY customer_id
)""",
)


def _usual(field: str) -> str:
    """The most frequent spelling of a field's value."""
    bare = f"lower(strip_accents(trim({field}, ' \t\u00a0\u2003\u3000')))"
    return f"""(SELECT {bare} AS bare, arg_min({field}, (-n, {field})) AS usual
  FROM (SELECT {field}, count(*) AS n FROM curated GROUP BY 1) GROUP BY 1) {field}_usual ON {field}_usual.bare = {bare.replace(field, 'c.' + field)}"""


CONFORM_TEXT_VALUES = _with(
    f"""
SELECT c.* REPLACE (region_usual.usual AS region, product_category_usual.usual AS product_category,
                    payment_method_usual.usual AS payment_method)
FROM curated c JOIN {_usual('region')} JOIN {_usual('product_category')} JOIN {_usual('payment_method')}"""
)

STATEMENTS: dict[str, str] = {
    "summary_by_source_system": SUMMARY_BY_SOURCE_SYSTEM,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "sales_restatement_by_upload_month": SALES_RESTATEMENT_BY_UPLOAD_MONTH,
    "categories_bought_together": CATEGORIES_BOUGHT_TOGETHER,
    "withdraw_removed_objects": WITHDRAW_REMOVED_OBJECTS,
    "incremental_summary_changes": INCREMENTAL_SUMMARY_CHANGES,
    "register_summary_table": REGISTER_SUMMARY_TABLE,
    "column_profile": COLUMN_PROFILE,
    "curated_upsert_latest_version": CURATED_UPSERT_LATEST_VERSION,
    "streaming_notification_dedup": STREAMING_NOTIFICATION_DEDUP,
    "streaming_hourly_uploads": STREAMING_HOURLY_UPLOADS,
    "streaming_object_ingest": STREAMING_OBJECT_INGEST,
    "streaming_monthly_summary": STREAMING_MONTHLY_SUMMARY,
    "validate_landing_objects": VALIDATE_LANDING_OBJECTS,
    "admit_accepted_objects": ADMIT_ACCEPTED_OBJECTS,
    "clean_orders": CLEAN_ORDERS,
    "data_quality_report": DATA_QUALITY_REPORT,
    "overall_quality_report": DATA_QUALITY_REPORT,
    "enrich_orders": ENRICH_ORDERS,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY,
    "landing_to_summary": MONTHLY_SALES_SUMMARY,
    "register_curated_table": REGISTER_CURATED_TABLE,
    "summary_for_year": SUMMARY_FOR_YEAR,
    "incremental_clean_since_bookmark": CLEAN_ORDERS,
    "top_summary_rows": TOP_SUMMARY_ROWS,
    "rejected_rows_quarantine": REJECTED_ROWS_QUARANTINE,
    "rule_violation_counts": RULE_VIOLATION_COUNTS,
    "quality_report_by_object": QUALITY_REPORT_BY_OBJECT,
    "quality_report_by_source_system": QUALITY_REPORT_BY_SOURCE_SYSTEM,
    "unparsed_dates_by_object": UNPARSED_DATES_BY_OBJECT,
    "late_rows_by_object": LATE_ROWS_BY_OBJECT,
    "conflicting_order_lines": CONFLICTING_ORDER_LINES,
    "latest_object_versions": LATEST_OBJECT_VERSIONS,
    "duplicate_content_objects": DUPLICATE_CONTENT_OBJECTS,
    "raw_name_collisions": RAW_NAME_COLLISIONS,
    "validation_outcomes_daily": VALIDATION_OUTCOMES_DAILY,
    "missing_columns_by_object": MISSING_COLUMNS_BY_OBJECT,
    "malformed_lines_by_object": MALFORMED_LINES_BY_OBJECT,
    "distinct_notifications": DISTINCT_NOTIFICATIONS,
    "notification_object_match": NOTIFICATION_OBJECT_MATCH,
    "notification_delivery_lag": NOTIFICATION_DELIVERY_LAG,
    "revenue_by_region": REVENUE_BY_REGION,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "monthly_revenue": MONTHLY_REVENUE,
    "overall_kpis": OVERALL_KPIS,
    "delivery_performance": DELIVERY_PERFORMANCE,
    "gst_by_month": GST_BY_MONTH,
    "payment_method_mix": PAYMENT_METHOD_MIX,
    "region_category_rollup": REGION_CATEGORY_ROLLUP,
    "discount_band_summary": DISCOUNT_BAND_SUMMARY,
    "rating_histogram": RATING_HISTOGRAM,
    "delivery_band_by_region": DELIVERY_BAND_BY_REGION,
    "category_rank_by_region": CATEGORY_RANK_BY_REGION,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH,
    "distinct_customers_by_month": DISTINCT_CUSTOMERS_BY_MONTH,
    "revenue_mismatch_rows": REVENUE_MISMATCH_ROWS,
    "price_outlier_lines": PRICE_OUTLIER_LINES,
    "customer_sales_totals": CUSTOMER_SALES_TOTALS,
    "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES,
    "customer_first_order_cohorts": CUSTOMER_FIRST_ORDER_COHORTS,
    "order_totals": ORDER_TOTALS,
    "average_order_value_by_month": AVERAGE_ORDER_VALUE_BY_MONTH,
}
