"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each constant is a self-contained statement over the tables registered as
views under their own names (``activity_raw``, ``activity_store``,
``load_ledger``, ``input_files``), in a session whose time zone is UTC.
The tests run them next to the Spark queries of ``activity_lake.queries``
and compare the results as multisets.
"""

# Raw rows with event_time parsed by the parse rule: trimmed text of a
# date, ' ' or 'T', a clock time, then nothing, ' UTC', 'Z' or an offset.
PARSED_RAW_CTE = r"""
raw_text AS (
    SELECT *, trim(event_time, ' ') AS _t FROM activity_raw
),
raw_parts AS (
    SELECT *,
           regexp_full_match(_t, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})( UTC|Z|([+-])(\d{2}):(\d{2}))?') AS _ok,
           regexp_extract(_t, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})( UTC|Z|([+-])(\d{2}):(\d{2}))?$',
                          ['d', 'c', 'z', 's', 'oh', 'om']) AS _m
    FROM raw_text
),
parsed_raw AS (
    SELECT CASE WHEN _ok AND (_m.s = '' OR (TRY_CAST(_m.oh AS INT) < 24 AND TRY_CAST(_m.om AS INT) < 60))
                THEN try_strptime(_m.d || ' ' || _m.c, '%Y-%m-%d %H:%M:%S')
                     - to_seconds(CASE WHEN _m.s = '' THEN 0
                                       ELSE (CASE WHEN _m.s = '-' THEN -1 ELSE 1 END)
                                            * (TRY_CAST(_m.oh AS INT) * 3600 + TRY_CAST(_m.om AS INT) * 60) END)
           END AS event_time,
           event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
           source_file
    FROM raw_parts
)
"""

PARSE_EVENT_TIME_SQL = f"WITH {PARSED_RAW_CTE} SELECT * FROM parsed_raw"

WITH_LOCAL_TIME_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT *, timezone('Asia/Seoul', CAST(event_time AS TIMESTAMPTZ)) AS event_time_Asia_Seoul FROM parsed_raw"""


def _label_sql(zone: str, pattern: str) -> str:
    return f"""WITH {PARSED_RAW_CTE}
SELECT *, strftime(timezone('{zone}', CAST(event_time AS TIMESTAMPTZ)), '{pattern}') AS partition_date
FROM parsed_raw"""


SEOUL_YEAR_LABELS_SQL = _label_sql("Asia/Seoul", "%Y")
SEOUL_MONTH_LABELS_SQL = _label_sql("Asia/Seoul", "%Y-%m")
SEOUL_DAY_LABELS_SQL = _label_sql("Asia/Seoul", "%Y-%m-%d")
SEOUL_HOUR_LABELS_SQL = _label_sql("Asia/Seoul", "%Y-%m-%d-%H")
SEOUL_MINUTE_LABELS_SQL = _label_sql("Asia/Seoul", "%Y-%m-%d-%H-%M")
SEOUL_SECOND_LABELS_SQL = _label_sql("Asia/Seoul", "%Y-%m-%d-%H-%M-%S")
NEW_YORK_HOUR_LABELS_SQL = _label_sql("America/New_York", "%Y-%m-%d-%H")

# Raw rows with the Seoul day label, as a CTE named day_raw.
DAY_RAW_CTE = f"""{PARSED_RAW_CTE},
day_raw AS (
    SELECT *, strftime(timezone('Asia/Seoul', CAST(event_time AS TIMESTAMPTZ)), '%Y-%m-%d') AS partition_date
    FROM parsed_raw
)"""

STORE_COLS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, "
    "user_session, partition_date"
)

# The December batch: rows of the 2019-Dec files, labelled, as CTE dec_batch.
DEC_BATCH_CTE = f"""{DAY_RAW_CTE},
dec_batch AS (
    SELECT {STORE_COLS} FROM day_raw WHERE starts_with(source_file, '2019-Dec.csv/')
)"""

# The store with event_time as a plain UTC timestamp, as CTE store.
STORE_CTE = f"""store AS (
    SELECT CAST(timezone('UTC', event_time) AS TIMESTAMP) AS event_time, event_type, product_id, category_id,
           category_code, brand, price, user_id, user_session, partition_date
    FROM activity_store
)"""

FILTERED_DAYS_SQL = f"""WITH {DAY_RAW_CTE}
SELECT * FROM day_raw WHERE partition_date IN ('2019-11-01', '2019-12-14') OR partition_date IS NULL"""

DECEMBER_LABELS_SQL = f"WITH {DEC_BATCH_CTE} SELECT DISTINCT partition_date FROM dec_batch"

# One row per merge key, the survivor first by category_id, category_code,
# brand, price ascending with nulls last.
DEDUPLICATED_ROWS_SQL = f"""WITH {DAY_RAW_CTE},
ranked AS (
    SELECT {STORE_COLS},
           row_number() OVER (PARTITION BY event_time, user_id, product_id, event_type, user_session
                              ORDER BY category_id ASC NULLS LAST, category_code ASC NULLS LAST,
                                       brand ASC NULLS LAST, price ASC NULLS LAST) AS _rn
    FROM day_raw
)
SELECT {STORE_COLS} FROM ranked WHERE _rn = 1"""

PARTITION_PRESENCE_SQL = f"""WITH {DEC_BATCH_CTE}
SELECT l.partition_date,
       EXISTS (SELECT 1 FROM activity_store s WHERE s.partition_date IS NOT DISTINCT FROM l.partition_date) AS present
FROM (SELECT DISTINCT partition_date FROM dec_batch) l"""

UNION_BATCHES_SQL = f"""WITH {DEC_BATCH_CTE}, {STORE_CTE}
SELECT * FROM dec_batch UNION ALL SELECT * FROM store"""

MERGE_PREVIEW_SQL = f"""WITH {DEC_BATCH_CTE}, {STORE_CTE},
touched AS (SELECT DISTINCT partition_date FROM dec_batch),
old AS (SELECT s.* FROM store s JOIN touched t ON s.partition_date IS NOT DISTINCT FROM t.partition_date),
both_sides AS (SELECT *, 0 AS _side FROM dec_batch UNION ALL SELECT *, 1 AS _side FROM old),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY event_time, user_id, product_id, event_type, user_session, partition_date
                              ORDER BY _side, category_id ASC NULLS LAST, category_code ASC NULLS LAST,
                                       brand ASC NULLS LAST, price ASC NULLS LAST) AS _rn,
           count(*) FILTER (WHERE _side = 0) OVER k AS _ni,
           count(*) FILTER (WHERE _side = 1) OVER k AS _ns
    FROM both_sides
    WINDOW k AS (PARTITION BY event_time, user_id, product_id, event_type, user_session, partition_date)
),
keys AS (
    SELECT r.*,
           _ni > 0 AND _ns > 0 AND NOT EXISTS (
               SELECT 1 FROM old o
               WHERE o.event_time IS NOT DISTINCT FROM r.event_time AND o.event_type IS NOT DISTINCT FROM r.event_type
                 AND o.product_id IS NOT DISTINCT FROM r.product_id AND o.category_id IS NOT DISTINCT FROM r.category_id
                 AND o.category_code IS NOT DISTINCT FROM r.category_code AND o.brand IS NOT DISTINCT FROM r.brand
                 AND o.price IS NOT DISTINCT FROM r.price AND o.user_id IS NOT DISTINCT FROM r.user_id
                 AND o.user_session IS NOT DISTINCT FROM r.user_session
                 AND o.partition_date IS NOT DISTINCT FROM r.partition_date) AS _changed
    FROM ranked r WHERE _rn = 1
)
SELECT partition_date, CAST(sum(_ns) AS BIGINT) AS n_stored, CAST(sum(_ni) AS BIGINT) AS n_incoming,
       count(*) AS n_after, count(*) FILTER (WHERE _ns = 0) AS n_new, count(*) FILTER (WHERE _changed) AS n_changed
FROM keys GROUP BY partition_date"""

CURRENT_LOAD_STATUS_SQL = """
SELECT type, partition_key, process_name, timezone, id, status, error_message,
       CAST(timezone('UTC', last_updated) AS TIMESTAMP) AS last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY type, partition_key, process_name, timezone ORDER BY id DESC) AS _rn
      FROM load_ledger)
WHERE _rn = 1"""

FAILED_LOADS_SQL = """
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY type, partition_key, process_name, timezone
                                                ORDER BY id DESC) AS _rn FROM load_ledger) WHERE _rn = 1
)
SELECT partition_key, process_name, timezone, id, status, error_message FROM cur c
WHERE type = 'file' AND status IN ('failure', 'started')
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.status = 'success' AND l.type IS NOT DISTINCT FROM c.type
                  AND l.partition_key IS NOT DISTINCT FROM c.partition_key
                  AND l.process_name IS NOT DISTINCT FROM c.process_name
                  AND l.timezone IS NOT DISTINCT FROM c.timezone)"""

PERIODS_TO_LOAD_SQL = """
WITH periods(period) AS (VALUES ('2019-Oct'), ('2019-Nov'), ('2019-Dec'), ('2020-Jan'), ('2020-Feb'), ('2020-Mar'))
SELECT p.period,
       EXISTS (SELECT 1 FROM load_ledger l WHERE l.partition_key = 'day' AND l.timezone = 'Asia/Seoul'
               AND l.process_name = p.period AND l.status = 'started') AS started
FROM periods p
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.partition_key = 'day' AND l.timezone = 'Asia/Seoul'
                  AND l.process_name = p.period AND l.status = 'success')"""

# Landing paths that belong to a period P: exactly P.csv, or below P.csv/,
# ending in .csv, with no later segment starting with '.' or '_'.
_PERIOD_FILES = """
SELECT p.period, f.path, f.size_bytes FROM periods p JOIN input_files f
  ON f.path = p.period || '.csv'
  OR (starts_with(f.path, p.period || '.csv/') AND ends_with(f.path, '.csv')
      AND length(f.path) > length(p.period || '.csv/')
      AND NOT regexp_matches(substr(f.path, length(p.period || '.csv/') + 1), '(^|/)[._]'))"""

PERIOD_FILES_SQL = """
WITH periods(period) AS (VALUES ('2019-Nov'), ('2019-Dec'), ('2020-Jan'), ('2020-Feb'))
""" + _PERIOD_FILES

MISSING_PERIODS_SQL = """
WITH periods(period) AS (VALUES ('2019-Sep'), ('2019-Oct'), ('2019-Nov'), ('2019-Dec'), ('2020-Jan'),
                                ('2020-Feb'), ('2020-Mar'), ('2020-Apr')),
matched AS (""" + _PERIOD_FILES + """)
SELECT p.period, count(m.path) AS n_files, count(m.path) = 0 AS missing
FROM periods p LEFT JOIN matched m ON m.period = p.period GROUP BY p.period"""

FILE_HEADER_CHECK_SQL = r"""
WITH h AS (
    SELECT path, regexp_replace(regexp_replace(header_line, '^\x{FEFF}', ''), '[\r ]+$', '') AS columns
    FROM input_files WHERE ends_with(path, '.csv') AND header_line IS NOT NULL
)
SELECT path,
       CASE WHEN lower(columns) = 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session'
            THEN 'ok'
            WHEN list_sort(string_split(lower(columns), ',')) = list_sort(['event_time', 'event_type', 'product_id',
                 'category_id', 'category_code', 'brand', 'price', 'user_id', 'user_session'])
            THEN 'reordered'
            ELSE 'bad' END AS status,
       columns
FROM h"""

QUARANTINED_ROWS_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT r.event_time, r.event_type, r.product_id, r.category_id, r.category_code, r.brand, r.price, r.user_id,
       r.user_session, r.source_file,
       CASE WHEN r.event_time IS NULL OR trim(r.event_time, ' ') = '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM raw_parts r
WHERE NOT (r._ok AND (r._m.s = '' OR (TRY_CAST(r._m.oh AS INT) < 24 AND TRY_CAST(r._m.om AS INT) < 60))
           AND try_strptime(r._m.d || ' ' || r._m.c, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

DUPLICATE_KEYS_SQL = f"""WITH {PARSED_RAW_CTE},
v AS (
    SELECT event_time, user_id, product_id, event_type, user_session, count(*) AS n
    FROM parsed_raw
    GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
)
SELECT event_time, user_id, product_id, event_type, user_session, CAST(sum(n) AS BIGINT) AS n_rows,
       count(*) AS n_versions
FROM v GROUP BY event_time, user_id, product_id, event_type, user_session HAVING sum(n) > 1"""

LATE_ROWS_SQL = f"""WITH {PARSED_RAW_CTE},
p AS (SELECT split_part(source_file, '.csv', 1) AS file_period, strftime(event_time, '%Y-%b') AS event_period
      FROM parsed_raw WHERE event_time IS NOT NULL)
SELECT file_period, event_period, count(*) AS n_rows FROM p WHERE file_period <> event_period
GROUP BY file_period, event_period"""

SHARED_PARTITIONS_SQL = f"""WITH {DAY_RAW_CTE},
p AS (SELECT partition_date, split_part(source_file, '.csv', 1) AS period, count(*) AS n
      FROM day_raw WHERE partition_date IS NOT NULL GROUP BY 1, 2)
SELECT partition_date, list(period ORDER BY strptime(period, '%Y-%b')) AS periods, CAST(sum(n) AS BIGINT) AS n_rows
FROM p GROUP BY partition_date HAVING count(*) >= 2"""

PERIOD_LOAD_REPORT_SQL = f"""WITH {DAY_RAW_CTE},
p AS (SELECT *, split_part(source_file, '.csv', 1) AS period FROM day_raw)
SELECT period, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       count(*) FILTER (WHERE event_time IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE event_time IS NOT NULL AND strftime(event_time, '%Y-%b') <> period) AS n_other_month,
       count(DISTINCT partition_date) AS n_labels, min(partition_date) AS first_label, max(partition_date) AS last_label
FROM p GROUP BY period"""

NULL_PROFILE_SQL = """
WITH p AS (SELECT *, split_part(source_file, '.csv', 1) AS period FROM activity_raw)
SELECT period, column_name, n_rows, n_null FROM (
    SELECT period, count(*) AS n_rows,
           count(*) FILTER (WHERE event_time IS NULL) AS event_time,
           count(*) FILTER (WHERE event_type IS NULL) AS event_type,
           count(*) FILTER (WHERE product_id IS NULL) AS product_id,
           count(*) FILTER (WHERE category_id IS NULL) AS category_id,
           count(*) FILTER (WHERE category_code IS NULL) AS category_code,
           count(*) FILTER (WHERE brand IS NULL) AS brand,
           count(*) FILTER (WHERE price IS NULL) AS price,
           count(*) FILTER (WHERE user_id IS NULL) AS user_id,
           count(*) FILTER (WHERE user_session IS NULL) AS user_session
    FROM p GROUP BY period
) UNPIVOT (n_null FOR column_name IN (event_time, event_type, product_id, category_id, category_code, brand,
                                       price, user_id, user_session))"""

STORE_LABEL_CHECK_SQL = f"""WITH {STORE_CTE},
e AS (SELECT *, strftime(timezone('Asia/Seoul', CAST(event_time AS TIMESTAMPTZ)), '%Y-%m-%d') AS expected_label
      FROM store)
SELECT * FROM e WHERE partition_date IS DISTINCT FROM expected_label"""

_CHECKED_SOURCE = """source AS (
    SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
           partition_date
    FROM day_raw
    WHERE starts_with(source_file, '2019-Oct.csv/') OR starts_with(source_file, '2019-Nov.csv/')
       OR starts_with(source_file, '2019-Dec.csv/')
)"""

PARTITION_COUNT_RECONCILIATION_SQL = f"""WITH {DAY_RAW_CTE}, {_CHECKED_SOURCE},
both_sides AS (SELECT partition_date, 1 AS s, 0 AS t FROM source
               UNION ALL SELECT partition_date, 0, 1 FROM activity_store)
SELECT partition_date, CAST(sum(s) AS BIGINT) AS n_source, CAST(sum(t) AS BIGINT) AS n_stored,
       CAST(sum(t) - sum(s) AS BIGINT) AS diff
FROM both_sides GROUP BY partition_date"""

ROW_RECONCILIATION_SQL = f"""WITH {DAY_RAW_CTE}, {_CHECKED_SOURCE}, {STORE_CTE},
both_sides AS (SELECT *, 1 AS s, 0 AS t FROM source UNION ALL SELECT *, 0, 1 FROM store)
SELECT {STORE_COLS}, CAST(sum(s) AS BIGINT) AS n_source, CAST(sum(t) AS BIGINT) AS n_stored
FROM both_sides GROUP BY ALL HAVING sum(s) <> sum(t)"""

HOURLY_EVENT_COUNTS_SQL = f"""WITH {PARSED_RAW_CTE}
SELECT strftime(timezone('Asia/Seoul', CAST(event_time AS TIMESTAMPTZ)), '%Y-%m-%d-%H') AS partition_date,
       event_type, count(*) AS n_events
FROM parsed_raw GROUP BY ALL"""

PARTITION_SKEW_SQL = """
WITH u AS (SELECT partition_date, user_id, count(*) AS n FROM activity_store GROUP BY ALL),
t AS (SELECT partition_date, sum(n) AS n_rows,
             arg_min(user_id, struct_pack(neg := -n, uid := user_id)) FILTER (WHERE user_id IS NOT NULL) AS top_user_id,
             max(n) FILTER (WHERE user_id IS NOT NULL) AS top_user_rows
      FROM u GROUP BY partition_date)
SELECT partition_date, CAST(n_rows AS BIGINT) AS n_rows, top_user_id,
       CAST(coalesce(top_user_rows, 0) AS BIGINT) AS top_user_rows,
       coalesce(top_user_rows, 0) / n_rows AS top_share
FROM t"""

NEW_YORK_HOURLY_STORE_SQL = f"""WITH {STORE_CTE}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       strftime(timezone('America/New_York', CAST(event_time AS TIMESTAMPTZ)), '%Y-%m-%d-%H') AS partition_date
FROM store"""

SESSION_FUNNEL_SQL = """
WITH s AS (
    SELECT partition_date, user_session,
           max(CAST(event_type = 'view' AS INT)) AS v, max(CAST(event_type = 'cart' AS INT)) AS c,
           max(CAST(event_type = 'purchase' AS INT)) AS p
    FROM activity_store WHERE user_session IS NOT NULL GROUP BY ALL
)
SELECT partition_date, count(*) AS n_sessions, CAST(sum(coalesce(v, 0)) AS BIGINT) AS n_viewed,
       CAST(sum(coalesce(c, 0)) AS BIGINT) AS n_carted, CAST(sum(coalesce(p, 0)) AS BIGINT) AS n_purchased,
       CASE WHEN sum(coalesce(v, 0)) > 0 THEN sum(coalesce(p, 0)) / sum(coalesce(v, 0)) END AS purchase_rate
FROM s GROUP BY partition_date"""

CATEGORY_REVENUE_SQL = """
SELECT partition_date, split_part(category_code, '.', 1) AS top_category, count(*) AS n_purchases,
       CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) AS BIGINT) AS revenue_cents
FROM activity_store WHERE event_type = 'purchase' GROUP BY ALL"""

SESSIONS_ACROSS_DAYS_SQL = f"""WITH {DAY_RAW_CTE}
SELECT user_session, count(*) AS n_rows, count(DISTINCT partition_date) AS n_days,
       count(DISTINCT split_part(source_file, '.csv', 1)) AS n_periods,
       min(partition_date) AS first_label, max(partition_date) AS last_label
FROM day_raw WHERE user_session IS NOT NULL GROUP BY user_session
HAVING count(DISTINCT partition_date) >= 2 OR count(DISTINCT split_part(source_file, '.csv', 1)) >= 2"""

PRICE_CHANGES_SQL = f"""WITH {DAY_RAW_CTE}, {_CHECKED_SOURCE}, {STORE_CTE},
both_sides AS (SELECT event_time, user_id, product_id, event_type, user_session, partition_date, price, 1 AS s, 0 AS t
               FROM source
               UNION ALL
               SELECT event_time, user_id, product_id, event_type, user_session, partition_date, price, 0, 1 FROM store),
per_price AS (SELECT event_time, user_id, product_id, event_type, user_session, partition_date, price,
                     sum(s) AS s, sum(t) AS t FROM both_sides GROUP BY ALL)
SELECT event_time, user_id, product_id, event_type, user_session, partition_date,
       CAST(sum(s) AS BIGINT) AS n_source, CAST(sum(t) AS BIGINT) AS n_stored,
       min(price) FILTER (WHERE s > 0) AS source_min_price, max(price) FILTER (WHERE s > 0) AS source_max_price,
       min(price) FILTER (WHERE t > 0) AS stored_min_price, max(price) FILTER (WHERE t > 0) AS stored_max_price,
       count(*) FILTER (WHERE s > 0 AND t = 0) AS n_prices_only_source,
       count(*) FILTER (WHERE t > 0 AND s = 0) AS n_prices_only_stored
FROM per_price GROUP BY event_time, user_id, product_id, event_type, user_session, partition_date
HAVING sum(s) > 0 AND sum(t) > 0 AND (count(*) FILTER (WHERE s > 0 AND t = 0) > 0 OR count(*) FILTER (WHERE t > 0 AND s = 0) > 0)"""

CRAWLER_SHARE_SQL = """
WITH u AS (
    SELECT partition_date, user_id, count(*) AS n,
           count(*) FILTER (WHERE event_type IS DISTINCT FROM 'view') AS other
    FROM activity_store GROUP BY ALL
),
t AS (SELECT partition_date, sum(n) AS n_rows FROM u GROUP BY partition_date),
h AS (
    SELECT u.partition_date, count(*) AS n_heavy_users, sum(u.n) AS heavy_rows
    FROM u JOIN t ON u.partition_date IS NOT DISTINCT FROM t.partition_date
    WHERE u.user_id IS NOT NULL AND u.other = 0 AND u.n >= 0.05 * t.n_rows
    GROUP BY u.partition_date
)
SELECT t.partition_date, CAST(t.n_rows AS BIGINT) AS n_rows, CAST(coalesce(h.n_heavy_users, 0) AS BIGINT) AS n_heavy_users,
       CAST(coalesce(h.heavy_rows, 0) AS BIGINT) AS heavy_rows, coalesce(h.heavy_rows, 0) / t.n_rows AS heavy_share
FROM t LEFT JOIN h ON t.partition_date IS NOT DISTINCT FROM h.partition_date"""

SESSION_TABLE_SQL = f"""WITH {STORE_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_time, user_id, product_id, event_type, user_session
           ORDER BY category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST, price NULLS LAST) AS _rn FROM store)
SELECT user_session, min(user_id) AS user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS n_events, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT)) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS revenue_cents,
       strftime(min(event_time) + INTERVAL 9 HOUR, '%Y-%m-%d') AS partition_date
FROM ranked WHERE _rn = 1 AND user_session IS NOT NULL GROUP BY user_session"""

SESSION_PATHS_SQL = f"""WITH {STORE_CTE},
steps AS (SELECT DISTINCT user_session, event_time, event_type,
                 list_position(['view', 'cart', 'purchase'], event_type) AS _step
          FROM store WHERE event_type IN ('view', 'cart', 'purchase') AND user_session IS NOT NULL AND event_time IS NOT NULL),
marked AS (SELECT *, lag(event_type) OVER w AS _before FROM steps WINDOW w AS (PARTITION BY user_session ORDER BY event_time, _step)),
paths AS (SELECT user_session, strftime(min(event_time) + INTERVAL 9 HOUR, '%Y-%m-%d') AS partition_date,
                 string_agg(event_type, '>' ORDER BY event_time, _step) FILTER (WHERE event_type IS DISTINCT FROM _before) AS path
          FROM marked GROUP BY user_session),
counts AS (SELECT partition_date, path, count(*) AS n_sessions FROM paths GROUP BY ALL)
SELECT *, n_sessions / sum(n_sessions) OVER (PARTITION BY partition_date) AS share,
       row_number() OVER (PARTITION BY partition_date ORDER BY n_sessions DESC, path) AS path_rank FROM counts"""

ALSO_VIEWED_SQL = """
WITH seen AS (SELECT DISTINCT user_session, product_id FROM activity_store
              WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS n_sessions
          FROM seen a JOIN seen b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_sessions DESC, related_product_id) AS position
FROM pairs QUALIFY position <= 5"""

_LATEST = """(SELECT arg_min({0}, (CASE WHEN event_time IS NULL THEN 1 ELSE 0 END, -epoch_us(coalesce(event_time, TIMESTAMP '1970-01-01')), {0}))
  FROM store s WHERE s.product_id = p.product_id AND {0} IS NOT NULL) AS {0}"""
PRODUCT_CATALOG_SQL = f"""WITH {STORE_CTE},
p AS (SELECT product_id, min(event_time) AS first_seen, max(event_time) AS last_seen FROM store
      WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT *, {", ".join(_LATEST.format(c) for c in ("category_id", "category_code", "brand", "price"))} FROM p"""

WEEKLY_RETENTION_SQL = f"""WITH {STORE_CTE},
active AS (SELECT DISTINCT user_id, date_trunc('week', event_time + INTERVAL 9 HOUR)::DATE AS week FROM store
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
first_week AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS size FROM first_week GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_week, CAST((week - cohort) // 7 AS INT) AS weeks_later,
       count(*) AS n_users, count(*) / any_value(size) AS share
FROM active JOIN first_week USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, week"""

ABANDONED_CARTS_SQL = """
WITH e AS (SELECT * FROM activity_store WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, product_id, max(event_time) AS carted_at FROM e WHERE event_type = 'cart' GROUP BY ALL)
SELECT *, (SELECT min(price) FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
           AND e.event_type = 'cart' AND e.event_time = c.carted_at) AS price
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
                         AND e.event_type IN ('remove_from_cart', 'purchase') AND e.event_time >= c.carted_at)"""

# Purchases with a time, each event once.
PURCHASES_CTE = f"""{STORE_CTE},
purchases AS (SELECT *, split_part(category_code, '.', 1) AS category, event_time + INTERVAL 9 HOUR AS local_time FROM store
              WHERE event_type = 'purchase' AND event_time IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY event_time, user_id, product_id, event_type, user_session
              ORDER BY category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST, price NULLS LAST) = 1)"""

BEST_SELLERS_SQL = f"""WITH {PURCHASES_CTE},
counts AS (SELECT strftime(date_trunc('week', local_time), '%Y-%m-%d') AS week, category, product_id, count(*) AS n_purchases
           FROM purchases WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY week, category ORDER BY n_purchases DESC, product_id) AS position
FROM counts QUALIFY position <= 10"""

PRICE_HISTORY_SQL = f"""WITH {STORE_CTE},
instants AS (SELECT product_id, event_time, min(price) AS price FROM store
             WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
starts AS (SELECT * FROM instants
           QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time))
SELECT product_id, price, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to FROM starts"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {PURCHASES_CTE},
b AS (SELECT user_id, max(event_time) AS last_purchase, count(*) AS n_purchases,
             CAST(coalesce(sum(CASE WHEN NOT isnan(price) THEN CAST(round(price * 100) AS BIGINT) END), 0) AS BIGINT) AS revenue_cents
      FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER () AS monetary FROM b"""

DEMAND_FORECAST_SQL = f"""WITH {PURCHASES_CTE},
sold AS (SELECT category, DATE '2019-12-15' - CAST(local_time AS DATE) AS age FROM purchases),
categories AS (SELECT DISTINCT category FROM sold WHERE age > 0),
weeks AS (SELECT c.category, w, count(s.age) AS n FROM categories c CROSS JOIN range(8) r(w)
          LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.age BETWEEN 7 * w + 1 AND 7 * w + 7 GROUP BY ALL),
levels AS (SELECT category, median(n) / 7 AS level, sum(n) AS total FROM weeks GROUP BY category)
SELECT l.category, strftime(DATE '2019-12-15' + CAST(ahead AS INT), '%Y-%m-%d') AS forecast_date,
       level * CASE WHEN total > 0 THEN 0.5 + 3.5 * (SELECT count(*) FROM sold s WHERE s.category IS NOT DISTINCT FROM l.category
           AND s.age BETWEEN 1 AND 56 AND (s.age + ahead) % 7 = 0) / total ELSE 1 END AS n_purchases
FROM levels l CROSS JOIN range(14) r(ahead)"""

# Query name -> reference SQL, for the queries of activity_lake.queries.
BY_QUERY = {
    "parse_event_time": PARSE_EVENT_TIME_SQL,
    "with_local_time": WITH_LOCAL_TIME_SQL,
    "with_partition_year": SEOUL_YEAR_LABELS_SQL,
    "with_partition_month": SEOUL_MONTH_LABELS_SQL,
    "with_partition_day": SEOUL_DAY_LABELS_SQL,
    "with_partition_hour": SEOUL_HOUR_LABELS_SQL,
    "with_partition_minute": SEOUL_MINUTE_LABELS_SQL,
    "with_partition_second": SEOUL_SECOND_LABELS_SQL,
    "with_partition_hour_new_york": NEW_YORK_HOUR_LABELS_SQL,
    "filter_partitions": FILTERED_DAYS_SQL,
    "touched_partitions": DECEMBER_LABELS_SQL,
    "deduplicate": DEDUPLICATED_ROWS_SQL,
    "partition_presence": PARTITION_PRESENCE_SQL,
    "union_batches": UNION_BATCHES_SQL,
    "merge_preview": MERGE_PREVIEW_SQL,
    "current_load_status": CURRENT_LOAD_STATUS_SQL,
    "failed_loads": FAILED_LOADS_SQL,
    "exclude_loaded": PERIODS_TO_LOAD_SQL,
    "select_period_files": PERIOD_FILES_SQL,
    "missing_periods": MISSING_PERIODS_SQL,
    "check_file_headers": FILE_HEADER_CHECK_SQL,
    "quarantine_bad_rows": QUARANTINED_ROWS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "late_rows": LATE_ROWS_SQL,
    "shared_partitions": SHARED_PARTITIONS_SQL,
    "period_load_report": PERIOD_LOAD_REPORT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "check_store_labels": STORE_LABEL_CHECK_SQL,
    "reconcile_partition_counts": PARTITION_COUNT_RECONCILIATION_SQL,
    "reconcile_store_rows": ROW_RECONCILIATION_SQL,
    "hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
    "partition_skew": PARTITION_SKEW_SQL,
    "relabel_store": NEW_YORK_HOURLY_STORE_SQL,
    "funnel_by_day": SESSION_FUNNEL_SQL,
    "category_daily_revenue": CATEGORY_REVENUE_SQL,
    "sessions_across_days": SESSIONS_ACROSS_DAYS_SQL,
    "price_changes": PRICE_CHANGES_SQL,
    "crawler_share_by_day": CRAWLER_SHARE_SQL,
    "build_session_table": SESSION_TABLE_SQL,
    "session_paths": SESSION_PATHS_SQL,
    "also_viewed": ALSO_VIEWED_SQL,
    "product_catalog": PRODUCT_CATALOG_SQL,
    "weekly_retention": WEEKLY_RETENTION_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "best_sellers": BEST_SELLERS_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "forecast_demand": DEMAND_FORECAST_SQL,
}
