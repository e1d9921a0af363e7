"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a whole query over the raw tables registered as views under
their names (``user_visit_action``, ``user_info``, ``city_info``,
``product_info``, ``ads_log``, ``ad_blacklist``), with the jobs' default
parameters. Tests run them in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

# Shared CTEs -----------------------------------------------------------------

# One row per action id; copies are exact, so any row will do.
ACTIONS = "actions AS (SELECT DISTINCT ON (action_id) * FROM user_visit_action)"

# Whole-number items of a comma-joined id list, trimmed, in order.
ITEMS = (
    "list_transform(list_filter(list_transform(string_split({col}, ','), "
    "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: regexp_full_match(x, '[0-9]+')), "
    "lambda x: TRY_CAST(x AS BIGINT))"
)

KIND = (
    "CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order' "
    "WHEN pay_category_ids IS NOT NULL THEN 'pay' END"
)

# Actions in the date range of known users aged 20 to 50.
FILTERED = f"""{ACTIONS},
filtered AS (
  SELECT a.* FROM actions a
  WHERE regexp_full_match(a.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(a.date AS DATE) BETWEEN DATE '2026-04-07' AND DATE '2026-04-11'
    AND EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = a.user_id AND u.age BETWEEN 20 AND 50)
)"""


def _category_items(source: str) -> str:
    return f"""kinds AS (SELECT *, {KIND} AS kind FROM {source}),
cat_items AS (
  SELECT action_id, kind, click_category_id AS category_id FROM kinds WHERE kind = 'click'
  UNION ALL
  SELECT action_id, kind, unnest({ITEMS.format(col="order_category_ids")}) FROM kinds WHERE kind = 'order'
  UNION ALL
  SELECT action_id, kind, unnest({ITEMS.format(col="pay_category_ids")}) FROM kinds WHERE kind = 'pay'
),
cat_counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM cat_items WHERE category_id IS NOT NULL GROUP BY category_id
)"""


def _percent(ratio: str) -> str:
    return f"regexp_replace(printf('%.2f', ({ratio}) * 100), '^0', '') || '%'"


# Batch reports -----------------------------------------------------------------

FILTERED_ACTION_IDS = f"""WITH {FILTERED}
SELECT action_id FROM filtered"""

TOP_CATEGORIES = f"""WITH {FILTERED}, {_category_items("filtered")}
SELECT category_id, click_count, order_count, pay_count FROM cat_counts
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10"""

TOP_CATEGORY_SESSIONS = f"""WITH {FILTERED}, {_category_items("filtered")},
top AS (SELECT category_id FROM cat_counts
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
per AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count
        FROM filtered WHERE click_category_id <> -1 AND click_category_id IN (SELECT category_id FROM top)
        GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
           FROM per)
SELECT category_id, session_id, click_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

PAGE_CONVERSION = f"""WITH {FILTERED},
seq AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id
          ORDER BY CAST(action_time AS TIMESTAMP), action_id) AS next_page FROM filtered),
steps AS (SELECT * FROM (VALUES ('1-2', 1, 2), ('2-3', 2, 3), ('3-4', 3, 4), ('4-5', 4, 5), ('5-6', 5, 6),
          ('6-7', 6, 7)) t(step, from_page, to_page)),
agg AS (SELECT step, from_page, to_page, count(*) FILTER (WHERE next_page = to_page) AS jump_count,
               count(*) AS visit_count
        FROM seq JOIN steps ON seq.page_id = steps.from_page GROUP BY 1, 2, 3)
SELECT step, CAST(from_page AS BIGINT) AS from_page, CAST(to_page AS BIGINT) AS to_page, jump_count, visit_count,
       jump_count / visit_count AS rate, {_percent("jump_count / visit_count")} AS rate_text
FROM agg WHERE jump_count > 0"""

_PRODUCT_CITY = f"""{ACTIONS},
clicks AS (SELECT c.area, c.city_name, a.click_product_id AS product_id
           FROM actions a JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id > -1),
per_city AS (SELECT area, product_id, city_name, count(*) AS n FROM clicks GROUP BY 1, 2, 3),
ordered AS (SELECT *, row_number() OVER (PARTITION BY area, product_id ORDER BY n DESC, city_name) AS pos,
                   sum(n) OVER (PARTITION BY area, product_id) AS total FROM per_city),
remarks AS (
  SELECT area, product_id, max(total) AS click_count,
         string_agg(city_name || ':' || {_percent("n / total")}, ',' ORDER BY pos) FILTER (WHERE pos <= 2)
           || ',其他:' || {_percent("(max(total) - sum(n) FILTER (WHERE pos <= 2)) / max(total)")} AS remark
  FROM ordered GROUP BY 1, 2
)"""

AREA_PRODUCT_CITY_REMARK = f"""WITH {_PRODUCT_CITY}
SELECT area, product_id, click_count, remark FROM remarks"""

TOP_AREA_PRODUCTS = f"""WITH {_PRODUCT_CITY},
ranked AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank FROM remarks)
SELECT r.area, r.product_id, p.product_name, r.click_count, CAST(r.rank AS INTEGER) AS rank, r.remark
FROM ranked r JOIN product_info p ON r.product_id = p.product_id WHERE r.rank <= 3"""

AREA_PRODUCT_COUNTS = f"""WITH {ACTIONS}
SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count
FROM actions a JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id > -1 GROUP BY 1, 2"""

CATEGORY_ACTION_COUNTS = f"""WITH {ACTIONS}, {_category_items("actions")}
SELECT category_id, click_count, order_count, pay_count FROM cat_counts"""

CATEGORY_SESSION_COUNTS = f"""WITH {ACTIONS}
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM actions WHERE click_category_id <> -1 GROUP BY 1, 2"""

PAGE_VISIT_COUNTS = f"""WITH {ACTIONS}
SELECT page_id, count(*) AS visit_count FROM actions GROUP BY 1"""

PAGE_JUMP_COUNTS = f"""WITH {ACTIONS},
seq AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id
          ORDER BY CAST(action_time AS TIMESTAMP), action_id) AS next_page FROM actions)
SELECT page_id AS from_page, next_page AS to_page, count(*) AS jump_count
FROM seq WHERE next_page IS NOT NULL GROUP BY 1, 2"""

SESSION_NEXT_PAGE = f"""WITH {ACTIONS}
SELECT action_id, session_id, page_id,
       CAST(row_number() OVER w AS INTEGER) AS seq, lead(page_id) OVER w AS next_page_id
FROM actions WINDOW w AS (PARTITION BY session_id ORDER BY CAST(action_time AS TIMESTAMP), action_id)"""

CLASSIFY_ACTIONS = f"""WITH {ACTIONS}
SELECT action_id, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
  WHEN pay_category_ids IS NOT NULL THEN 'pay' WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'none' END AS kind
FROM actions"""

_JUNK = (
    "(({col} IS NOT NULL AND {col} <> '') AND len(list_filter(string_split({col}, ','), "
    "lambda x: NOT regexp_full_match(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '[0-9]+'))) > 0)"
)

ACTION_REJECTS = f"""WITH {ACTIONS},
r AS (SELECT action_id, CASE
  WHEN NOT regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(date AS DATE) IS NULL THEN 'bad_date'
  WHEN NOT regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       OR TRY_CAST(action_time AS TIMESTAMP) IS NULL THEN 'bad_time'
  WHEN {_JUNK.format(col="order_category_ids")} OR {_JUNK.format(col="order_product_ids")}
       OR {_JUNK.format(col="pay_category_ids")} OR {_JUNK.format(col="pay_product_ids")} THEN 'bad_list_item'
  WHEN CAST(date AS DATE) <> CAST(CAST(action_time AS TIMESTAMP) AS DATE) THEN 'late'
  END AS reason FROM actions)
SELECT action_id, reason FROM r WHERE reason IS NOT NULL"""

LATE_ACTIONS = f"""WITH {ACTIONS}
SELECT action_id, CAST(date AS DATE) AS date, CAST(CAST(action_time AS TIMESTAMP) AS DATE) AS action_day,
       CAST(CAST(date AS DATE) - CAST(CAST(action_time AS TIMESTAMP) AS DATE) AS INTEGER) AS days_late
FROM actions WHERE CAST(date AS DATE) <> CAST(CAST(action_time AS TIMESTAMP) AS DATE)"""

ORPHAN_ACTIONS = f"""WITH {ACTIONS},
r AS (SELECT action_id, user_id, city_id, CASE
  WHEN user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL) THEN 'unknown_user'
  WHEN city_id IS NULL THEN 'null_city'
  WHEN city_id NOT IN (SELECT city_id FROM city_info) THEN 'unknown_city' END AS reason FROM actions)
SELECT * FROM r WHERE reason IS NOT NULL"""

UNKNOWN_PRODUCT_CLICKS = f"""WITH {ACTIONS}
SELECT click_product_id AS product_id, count(*) AS click_count, count(DISTINCT session_id) AS sessions
FROM actions WHERE click_product_id > -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)
GROUP BY 1"""

REPEATED_ACTIONS = """SELECT action_id, count(*) AS copies,
  count(DISTINCT (date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
    click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id)) = 1
    AS identical
FROM user_visit_action GROUP BY 1 HAVING count(*) > 1"""

SESSION_SUMMARY = f"""WITH {ACTIONS},
k AS (SELECT *, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
  WHEN pay_category_ids IS NOT NULL THEN 'pay' WHEN search_keyword IS NOT NULL THEN 'search' END AS kind,
  CAST(action_time AS TIMESTAMP) AS t FROM actions)
SELECT session_id, min(user_id) AS user_id, min(t) AS start_time, max(t) AS end_time,
  CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_s, count(*) AS actions,
  count(*) FILTER (WHERE kind = 'search') AS searches, count(*) FILTER (WHERE kind = 'click') AS clicks,
  count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
  count(DISTINCT page_id) AS distinct_pages
FROM k GROUP BY 1"""

TOP_PAGE_PATHS = f"""WITH {ACTIONS},
seq AS (SELECT page_id AS p1, lead(page_id, 1) OVER w AS p2, lead(page_id, 2) OVER w AS p3 FROM actions
        WINDOW w AS (PARTITION BY session_id ORDER BY CAST(action_time AS TIMESTAMP), action_id)),
c AS (SELECT p1, p2, p3, count(*) AS paths FROM seq WHERE p3 IS NOT NULL GROUP BY 1, 2, 3)
SELECT p1, p2, p3, paths, CAST(row_number() OVER (ORDER BY paths DESC, p1, p2, p3) AS INTEGER) AS rank
FROM c ORDER BY paths DESC, p1, p2, p3 LIMIT 20"""

# Ad clicks -------------------------------------------------------------------------

# One row per queue record, split into trimmed fields.
_RECORDS = """records AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM ads_log),
fields AS (SELECT *, string_split(value, ',') AS parts FROM records),
checked AS (SELECT *, list_transform(parts, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f,
  CASE WHEN len(parts) < 5 THEN 'short'
       WHEN NOT regexp_full_match(regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g'), '[0-9]{1,18}') THEN 'bad_time'
       WHEN list_contains(list_transform(parts[2:5], lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), '')
            THEN 'empty_field' END AS reason FROM fields),
clicks AS (SELECT kafka_partition, kafka_offset, arrival_ts,
  make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS ts,
  CAST(make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS DATE) AS day,
  f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id,
  CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS batch
  FROM checked WHERE reason IS NULL)"""

PARSE_AD_LOG = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset, arrival_ts, ts, day, area, city, user_id, ad_id FROM clicks"""

AD_LOG_REJECTS = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset, value, reason FROM checked WHERE reason IS NOT NULL"""

USER_AD_COUNTS = f"""WITH {_RECORDS}
SELECT user_id, day, ad_id, count(*) AS click_count FROM clicks GROUP BY 1, 2, 3"""

AD_BLACKLIST_USERS = f"""WITH {_RECORDS}
SELECT user_id FROM clicks GROUP BY user_id, day, ad_id HAVING count(*) >= 100
UNION SELECT user_id FROM ad_blacklist"""

# Admitted clicks: a user is banned from the batch after the first arrival
# second at which a running (day, ad) count reaches 100.
_ADMITTED = f"""{_RECORDS},
per AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM clicks GROUP BY 1, 2, 3, 4),
run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch) AS running FROM per),
bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE running >= 100 GROUP BY 1),
admitted AS (SELECT c.* FROM clicks c LEFT JOIN bans b ON c.user_id = b.user_id
  WHERE c.user_id NOT IN (SELECT user_id FROM ad_blacklist) AND (b.ban_batch IS NULL OR c.batch <= b.ban_batch))"""

ADMITTED_AD_CLICKS = f"""WITH {_ADMITTED}
SELECT kafka_partition, kafka_offset, ts, day, area, city, user_id, ad_id FROM admitted"""

DAILY_AD_COUNTS = f"""WITH {_ADMITTED}
SELECT day, area, city, ad_id, count(*) AS click_count FROM admitted GROUP BY 1, 2, 3, 4"""

AREA_AD_COUNTS = f"""WITH {_ADMITTED}
SELECT day, area, ad_id, count(*) AS click_count FROM admitted GROUP BY 1, 2, 3"""

TOP_AREA_ADS = f"""WITH {_ADMITTED},
a AS (SELECT day, area, ad_id, count(*) AS click_count FROM admitted GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id) AS rank FROM a)
SELECT day, area, ad_id, click_count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3"""

PUBLISH_DAILY_TOP_ADS = f"""WITH {_ADMITTED},
a AS (SELECT day, area, ad_id, count(*) AS click_count FROM admitted GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id) AS rank FROM a)
SELECT day, area, '[' || string_agg('{{' || to_json(ad_id) || ':' || click_count || '}}', ',' ORDER BY rank) || ']'
  AS top_ads_json
FROM r WHERE rank <= 3 GROUP BY 1, 2"""

EXCLUDE_BLACKLISTED = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset, user_id, ad_id, day FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)"""

EXPORT_AD_LOG = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset,
  CAST(epoch_ms(ts) AS VARCHAR) || ',' || area || ',' || city || ',' || user_id || ',' || ad_id AS line
FROM clicks"""

CITY_AREA_MISMATCH = f"""WITH {_RECORDS}
SELECT city, area, count(*) AS click_count FROM clicks c
WHERE city IN (SELECT city_name FROM city_info)
  AND NOT EXISTS (SELECT 1 FROM city_info i WHERE i.city_name = c.city AND i.area = c.area)
GROUP BY 1, 2"""


# More action reports -------------------------------------------------------------

DAILY_CATEGORY_COUNTS = f"""WITH {ACTIONS},
dated AS (SELECT *, CAST(CAST(action_time AS TIMESTAMP) AS DATE) AS day FROM actions),
{_category_items("dated").replace("SELECT action_id, kind,", "SELECT action_id, day, kind,").replace(
    "SELECT category_id,", "SELECT day, category_id,").replace("GROUP BY category_id", "GROUP BY day, category_id")}
SELECT day, category_id, click_count, order_count, pay_count FROM cat_counts"""

CATEGORY_FUNNEL_RATES = f"""WITH {ACTIONS}, {_category_items("actions")}
SELECT category_id, click_count, order_count, pay_count,
  CASE WHEN click_count > 0 THEN order_count / click_count END AS order_per_click,
  CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_per_order
FROM cat_counts"""

TOP_CATEGORIES_PER_AREA = f"""WITH {ACTIONS},
located AS (SELECT a.*, c.area FROM actions a JOIN city_info c ON a.city_id = c.city_id),
{_category_items("located").replace("SELECT action_id, kind,", "SELECT action_id, area, kind,").replace(
    "SELECT category_id,", "SELECT area, category_id,").replace("GROUP BY category_id", "GROUP BY area, category_id")},
ranked AS (SELECT *, row_number() OVER (PARTITION BY area
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank FROM cat_counts)
SELECT area, category_id, click_count, order_count, pay_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10"""

ACTION_CATEGORY_FACTS = f"""WITH {ACTIONS},
kinds AS (SELECT *, {KIND} AS kind FROM actions),
lists AS (
  SELECT action_id, kind, date, session_id, [click_category_id] AS cats FROM kinds WHERE kind = 'click'
  UNION ALL SELECT action_id, kind, date, session_id, {ITEMS.format(col="order_category_ids")} FROM kinds
    WHERE kind = 'order'
  UNION ALL SELECT action_id, kind, date, session_id, {ITEMS.format(col="pay_category_ids")} FROM kinds
    WHERE kind = 'pay'),
items AS (SELECT action_id, kind, date, session_id, unnest(cats) AS category_id,
  unnest(range(1, len(cats) + 1)) AS item_pos FROM lists)
SELECT action_id, CAST(item_pos AS INTEGER) AS item_pos, kind, category_id, date, session_id FROM items"""

HOURLY_AREA_TRAFFIC = f"""WITH {ACTIONS}
SELECT c.area, date_trunc('hour', CAST(a.action_time AS TIMESTAMP)) AS hour, count(*) AS actions,
  count(DISTINCT a.session_id) AS sessions
FROM actions a JOIN city_info c ON a.city_id = c.city_id GROUP BY 1, 2"""

TOP_SEARCH_KEYWORDS = f"""WITH {ACTIONS},
s AS (SELECT c.area, lower(regexp_replace(a.search_keyword, '^\\s+|\\s+$', '', 'g')) AS keyword
      FROM actions a JOIN city_info c ON a.city_id = c.city_id WHERE a.search_keyword IS NOT NULL),
counts AS (SELECT area, keyword, count(*) AS searches FROM s WHERE keyword <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY searches DESC, keyword) AS rank FROM counts)
SELECT area, keyword, searches, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

USER_ACTIVITY_PROFILE = f"""WITH {ACTIONS},
k AS (SELECT *, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
  WHEN pay_category_ids IS NOT NULL THEN 'pay' WHEN search_keyword IS NOT NULL THEN 'search' END AS kind,
  CAST(action_time AS TIMESTAMP) AS t FROM actions),
fav AS (SELECT user_id, click_category_id AS top_category, row_number() OVER (PARTITION BY user_id
  ORDER BY count(*) DESC, click_category_id) AS r FROM k WHERE kind = 'click' GROUP BY user_id, click_category_id)
SELECT k.user_id, count(DISTINCT session_id) AS sessions, count(*) AS actions,
  count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
  count(*) FILTER (WHERE kind = 'pay') AS pays, count(*) FILTER (WHERE kind = 'search') AS searches,
  min(t) AS first_seen, max(t) AS last_seen, any_value(fav.top_category) AS top_category
FROM k LEFT JOIN fav ON k.user_id = fav.user_id AND fav.r = 1 GROUP BY k.user_id"""

HEAVY_USERS_PER_DAY = f"""WITH {ACTIONS},
d AS (SELECT *, CAST(CAST(action_time AS TIMESTAMP) AS DATE) AS day FROM actions),
per AS (SELECT day, user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions FROM d GROUP BY 1, 2),
tot AS (SELECT day, count(*) AS n FROM d GROUP BY 1),
ranked AS (SELECT per.*, actions / n AS share,
  row_number() OVER (PARTITION BY per.day ORDER BY actions DESC, user_id) AS rank FROM per JOIN tot USING (day))
SELECT day, user_id, actions, sessions, share, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

USER_RETENTION = f"""WITH {ACTIONS},
active AS (SELECT DISTINCT user_id, CAST(CAST(action_time AS TIMESTAMP) AS DATE) AS day FROM actions),
firsts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY 1),
ks AS (SELECT unnest(range(0, 7)) AS k),
back AS (SELECT f.cohort_day, CAST(a.day - f.cohort_day AS INTEGER) AS k, count(*) AS retained
         FROM firsts f JOIN active a USING (user_id) GROUP BY 1, 2)
SELECT s.cohort_day, CAST(ks.k AS INTEGER) AS k, s.cohort_size, coalesce(b.retained, 0) AS retained,
  coalesce(b.retained, 0) / s.cohort_size AS rate
FROM sizes s CROSS JOIN ks LEFT JOIN back b ON b.cohort_day = s.cohort_day AND b.k = ks.k"""

NEXT_PAGE_PROBABILITIES = f"""WITH {ACTIONS},
seq AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id
          ORDER BY CAST(action_time AS TIMESTAMP), action_id) AS next_page FROM actions),
j AS (SELECT page_id AS from_page, next_page AS to_page, count(*) AS jump_count
      FROM seq WHERE next_page IS NOT NULL GROUP BY 1, 2)
SELECT from_page, to_page, jump_count, jump_count / sum(jump_count) OVER (PARTITION BY from_page) AS probability
FROM j"""

PAGE_CONVERSION_BY_DAY = f"""WITH {ACTIONS},
seq AS (SELECT date, page_id, lead(page_id) OVER (PARTITION BY date, session_id
          ORDER BY CAST(action_time AS TIMESTAMP), action_id) AS next_page FROM actions),
steps AS (SELECT * FROM (VALUES ('1-2', 1, 2), ('2-3', 2, 3), ('3-4', 3, 4), ('4-5', 4, 5), ('5-6', 5, 6),
          ('6-7', 6, 7)) t(step, from_page, to_page)),
agg AS (SELECT date, step, from_page, to_page, count(*) FILTER (WHERE next_page = to_page) AS jump_count,
               count(*) AS visit_count
        FROM seq JOIN steps ON seq.page_id = steps.from_page GROUP BY 1, 2, 3, 4)
SELECT date, step, CAST(from_page AS BIGINT) AS from_page, CAST(to_page AS BIGINT) AS to_page, jump_count,
  visit_count, jump_count / visit_count AS rate
FROM agg WHERE jump_count > 0"""

FILTER_ACTIONS_BY_ATTRIBUTES = f"""WITH {ACTIONS}
SELECT action_id FROM actions a
WHERE EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = a.user_id
        AND lower(regexp_replace(u.professional, '^\\s+|\\s+$', '', 'g')) IN ('engineer', 'teacher')
        AND lower(regexp_replace(u.gender, '^\\s+|\\s+$', '', 'g')) = 'female')
  AND a.city_id IN (1, 2, 3, 4, 5)
  AND (a.click_category_id IN (1, 2, 3)
       OR list_has_any(coalesce({ITEMS.format(col="a.order_category_ids")}, []), [1, 2, 3])
       OR list_has_any(coalesce({ITEMS.format(col="a.pay_category_ids")}, []), [1, 2, 3]))"""

DEMOGRAPHIC_CATEGORY_CLICKS = f"""WITH {ACTIONS},
prof AS (SELECT user_id, gender, age FROM (SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY username, name, gender NULLS FIRST, age NULLS FIRST) AS r FROM user_info) WHERE r = 1),
c AS (SELECT a.user_id, a.click_category_id AS category_id,
  CASE WHEN lower(trim(p.gender)) IN ('male', 'm') THEN 'male' WHEN lower(trim(p.gender)) IN ('female', 'f')
       THEN 'female' ELSE 'unknown' END AS gender,
  CASE WHEN p.age IS NULL THEN 'unknown' WHEN p.age < 20 THEN '<20' WHEN p.age < 30 THEN '20-29'
       WHEN p.age < 40 THEN '30-39' WHEN p.age < 50 THEN '40-49' WHEN p.age < 60 THEN '50-59' ELSE '60+' END
    AS age_band
  FROM actions a LEFT JOIN prof p ON a.user_id = p.user_id WHERE a.click_category_id <> -1)
SELECT gender, age_band, category_id, count(*) AS click_count, count(DISTINCT user_id) AS users
FROM c GROUP BY 1, 2, 3"""

FREQUENT_CATEGORY_PAIRS = f"""WITH {ACTIONS},
sets AS (SELECT action_id, list_sort(list_distinct({ITEMS.format(col="order_category_ids")})) AS cats
         FROM actions WHERE click_category_id = -1 AND order_category_ids IS NOT NULL),
nonempty AS (SELECT * FROM sets WHERE len(cats) > 0),
n AS (SELECT count(*) AS n FROM nonempty),
singles AS (SELECT unnest(cats) AS cat, count(*) AS support FROM nonempty GROUP BY 1),
pairs AS (SELECT a.cat AS cat_a, b.cat AS cat_b, count(*) AS orders
          FROM (SELECT action_id, unnest(cats) AS cat FROM nonempty) a
          JOIN (SELECT action_id, unnest(cats) AS cat FROM nonempty) b
            ON a.action_id = b.action_id AND a.cat < b.cat
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.cat_a, p.cat_b, p.orders, p.orders * n.n / (sa.support * sb.support) AS lift
FROM pairs p JOIN singles sa ON sa.cat = p.cat_a JOIN singles sb ON sb.cat = p.cat_b CROSS JOIN n"""

SESSION_FUNNEL = f"""WITH RECURSIVE {ACTIONS},
flow AS (SELECT * FROM (VALUES (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)) t(step, page_id)),
acts AS (SELECT session_id, page_id, CAST(action_time AS TIMESTAMP) AS t, action_id FROM actions),
reach(step, session_id, t, action_id) AS (
  SELECT 1, session_id, arg_min(t, (t, action_id)), arg_min(action_id, (t, action_id))
  FROM acts WHERE page_id = 1 GROUP BY session_id
  UNION ALL
  SELECT r.step + 1, r.session_id, arg_min(a.t, (a.t, a.action_id)), arg_min(a.action_id, (a.t, a.action_id))
  FROM reach r JOIN flow f ON f.step = r.step + 1
  JOIN acts a ON a.session_id = r.session_id AND a.page_id = f.page_id AND (a.t, a.action_id) > (r.t, r.action_id)
  GROUP BY r.step, r.session_id),
counts AS (SELECT f.step, f.page_id, count(r.session_id) AS sessions_reached
           FROM flow f LEFT JOIN reach r ON r.step = f.step GROUP BY 1, 2)
SELECT CAST(step AS INTEGER) AS step, CAST(page_id AS BIGINT) AS page_id, sessions_reached,
  CASE WHEN lag(sessions_reached) OVER (ORDER BY step) > 0
       THEN sessions_reached / lag(sessions_reached) OVER (ORDER BY step) END AS rate_from_previous
FROM counts"""

# More ad reports -------------------------------------------------------------------

BAN_EVENTS = f"""WITH {_RECORDS},
per AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM clicks GROUP BY 1, 2, 3, 4),
run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch) AS running FROM per),
hit AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch, day, ad_id) AS r FROM run
        WHERE running >= 100)
SELECT user_id, make_timestamp(batch * 1000000) AS ban_second, day, ad_id, CAST(running AS BIGINT) AS count
FROM hit WHERE r = 1"""

BANNED_USER_DROPPED_CLICKS = f"""WITH {_ADMITTED}
SELECT c.user_id,
  count(*) - count(a.kafka_offset) AS dropped_clicks, count(a.kafka_offset) AS admitted_clicks,
  c.user_id IN (SELECT user_id FROM ad_blacklist) AS prior
FROM clicks c LEFT JOIN admitted a ON a.kafka_partition = c.kafka_partition AND a.kafka_offset = c.kafka_offset
GROUP BY c.user_id HAVING count(*) - count(a.kafka_offset) > 0"""

AREA_AD_SHARE = f"""WITH {_ADMITTED},
a AS (SELECT day, area, ad_id, count(*) AS click_count FROM admitted GROUP BY 1, 2, 3)
SELECT day, area, ad_id, click_count, sum(click_count) OVER (PARTITION BY day, area) AS area_clicks,
  click_count / sum(click_count) OVER (PARTITION BY day, area) AS share FROM a"""

AD_CLICKS_BY_LOCAL_DAY = f"""WITH {_RECORDS}
SELECT CAST(ts + INTERVAL 8 HOUR AS DATE) AS day, area, city, ad_id, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3, 4"""

DEDUPE_AD_CLICKS = f"""WITH {_RECORDS},
valid AS (SELECT c.*, r.value FROM clicks c JOIN records r USING (kafka_partition, kafka_offset)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival_ts, kafka_partition, kafka_offset) AS r,
  count(*) OVER (PARTITION BY value) - 1 AS dropped FROM valid)
SELECT kafka_partition, kafka_offset, arrival_ts, ts, day, area, city, user_id, ad_id, dropped FROM ranked
WHERE r = 1"""

LATE_AD_CLICKS = f"""WITH {_RECORDS}
SELECT kafka_partition, kafka_offset, ts, arrival_ts, day, epoch_ms(arrival_ts) - epoch_ms(ts) AS lateness_ms,
  CAST(timezone('UTC', arrival_ts) AS DATE) > day AS crosses_day
FROM clicks WHERE epoch_ms(arrival_ts) - epoch_ms(ts) >= 60000"""

MERGE_BLACKLIST = f"""WITH {_RECORDS},
found AS (SELECT DISTINCT user_id FROM clicks GROUP BY user_id, day, ad_id HAVING count(*) >= 100)
SELECT user_id, user_id NOT IN (SELECT user_id FROM ad_blacklist) AS is_new
FROM (SELECT user_id FROM found UNION SELECT user_id FROM ad_blacklist)"""

DAILY_TOP_ADS_MAP = f"""WITH {_ADMITTED},
a AS (SELECT day, area, ad_id, count(*) AS click_count FROM admitted GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id) AS rank FROM a),
p AS (SELECT day, area, '[' || string_agg('{{' || to_json(ad_id) || ':' || click_count || '}}', ',' ORDER BY rank)
  || ']' AS top_ads_json FROM r WHERE rank <= 3 GROUP BY 1, 2)
SELECT day, map_from_entries(list((area, top_ads_json))) AS top_ads FROM p GROUP BY 1"""

SPLIT_WORDS = """SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY 1"""

_SLIDING = """make_timestamp((CAST(floor(epoch_us({t}) / 1000000) AS BIGINT) - o) * 1000000)"""

SLIDING_WINDOW_WORDS = f"""WITH w AS (SELECT {_SLIDING.format(t="arrival_ts")} AS window_start, word
  FROM (SELECT arrival_ts, unnest(string_split(line, ' ')) AS word FROM text_lines), range(0, 3) t(o)
  WHERE word <> '')
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, word, count(*) AS occurrences
FROM w GROUP BY 1, 2, 3"""

SLIDING_AD_CLICK_COUNTS = f"""WITH {_RECORDS},
w AS (SELECT {_SLIDING.format(t="arrival_ts")} AS window_start, ad_id FROM clicks, range(0, 3) t(o))
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, ad_id, count(*) AS click_count
FROM w GROUP BY 1, 2, 3"""

WINDOWED_AD_COUNTS_WATERMARK = f"""WITH {_RECORDS},
per AS (SELECT batch, max(epoch_ms(ts)) AS mx FROM clicks GROUP BY 1),
marks AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000
  AS wm FROM per),
w AS (SELECT date_trunc('day', ts) AS window_start, ad_id, batch FROM clicks)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, ad_id, count(*) AS click_count
FROM w JOIN marks USING (batch)
WHERE wm IS NULL OR epoch_ms(window_start + INTERVAL 1 DAY) > wm GROUP BY 1, 2, 3"""


# Typed actions --------------------------------------------------------------------

_TYPED = f"""action_id, CAST(date AS DATE) AS date, user_id, session_id, page_id,
  CAST(action_time AS TIMESTAMP) AS action_time, search_keyword,
  CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
  CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
  {ITEMS.format(col="order_category_ids")} AS order_category_ids,
  {ITEMS.format(col="order_product_ids")} AS order_product_ids,
  {ITEMS.format(col="pay_category_ids")} AS pay_category_ids,
  {ITEMS.format(col="pay_product_ids")} AS pay_product_ids, city_id"""

FILTER_ACTIONS = f"""WITH {FILTERED}
SELECT {_TYPED} FROM filtered"""

LOAD_USER_ACTIONS = f"""WITH {ACTIONS}
SELECT {_TYPED} FROM actions
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
  AND regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL"""


# Jobs that publish tables ---------------------------------------------------------

RUN_BATCH_REPORTS = f"""SELECT 'category_top10' AS table_name, count(*) AS row_count FROM ({TOP_CATEGORIES})
UNION ALL SELECT 'category_top10_session_count', count(*) FROM ({TOP_CATEGORY_SESSIONS})
UNION ALL SELECT 'page_conversion_rate', count(*) FROM ({PAGE_CONVERSION})
UNION ALL SELECT 'area_click_top10', count(*) FROM ({TOP_AREA_PRODUCTS})"""

INCREMENTAL_CATEGORY_REPORT = f"""WITH {ACTIONS}, {_category_items("actions").replace(
    "SELECT action_id, kind,", "SELECT action_id, date, kind,").replace(
    "SELECT category_id,", "SELECT date, category_id,").replace("GROUP BY category_id", "GROUP BY date, category_id")}
SELECT date, category_id, click_count, order_count, pay_count FROM cat_counts"""

# A text passes unless a passed record with the same text arrived at most ten
# minutes before it; the walk follows each text's records in arrival order.
STREAM_DEDUPE_AD_CLICKS = f"""WITH RECURSIVE {_RECORDS},
valid AS (SELECT r.kafka_partition, r.kafka_offset, r.arrival_ts, r.value FROM checked r WHERE r.reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival_ts, kafka_partition, kafka_offset) AS rn
           FROM valid),
walk(value, rn, last_passed, passed) AS (
  SELECT value, rn, arrival_ts, true FROM ranked WHERE rn = 1
  UNION ALL
  SELECT r.value, r.rn,
         CASE WHEN r.arrival_ts - w.last_passed > INTERVAL 10 MINUTE THEN r.arrival_ts ELSE w.last_passed END,
         r.arrival_ts - w.last_passed > INTERVAL 10 MINUTE
  FROM walk w JOIN ranked r ON r.value = w.value AND r.rn = w.rn + 1)
SELECT r.kafka_partition, r.kafka_offset, r.arrival_ts, r.value
FROM walk w JOIN ranked r ON r.value = w.value AND r.rn = w.rn WHERE w.passed"""


# Legacy variants ------------------------------------------------------------------

FILTER_ACTIONS_LEGACY_AGE = FILTER_ACTIONS.replace("u.age BETWEEN 20 AND 50", "u.age >= 50")

TOP_CATEGORY_SESSIONS_BY_PRODUCT = TOP_CATEGORY_SESSIONS.replace(
    """per AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count
        FROM filtered WHERE click_category_id <> -1 AND click_category_id IN (SELECT category_id FROM top)""",
    """per AS (SELECT click_product_id AS category_id, session_id, count(*) AS click_count
        FROM filtered WHERE click_category_id <> -1 AND click_product_id IN (SELECT category_id FROM top)""",
)


CORRECTED_AD_TOTALS = f"""WITH {_RECORDS.replace("FROM ads_log", "FROM ads_replay").replace(
    "CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS batch", "value, batch_id AS batch")},
per AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM clicks GROUP BY 1, 2, 3, 4),
run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch) AS running FROM per),
bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE running >= 100 GROUP BY 1)
SELECT c.day, c.ad_id, count(*) FILTER (b.ban_batch IS NULL OR c.batch <= b.ban_batch) AS counted_clicks,
  count(DISTINCT c.value) FILTER (b.ban_batch IS NULL) AS genuine_clicks
FROM clicks c LEFT JOIN bans b ON c.user_id = b.user_id
WHERE c.user_id NOT IN (SELECT user_id FROM ad_blacklist) GROUP BY 1, 2 HAVING counted_clicks > 0"""

AUDIENCE_CUBE = f"""WITH {ACTIONS},
prof AS (SELECT user_id, gender, age FROM (SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY username, name, gender NULLS FIRST, age NULLS FIRST) AS r FROM user_info) WHERE r = 1),
a AS (SELECT CAST(TRY_CAST(a.action_time AS TIMESTAMP) AS DATE) AS day, coalesce(c.area, 'unknown') AS area,
  CASE WHEN lower(trim(p.gender)) IN ('male', 'm') THEN 'male' WHEN lower(trim(p.gender)) IN ('female', 'f')
       THEN 'female' ELSE 'unknown' END AS gender,
  CASE WHEN p.age IS NULL THEN 'unknown' WHEN p.age < 20 THEN '<20' WHEN p.age < 30 THEN '20-29'
       WHEN p.age < 40 THEN '30-39' WHEN p.age < 50 THEN '40-49' WHEN p.age < 60 THEN '50-59' ELSE '60+' END
    AS age_band, a.session_id, a.user_id, {KIND} AS kind
  FROM actions a LEFT JOIN city_info c ON a.city_id = c.city_id LEFT JOIN prof p ON a.user_id = p.user_id
  WHERE regexp_full_match(a.action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND TRY_CAST(a.action_time AS TIMESTAMP) IS NOT NULL)
SELECT day, area, gender, age_band, count(*) AS actions, count(DISTINCT session_id) AS sessions,
  count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users
FROM a GROUP BY CUBE (day, area, gender, age_band)"""


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "top_categories": TOP_CATEGORIES,
        "top_category_sessions": TOP_CATEGORY_SESSIONS,
        "page_conversion": PAGE_CONVERSION,
        "top_area_products": TOP_AREA_PRODUCTS,
        "area_product_city_remark": AREA_PRODUCT_CITY_REMARK,
        "area_product_counts": AREA_PRODUCT_COUNTS,
        "category_action_counts": CATEGORY_ACTION_COUNTS,
        "category_session_counts": CATEGORY_SESSION_COUNTS,
        "page_visit_counts": PAGE_VISIT_COUNTS,
        "page_jump_counts": PAGE_JUMP_COUNTS,
        "session_next_page": SESSION_NEXT_PAGE,
        "classify_actions": CLASSIFY_ACTIONS,
        "action_rejects": ACTION_REJECTS,
        "late_actions": LATE_ACTIONS,
        "orphan_actions": ORPHAN_ACTIONS,
        "unknown_product_clicks": UNKNOWN_PRODUCT_CLICKS,
        "repeated_actions": REPEATED_ACTIONS,
        "session_summary": SESSION_SUMMARY,
        "top_page_paths": TOP_PAGE_PATHS,
        "parse_ad_log": PARSE_AD_LOG,
        "ad_log_rejects": AD_LOG_REJECTS,
        "user_ad_counts": USER_AD_COUNTS,
        "ad_blacklist_users": AD_BLACKLIST_USERS,
        "admitted_ad_clicks": ADMITTED_AD_CLICKS,
        "daily_ad_counts": DAILY_AD_COUNTS,
        "area_ad_counts": AREA_AD_COUNTS,
        "top_area_ads": TOP_AREA_ADS,
        "publish_daily_top_ads": PUBLISH_DAILY_TOP_ADS,
        "exclude_blacklisted": EXCLUDE_BLACKLISTED,
        "export_ad_log": EXPORT_AD_LOG,
        "city_area_mismatch": CITY_AREA_MISMATCH,
        "daily_category_counts": DAILY_CATEGORY_COUNTS,
        "category_funnel_rates": CATEGORY_FUNNEL_RATES,
        "top_categories_per_area": TOP_CATEGORIES_PER_AREA,
        "action_category_facts": ACTION_CATEGORY_FACTS,
        "hourly_area_traffic": HOURLY_AREA_TRAFFIC,
        "top_search_keywords": TOP_SEARCH_KEYWORDS,
        "user_activity_profile": USER_ACTIVITY_PROFILE,
        "heavy_users_per_day": HEAVY_USERS_PER_DAY,
        "user_retention": USER_RETENTION,
        "next_page_probabilities": NEXT_PAGE_PROBABILITIES,
        "page_conversion_by_day": PAGE_CONVERSION_BY_DAY,
        "filter_actions_by_attributes": FILTER_ACTIONS_BY_ATTRIBUTES,
        "audience_cube": AUDIENCE_CUBE,
        "corrected_ad_totals": CORRECTED_AD_TOTALS,
        "demographic_category_clicks": DEMOGRAPHIC_CATEGORY_CLICKS,
        "frequent_category_pairs": FREQUENT_CATEGORY_PAIRS,
        "session_funnel": SESSION_FUNNEL,
        "ban_events": BAN_EVENTS,
        "banned_user_dropped_clicks": BANNED_USER_DROPPED_CLICKS,
        "area_ad_share": AREA_AD_SHARE,
        "ad_clicks_by_local_day": AD_CLICKS_BY_LOCAL_DAY,
        "dedupe_ad_clicks": DEDUPE_AD_CLICKS,
        "late_ad_clicks": LATE_AD_CLICKS,
        "merge_blacklist": MERGE_BLACKLIST,
        "daily_top_ads_map": DAILY_TOP_ADS_MAP,
        "split_words": SPLIT_WORDS,
        "sliding_window_words": SLIDING_WINDOW_WORDS,
        "sliding_ad_click_counts": SLIDING_AD_CLICK_COUNTS,
        "windowed_ad_counts_watermark": WINDOWED_AD_COUNTS_WATERMARK,
        "filter_actions": FILTER_ACTIONS,
        "load_user_actions": LOAD_USER_ACTIONS,
        "run_batch_reports": RUN_BATCH_REPORTS,
        "incremental_category_report": INCREMENTAL_CATEGORY_REPORT,
        # The streaming jobs end in the same tables as their batch forms.
        "stream_gate_ad_clicks": ADMITTED_AD_CLICKS,
        "stream_daily_ad_counts": DAILY_AD_COUNTS,
        "run_ad_stream": DAILY_AD_COUNTS,
        "stream_top_area_ads": PUBLISH_DAILY_TOP_ADS,
        "stream_blacklist": AD_BLACKLIST_USERS,
        "stream_dedupe_ad_clicks": STREAM_DEDUPE_AD_CLICKS,
        "filter_actions_legacy_age": FILTER_ACTIONS_LEGACY_AGE,
        "top_category_sessions_by_product": TOP_CATEGORY_SESSIONS_BY_PRODUCT,
    }
