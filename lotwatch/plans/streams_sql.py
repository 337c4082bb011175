"""DuckDB reference SQL for the final results of ``streams``, as batch queries over full tables."""

from lotwatch.plans.crawl_sql import UNION_SOURCES
from lotwatch.plans.history_sql import (
    CLASSIFY_OBSERVATIONS,
    MERGED,
    REGISTER_LISTINGS,
    SIGHTINGS,
)
from lotwatch.plans.store_sql import STORE_AFTER_MERGE
from lotwatch.plans.subscribers_sql import JOIN_SUBSCRIPTIONS

STREAM_PRICE_TRACKING = f"""
SELECT seq, car_id, url, observed_on, price,
       lag(price) OVER (PARTITION BY url ORDER BY seq) AS previous_price, status
FROM ({CLASSIFY_OBSERVATIONS}) QUALIFY status <> 'unchanged'
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH {SIGHTINGS}, lows AS (
    SELECT *, min(price) OVER (PARTITION BY url ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
    FROM sightings WHERE price > 0 QUALIFY price < previous_low
)
SELECT DISTINCT email AS to_email, seq, url, observed_on, price, previous_low
FROM lows l {JOIN_SUBSCRIPTIONS} WHERE email <> ''
"""

STREAM_AVERAGE_PRICES = f"""
SELECT make, model, year, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS count
FROM ({REGISTER_LISTINGS})
JOIN (SELECT url, arg_max(price, seq) AS price FROM observations GROUP BY url) USING (url)
GROUP BY ALL
"""

STREAM_DAILY_ACTIVITY = """
SELECT observed_on, website, count(*) AS sightings, count(DISTINCT nullif(url, '')) AS listings,
       count(*) FILTER (price = 0) AS unpriced,
       count(*) FILTER (received_at::DATE > observed_on) AS late
FROM (SELECT DISTINCT * FROM observations) GROUP BY ALL
"""

STREAM_LISTING_SPELLS = f"""
WITH {SIGHTINGS}, gaps AS (
    SELECT *, observed_on - lag(observed_on) OVER (PARTITION BY url ORDER BY observed_on) AS gap
    FROM sightings
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY url ORDER BY observed_on) AS spell
    FROM gaps
)
SELECT url, min(observed_on) AS first_day, max(observed_on) AS last_day, count(*) AS sightings,
       arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price,
       (SELECT max(observed_on) FROM observations) - last_day > 7 AS closed
FROM numbered GROUP BY url, spell
"""

STREAM_STORE_MERGE = f"""
WITH sightings AS ({UNION_SOURCES}), {MERGED}, {STORE_AFTER_MERGE}
SELECT url, website, title, first_seen, added, price_rows, price, price_date FROM store_after
"""
