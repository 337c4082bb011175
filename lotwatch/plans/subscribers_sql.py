"""DuckDB reference SQL for the queries in ``subscribers``."""

from lotwatch.operators.alerts import DIGEST_MESSAGE
from lotwatch.plans.history_sql import MERGED, NEW_LISTINGS, SIGHTINGS
from lotwatch.plans.market_sql import AVERAGE_PRICES
from lotwatch.plans.prices_sql import PRICE_CHANGES

#: Joins listings (aliased ``l``) to their matching subscriptions (aliased ``s``).
JOIN_SUBSCRIPTIONS = """JOIN subscriptions s
  ON coalesce(s.make, '') = ''
  OR (s.make = l.make AND (coalesce(s.model, '') = '' OR s.model = l.model))"""

FILTER_SEGMENT = f"""
SELECT subscription_id, id, url, l.make, l.model, year FROM cars l {JOIN_SUBSCRIPTIONS}
"""

SEGMENT_AVERAGE_PRICES = f"""
SELECT subscription_id, l.* FROM ({AVERAGE_PRICES}) l {JOIN_SUBSCRIPTIONS}
"""

DAILY_DIGEST = f"""
WITH {SIGHTINGS}, {MERGED}, runs AS (
    SELECT observed_on, count(*) FILTER (status = 'new') AS new_listings,
           count(*) FILTER (status = 'updated') AS updated_prices
    FROM (SELECT DISTINCT observed_on FROM observations) LEFT JOIN merged USING (observed_on)
    GROUP BY observed_on
)
SELECT observed_on, email AS to_email, new_listings, updated_prices,
       'Daily Car Price Report - ' || observed_on AS subject,
       printf('{DIGEST_MESSAGE}', observed_on::VARCHAR, new_listings::VARCHAR,
              updated_prices::VARCHAR) AS message
FROM runs, (SELECT DISTINCT email FROM subscriptions WHERE email <> '')
"""

PRICE_DROP_ALERTS = f"""
SELECT DISTINCT email AS to_email, id, url, title, previous_price, current_price,
       price_change_percent
FROM ({PRICE_CHANGES}) l {JOIN_SUBSCRIPTIONS}
WHERE email <> '' AND current_price > 0 AND current_price < previous_price
"""

NEW_LISTING_ALERTS = f"""
SELECT email AS to_email, first_seen AS observed_on, count(*) AS new_listings,
       first(url ORDER BY price, seq) FILTER (price > 0) AS cheapest_url,
       min(price) FILTER (price > 0) AS cheapest_price
FROM (SELECT DISTINCT email, l.* FROM ({NEW_LISTINGS}) l {JOIN_SUBSCRIPTIONS})
WHERE email <> '' GROUP BY ALL
"""
