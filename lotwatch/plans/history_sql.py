"""DuckDB reference SQL for the queries in ``history``."""

from lotwatch.plans.prices_sql import LAST_PRICES

SIGHTINGS = "sightings AS (SELECT DISTINCT * FROM observations WHERE url <> '')"

#: CTEs that classify each row of ``sightings`` against the store as new, updated or unchanged.
MERGED = f"""{LAST_PRICES}, merged AS (
    SELECT s.*, coalesce(lag(s.price) OVER listing, l.price) AS previous_price,
           CASE WHEN c.id IS NULL AND row_number() OVER listing = 1 THEN 'new'
                WHEN s.price = previous_price THEN 'unchanged' ELSE 'updated' END AS status
    FROM sightings s LEFT JOIN cars c USING (url) LEFT JOIN last_prices l ON l.car_id = c.id
    WINDOW listing AS (PARTITION BY url ORDER BY seq)
)"""

_ATTRIBUTES = "website, listing_id, title, make, model, year, mileage, location, url, seller_type, features"

REGISTER_LISTINGS = f"""
WITH {SIGHTINGS}
SELECT seq AS id, {_ATTRIBUTES}, observed_on AS first_seen
FROM sightings QUALIFY seq = min(seq) OVER (PARTITION BY url)
"""

CLASSIFY_OBSERVATIONS = f"""
WITH {SIGHTINGS}
SELECT seq, observed_on, website, url, price, min(seq) OVER listing AS car_id,
       CASE WHEN seq = car_id THEN 'new' WHEN price = lag(price) OVER listing THEN 'unchanged'
            ELSE 'updated' END AS status
FROM sightings WINDOW listing AS (PARTITION BY url ORDER BY seq)
"""

PRICE_CHANGE_LOG = f"""
SELECT seq AS id, car_id, price, observed_on AS date
FROM ({CLASSIFY_OBSERVATIONS}) WHERE status <> 'unchanged'
"""

NEW_LISTINGS = f"""
WITH {SIGHTINGS}
SELECT seq, observed_on AS first_seen, {_ATTRIBUTES}, price
FROM sightings ANTI JOIN cars USING (url) QUALIFY seq = min(seq) OVER (PARTITION BY url)
"""

MATCH_KNOWN_LISTINGS = f"""
WITH {SIGHTINGS}, {LAST_PRICES}
SELECT seq, url, s.price, c.id AS car_id, l.price AS last_price, l.id AS last_price_id
FROM sightings s JOIN cars c USING (url) LEFT JOIN last_prices l ON l.car_id = c.id
"""

INGEST_COUNTS = f"""
WITH {SIGHTINGS}, {MERGED}
SELECT observed_on, if(grouping(m.website) = 1, 'total', 'site') AS scope,
       coalesce(m.website, '') AS website, count(*) AS sightings,
       count(*) FILTER (status = 'new') AS new_listings,
       count(*) FILTER (status = 'updated') AS updated_prices
FROM merged m GROUP BY observed_on, ROLLUP (m.website)
"""

BACKFILL_LATE_SIGHTINGS = f"""
WITH {SIGHTINGS}, marked AS (
    SELECT *, received_at > min(received_at) OVER (PARTITION BY url ORDER BY seq DESC) AS late
    FROM sightings
), full_log AS (
    SELECT seq, url, observed_on, price, late FROM marked
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY url ORDER BY seq)
), timely_log AS (
    SELECT seq, url, observed_on, price, late FROM marked WHERE NOT late
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY url ORDER BY seq)
)
SELECT *, 'insert' AS action FROM full_log ANTI JOIN timely_log USING (seq)
UNION ALL SELECT *, 'delete' FROM timely_log ANTI JOIN full_log USING (seq)
"""

ATTRIBUTE_CHANGES = f"""
WITH {SIGHTINGS}, compared AS (
    SELECT id, unnest(['title', 'year', 'mileage', 'location']) AS field, url,
           unnest([c.title, c.year::VARCHAR, c.mileage::VARCHAR, c.location]) AS stored_value,
           unnest([s.title, s.year::VARCHAR, s.mileage::VARCHAR, s.location]) AS seen_value,
           observed_on
    FROM cars c
    JOIN (FROM sightings QUALIFY seq = max(seq) OVER (PARTITION BY url)) s USING (url)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM seen_value
"""
