"""DuckDB reference SQL for the queries in ``store`` that do not parse HTML."""

from lotwatch.plans.history_sql import MERGED, SIGHTINGS

MERGE_OBSERVATION_BATCH = f"""
WITH {SIGHTINGS}, {MERGED}
SELECT seq, url, observed_on, price, previous_price, status FROM merged
"""

PERSIST_HISTORY = """
SELECT coalesce(c.id, p.car_id) AS car_id, p.id AS price_id, website, listing_id, title, make,
       model, year, mileage, location, url, seller_type, features, first_seen, price, date
FROM cars c FULL JOIN prices p ON p.car_id = c.id
"""

#: CTEs for the store after applying ``merged``: one row per car, with its price log aggregated.
STORE_AFTER_MERGE = """listed AS (
    SELECT url, website, title, make, model, year, first_seen, false AS added FROM cars
    UNION ALL SELECT url, website, title, make, model, year, observed_on, true
    FROM merged WHERE status = 'new'
), logged AS (
    SELECT url, date, false AS appended, p.id, price FROM prices p JOIN cars c ON c.id = p.car_id
    UNION ALL SELECT url, observed_on, true, seq, price FROM merged WHERE status <> 'unchanged'
), store_after AS (
    SELECT listed.*, count(date) AS price_rows, last(price ORDER BY date, appended, id) AS price,
           max(date) AS price_date, bool_or(appended) AS touched,
           bool_or(NOT appended) AS was_priced
    FROM listed LEFT JOIN logged USING (url) GROUP BY ALL
)"""

REFRESH_AVERAGE_PRICES = f"""
WITH {SIGHTINGS}, {MERGED}, {STORE_AFTER_MERGE}
SELECT make, model, year, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(price) AS count, if(bool_or(was_priced), 'update', 'insert') AS action
FROM store_after GROUP BY ALL HAVING bool_or(touched)
"""

STORE_INTEGRITY_AUDIT = """
SELECT 'empty_url' AS problem, id AS row_id, id AS car_id FROM cars WHERE url = ''
UNION ALL SELECT 'no_price', id, id FROM cars WHERE id NOT IN (SELECT car_id FROM prices)
UNION ALL SELECT 'first_date_mismatch', id, id FROM cars c
    WHERE first_seen <> (SELECT min(date) FROM prices WHERE car_id = c.id)
UNION ALL SELECT 'orphan_price', id, car_id FROM prices WHERE car_id NOT IN (SELECT id FROM cars)
UNION ALL SELECT 'repeated_price', id, car_id FROM prices
    QUALIFY price = lag(price) OVER (PARTITION BY car_id ORDER BY date, id)
UNION ALL SELECT 'written_late', id, car_id FROM prices
    QUALIFY date < max(date) OVER (PARTITION BY car_id ORDER BY id)
"""

REPAIR_STORE = """
WITH judged_prices AS (
    SELECT p.*,
           CASE WHEN c.url = '' THEN 'empty_url'
                WHEN c.id IS NULL THEN 'orphan_price'
                WHEN p.price = lag(p.price) OVER (PARTITION BY car_id ORDER BY date, p.id)
                    THEN 'repeated_price'
                ELSE 'kept' END AS outcome
    FROM prices p LEFT JOIN cars c ON c.id = p.car_id),
judged_cars AS (
    SELECT c.id, min(date) AS date,
           CASE WHEN c.url = '' THEN 'empty_url'
                WHEN count(p.id) = 0 THEN 'no_price'
                ELSE 'kept' END AS outcome
    FROM cars c LEFT JOIN prices p ON c.id = p.car_id
    GROUP BY c.id, c.url)
SELECT 'prices' AS source, id AS row_id, car_id, outcome, date, price,
       row_number() OVER (PARTITION BY car_id ORDER BY date, id) AS position
FROM judged_prices WHERE outcome = 'kept'
UNION ALL
SELECT 'prices', id, car_id, outcome, NULL, NULL, NULL FROM judged_prices WHERE outcome <> 'kept'
UNION ALL
SELECT 'cars', id, id, outcome, if(outcome = 'kept', date, NULL), NULL, NULL FROM judged_cars
"""
