"""DuckDB reference SQL for the queries in ``prices``."""

LAST_PRICES = """last_prices AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY date DESC, id DESC) = 1
)"""

OPENING_PRICES = """opening_prices AS (
    SELECT car_id AS id, price AS first_price FROM prices
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY date, prices.id) = 1
)"""

_CLOSING_PRICES = """closing_prices AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (PARTITION BY car_id, date ORDER BY id DESC) = 1
)"""

LATEST_PRICES = f"""
WITH {LAST_PRICES}
SELECT p.id, p.car_id, p.price, p.date, p.id = l.id AS is_last
FROM prices p JOIN last_prices l USING (car_id, date)
"""

PREVIOUS_PRICES = f"""
WITH {_CLOSING_PRICES}, aged AS (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY date DESC) AS n FROM closing_prices
)
SELECT car_id, a.date AS latest_date, a.price AS latest_price,
       b.date AS previous_date, b.price AS previous_price
FROM aged a JOIN aged b USING (car_id) WHERE a.n = 1 AND b.n = 2
"""

CURRENT_LISTING_PRICES = f"""
WITH {LAST_PRICES}
SELECT c.id, website, listing_id, title, make, model, year, mileage, location, url, seller_type,
       features, first_seen, price, date AS price_date
FROM cars c JOIN last_prices ON car_id = c.id
"""

PRICE_CHANGES = f"""
SELECT id, title, make, model, year, url, latest_price AS current_price, previous_price,
       (latest_price - previous_price) / nullif(previous_price, 0) * 100 AS price_change_percent
FROM ({PREVIOUS_PRICES}) JOIN cars ON id = car_id
WHERE latest_price <> previous_price AND latest_date >= (SELECT max(date) - 1 FROM prices)
ORDER BY price_change_percent NULLS FIRST, id
"""

PRICE_VALIDITY_PERIODS = f"""
WITH {_CLOSING_PRICES}, starts AS (
    SELECT * FROM closing_prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY car_id ORDER BY date)
)
SELECT car_id, date AS valid_from,
       lead(date) OVER (PARTITION BY car_id ORDER BY date) AS valid_to, price
FROM starts
"""

LISTING_PRICE_SUMMARY = """
WITH steps AS (
    SELECT *, price - lag(price) OVER (PARTITION BY car_id ORDER BY date, id) AS step
    FROM prices WHERE price > 0
)
SELECT c.id, c.url,
       first(price ORDER BY date, s.id) AS first_price,
       last(price ORDER BY date, s.id) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (step < 0) AS cuts, count(*) FILTER (step > 0) AS rises,
       (last_price - first_price) / first_price * 100 AS change_percent,
       min(date) FILTER (step < 0) - min(date) AS days_to_first_cut
FROM steps s JOIN cars c ON c.id = s.car_id
GROUP BY c.id, c.url
"""

PRICE_OUTLIERS = """
SELECT p.id, car_id, date, price, median(price) OVER segment AS median_price,
       if(price < median_price, 'low', 'high') AS verdict
FROM prices p JOIN cars c ON c.id = car_id
WHERE price > 0 AND make <> '' AND model <> '' AND year > 0
WINDOW segment AS (PARTITION BY make, model, year)
QUALIFY count(*) OVER segment >= 5 AND (4 * price < median_price OR price > 4 * median_price)
"""
