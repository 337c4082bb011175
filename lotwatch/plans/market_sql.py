"""DuckDB reference SQL for the queries in ``market``."""

from lotwatch.plans.prices_sql import (
    CURRENT_LISTING_PRICES,
    LAST_PRICES,
    PREVIOUS_PRICES,
)

AVERAGE_PRICES = f"""
SELECT make, model, year, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS count
FROM ({CURRENT_LISTING_PRICES}) GROUP BY ALL ORDER BY ALL NULLS FIRST
"""

MARKET_ROLLUP = f"""
WITH {LAST_PRICES}
SELECT coalesce(nullif(concat_ws(',', if(grouping(website) = 0, 'website', NULL),
                                      if(grouping(location) = 0, 'location', NULL),
                                      if(grouping(make) = 0, 'make', NULL)), ''),
                'all') AS grouped_by,
       website, location, make, count(*) AS listings, count(price) AS priced,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM cars c LEFT JOIN last_prices ON car_id = c.id AND price > 0
GROUP BY CUBE (website, location, make) HAVING count(*) > 0
"""

FIND_DEALS = f"""
SELECT id, url, make, model, year, price, median(price) OVER segment AS median_price,
       count(*) OVER segment AS segment_size,
       (median_price - price) / median_price * 100 AS discount_percent
FROM ({CURRENT_LISTING_PRICES})
WHERE make <> '' AND model <> '' AND year > 0 AND price > 0
WINDOW segment AS (PARTITION BY make, model, year)
QUALIFY segment_size >= 3 AND 100 * price <= 85 * median_price AND 4 * price >= median_price
"""

COMPARABLE_LISTINGS = f"""
WITH used AS (
    FROM ({CURRENT_LISTING_PRICES})
    WHERE make <> '' AND model <> '' AND year > 0 AND mileage > 0 AND price > 0
)
SELECT a.id,
       row_number() OVER (PARTITION BY a.id ORDER BY abs(a.mileage - b.mileage), b.id) AS position,
       a.price, b.id AS comparable_id, b.price AS comparable_price,
       abs(a.mileage - b.mileage) AS mileage_gap
FROM used a JOIN used b USING (make, model, year)
WHERE a.id <> b.id QUALIFY position <= 5
"""

WEEKLY_MARKET_TREND = """
WITH weeks AS (SELECT DISTINCT date_trunc('week', date)::DATE + 6 AS week_end FROM prices),
standing AS (
    SELECT week_end, car_id, price FROM weeks JOIN prices ON date <= week_end
    QUALIFY row_number() OVER (PARTITION BY week_end, car_id ORDER BY date DESC, id DESC) = 1
)
SELECT week_end, make, count(*) AS listings, avg(price) AS avg_price, median(price) AS median_price
FROM standing JOIN cars ON id = car_id WHERE price > 0 GROUP BY ALL
"""

TOTAL_LISTINGS = "SELECT count(*) AS count FROM cars"

REPRICED_LISTING_COUNT = """
SELECT count(*) FILTER (n > 1) AS count FROM (SELECT count(*) AS n FROM prices GROUP BY car_id)
"""

TOP_MAKES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, make NULLS FIRST) AS position, make,
       count(*) AS count
FROM cars GROUP BY make QUALIFY position <= 10
"""

TOP_PRICE_DROPS = f"""
WITH falls AS (
    SELECT url, make || ' ' || model || ' ' || year AS car, previous_price AS old_price,
           latest_price AS new_price,
           (new_price - old_price) / nullif(old_price, 0) * 100 AS change_percent
    FROM ({PREVIOUS_PRICES}) JOIN cars ON id = car_id WHERE latest_price < previous_price
)
SELECT row_number() OVER (ORDER BY change_percent NULLS FIRST, url) AS position, *
FROM falls QUALIFY position <= 10
"""
