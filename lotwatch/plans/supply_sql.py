"""DuckDB reference SQL for the queries in ``supply``."""

from lotwatch.plans.history_sql import REGISTER_LISTINGS, SIGHTINGS

LISTING_LIFETIMES = f"""
WITH {SIGHTINGS}, spans AS (
    SELECT url, count(c.id) > 0 AS known, least(min(observed_on), min(c.first_seen)) AS first_seen,
           max(observed_on) AS last_seen, count(*) AS sightings,
           count(DISTINCT observed_on) AS days_seen, arg_max(price, seq) AS last_price
    FROM sightings LEFT JOIN cars c USING (url) GROUP BY url
)
SELECT * EXCLUDE (last_price), last_seen - first_seen + 1 AS days_listed, last_price,
       (SELECT max(observed_on) FROM observations) - last_seen > 7 AS gone
FROM spans
"""

ACTIVE_INVENTORY = f"""
WITH {SIGHTINGS}, active AS (
    SELECT d.observed_on, website, url, arg_max(price, seq) AS price,
           bool_or(s.observed_on = d.observed_on) AS today
    FROM (SELECT DISTINCT observed_on FROM observations) d
    JOIN sightings s ON s.observed_on BETWEEN d.observed_on - 6 AND d.observed_on
    GROUP BY d.observed_on, website, url
)
SELECT observed_on, website, count(*) AS active_listings, count(*) FILTER (today) AS seen_today,
       avg(price) FILTER (price > 0) AS avg_price
FROM active GROUP BY ALL
"""

TIME_ON_MARKET = f"""
WITH durations AS (
    SELECT make, days_listed,
           sum(count(*)) OVER (PARTITION BY make ORDER BY days_listed DESC)::BIGINT AS at_risk,
           count(*) FILTER (gone) AS ended
    FROM ({LISTING_LIFETIMES}) JOIN ({REGISTER_LISTINGS}) USING (url)
    WHERE NOT known GROUP BY make, days_listed
)
SELECT *, product((at_risk - ended) / at_risk) OVER (PARTITION BY make ORDER BY days_listed)
          AS survival
FROM durations
"""

MATCHED_PRICE_INDEX = f"""
WITH {SIGHTINGS}, closing AS (
    SELECT website, url, date_trunc('week', observed_on)::DATE AS week_start,
           arg_max(price, seq) AS price
    FROM sightings WHERE price > 0 GROUP BY ALL
), links AS (
    SELECT a.website, a.week_start, count(b.price) AS matched,
           coalesce(geomean(a.price / b.price), 1) AS link
    FROM closing a LEFT JOIN closing b
      ON b.website = a.website AND b.url = a.url AND b.week_start = a.week_start - 7
    GROUP BY a.website, a.week_start
)
SELECT *, 100 * product(link) OVER (PARTITION BY website ORDER BY week_start) AS price_index
FROM links
"""

APPROX_PROMOTED_LISTINGS = f"""
WITH {SIGHTINGS}
SELECT website, url, count(*) AS sightings,
       sum(count(*)) OVER (PARTITION BY website)::BIGINT AS site_sightings
FROM sightings s GROUP BY website, url QUALIFY 500 * count(*) >= site_sightings
"""

#: The exact counts that ``approx_distinct_listings`` estimates.
EXACT_DISTINCT_LISTINGS = """
SELECT ['site_week', 'site', 'week', 'all'][grouping(website, week_start) + 1] AS scope, website,
       week_start, count(DISTINCT url) AS listings
FROM (SELECT *, date_trunc('week', observed_on)::DATE AS week_start FROM observations)
WHERE url <> '' GROUP BY CUBE (website, week_start) HAVING listings > 0
"""

#: The sorted prices whose quantiles ``approx_price_quantiles`` estimates.
WEEKLY_SORTED_PRICES = f"""
WITH {SIGHTINGS}, closing AS (
    SELECT date_trunc('week', observed_on)::DATE AS week_start, make, price
    FROM sightings WHERE price > 0 QUALIFY seq = max(seq) OVER (PARTITION BY url, week_start)
)
SELECT week_start, make, list(price ORDER BY price) AS prices FROM closing GROUP BY ALL
"""
