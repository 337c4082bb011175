"""Brute-force DuckDB SQL reference implementations of the queries in ``vehicles``."""

from lotwatch.plans.prices_sql import OPENING_PRICES

CROSS_SITE_DUPLICATES = f"""
WITH {OPENING_PRICES}, used AS (
    FROM cars JOIN opening_prices USING (id)
    WHERE title <> '' AND location <> '' AND year > 0 AND first_price > 0
)
SELECT a.id, b.website AS other_website, a.first_price, count(*) OVER site AS candidates,
       b.id AS other_id, b.first_price AS other_price
FROM used a JOIN used b USING (title, year, location)
WHERE a.website <> b.website AND abs(a.first_seen - b.first_seen) <= 3
WINDOW site AS (PARTITION BY a.id, b.website)
QUALIFY row_number() OVER (site ORDER BY abs(a.first_price - b.first_price), b.id) = 1
"""

VEHICLE_CLUSTERS = f"""
WITH RECURSIVE {OPENING_PRICES}, described AS (
    FROM cars LEFT JOIN opening_prices USING (id) WHERE title <> '' AND location <> '' AND year <> 0
), links AS (
    SELECT a.id, b.id AS other FROM cars a JOIN cars b USING (website, listing_id)
    WHERE website <> '' AND listing_id <> ''
    UNION SELECT a.id, b.id FROM described a JOIN described b USING (title, year, location, mileage)
    WHERE mileage <> 0
    UNION SELECT a.id, b.id
    FROM described a JOIN described b USING (title, year, location, first_seen, first_price)
    WHERE first_price <> 0
), reached AS (
    SELECT id, id AS other FROM cars
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, vehicle_id, count(*) OVER vehicle AS listings,
       count(DISTINCT website) OVER vehicle AS websites,
       min(first_seen) OVER vehicle AS vehicle_first_seen
FROM cars JOIN (SELECT id, min(other) AS vehicle_id FROM reached GROUP BY id) USING (id)
WINDOW vehicle AS (PARTITION BY vehicle_id)
"""

RELISTING_CHAINS = """
WITH RECURSIVE used AS (
    FROM cars WHERE title <> '' AND location <> '' AND year > 0 AND mileage > 0
), reposted AS (
    SELECT a.id, last(b.id ORDER BY b.first_seen, b.id) AS predecessor_id
    FROM used a JOIN used b USING (website, title, year, location)
    WHERE a.first_seen - b.first_seen BETWEEN 3 AND 30 AND a.mileage - b.mileage BETWEEN 0 AND 1000
    GROUP BY a.id
), walked AS (
    SELECT id, predecessor_id, predecessor_id AS original_id, 1::BIGINT AS reposts FROM reposted
    UNION ALL SELECT w.id, w.predecessor_id, r.predecessor_id, w.reposts + 1
    FROM walked w JOIN reposted r ON r.id = w.original_id
)
SELECT w.*, c.first_seen - o.first_seen AS days_since_original
FROM walked w JOIN cars c USING (id) JOIN cars o ON o.id = w.original_id
WHERE original_id NOT IN (SELECT id FROM reposted)
"""

UNIFY_MAKE_SPELLINGS = r"""
WITH makes AS (
    SELECT make, count(*) AS listings,
           lower(regexp_replace(strip_accents(make), '\p{M}', '', 'g')) AS form
    FROM cars WHERE make <> '' GROUP BY make
), forms AS (
    SELECT form, sum(listings) AS weight, first(make ORDER BY listings DESC, make) AS usual_make
    FROM makes GROUP BY form
), typos AS (
    SELECT a.form, first(b.usual_make ORDER BY b.weight DESC, b.form) AS usual_make
    FROM forms a JOIN forms b ON b.weight >= 10 * a.weight,
         unnest(range(length(a.form) + 1)) AS cuts(n)
    WHERE left(a.form, n) = left(b.form, n)
      AND (substr(a.form, n + 2) IN (substr(b.form, n + 1), substr(b.form, n + 2))
           OR substr(a.form, n + 1) = substr(b.form, n + 2))
    GROUP BY a.form
)
SELECT make, listings, coalesce(typos.usual_make, forms.usual_make) AS usual_make
FROM makes JOIN forms USING (form) LEFT JOIN typos USING (form)
"""
