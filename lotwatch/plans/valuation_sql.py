"""DuckDB reference SQL for ``valuation``, limited to depreciation rates and model inputs."""

from lotwatch.plans.prices_sql import OPENING_PRICES

PLAUSIBLE_CARS = f"""
WITH {OPENING_PRICES}
SELECT *, ln(first_price) AS log_price, year(first_seen) - year AS age
FROM cars JOIN opening_prices USING (id)
WHERE make <> '' AND model <> '' AND year BETWEEN 1950 AND year(first_seen) + 1
  AND first_price >= 500
"""

EARLY_PRICE_CUTS = f"""
SELECT id, (SELECT max(date) FROM prices) - first_seen AS days_listed,
       EXISTS (FROM prices WHERE car_id = c.id AND price > 0 AND price < first_price
                             AND date <= first_seen + 14) AS was_cut
FROM ({PLAUSIBLE_CARS}) c
"""

DEPRECIATION_RATES = f"""
SELECT make, model, count(*) AS listings, exp(regr_intercept(log_price, age)) AS new_price,
       exp(regr_slope(log_price, age)) AS yearly_retention
FROM ({PLAUSIBLE_CARS}) GROUP BY ALL HAVING listings >= 5 AND count(DISTINCT age) >= 2
"""
