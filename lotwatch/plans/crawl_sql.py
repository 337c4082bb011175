"""DuckDB reference SQL for the queries in ``crawl``, except those that require HTML parsing."""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
_TRIM_PATTERN = f"'^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$'"

_PARSED_CARDS = f"""
tidy AS (
    SELECT c.seq, c.observed_on, c.website, c.has_link, c.href, p.layout,
           coalesce(c.listing_id, '') AS listing_id,
           regexp_replace(coalesce(c.title, ''), {_TRIM_PATTERN}, '', 'g') AS title,
           [regexp_replace(coalesce(d, ''), {_TRIM_PATTERN}, '', 'g') FOR d IN c.details] AS details,
           regexp_replace(coalesce(c.price_text, ''), '[^0-9.]', '', 'g') AS figure,
           CASE WHEN NOT c.has_link THEN ''
                WHEN p.url_mode = 'always' THEN p.base_url || c.href
                WHEN c.href = '' OR starts_with(c.href, 'http') THEN c.href
                ELSE p.base_url || c.href END AS url
    FROM (SELECT DISTINCT * FROM cards) c LEFT JOIN site_profiles p USING (website)
), read_cards AS (
    SELECT *, 'Unknown' AS seller_type, '' AS features,
           split_part(title, ' ', 1) AS make,
           if(contains(title, ' '), substr(title, strpos(title, ' ') + 1), '') AS model,
           if(figure = '', 0, try_cast(figure AS DOUBLE)) AS price,
           CASE WHEN layout = 'unordered' THEN coalesce(
                    [try_cast(d AS BIGINT) FOR d IN details IF regexp_full_match(d, '[0-9]+')
                        AND try_cast(d AS BIGINT) BETWEEN 1950 AND year(observed_on)][1], 0)
                WHEN regexp_full_match(details[1], '[0-9]+') THEN try_cast(details[1] AS BIGINT)
                ELSE 0 END AS year,
           CASE WHEN layout = 'positional' AND regexp_matches(details[2], '[0-9]')
                THEN try_cast(regexp_replace(details[2], '[^0-9]', '', 'g') AS BIGINT)
                ELSE 0 END AS mileage,
           coalesce(if(layout = 'positional', details[3], details[-1]), '') AS location
    FROM tidy
)"""

_VALIDATED_CARDS = f"""{_PARSED_CARDS}, validated_cards AS (
    SELECT *, CASE WHEN coalesce(layout, '') NOT IN ('positional', 'unordered') THEN 'unknown_site'
                   WHEN has_link AND href IS NULL THEN 'link_without_href'
                   WHEN price IS NULL THEN 'bad_price'
                   WHEN year IS NULL OR mileage IS NULL THEN 'number_overflow'
                   WHEN url = '' THEN 'missing_url' END AS reject_reason
    FROM read_cards
)"""

SCAN_LISTING_PAGES = """
SELECT DISTINCT page_seq, observed_on, website, page_no, strlen(html) AS html_bytes
FROM listing_pages
WHERE status = 200 AND page_no BETWEEN 1 AND 3 AND website IN (SELECT website FROM site_profiles)
"""

CLEAN_LISTING_TEXT = f"""
WITH {_PARSED_CARDS}
SELECT seq, listing_id, title, coalesce(array_to_string(details, '|'), '') AS details,
       len(details) AS detail_count, seller_type, features
FROM read_cards
"""

RESOLVE_LISTING_URLS = f"""
WITH {_PARSED_CARDS} SELECT seq, website, url FROM read_cards WHERE layout IS NOT NULL
"""

NORMALIZE_PRICES = f"WITH {_PARSED_CARDS} SELECT seq, price FROM read_cards"

EXTRACT_POSITIONAL_DETAILS = f"""
WITH {_PARSED_CARDS} SELECT seq, year, mileage, location FROM read_cards WHERE layout = 'positional'
"""

INFER_UNORDERED_DETAILS = f"""
WITH {_PARSED_CARDS} SELECT seq, year, mileage, location FROM read_cards WHERE layout = 'unordered'
"""

SPLIT_MAKE_MODEL = (
    f"WITH {_PARSED_CARDS} SELECT seq, title, make, model FROM read_cards"
)

QUARANTINE_BAD_LISTINGS = f"""
WITH {_VALIDATED_CARDS}
SELECT seq, observed_on, website, listing_id, reject_reason
FROM validated_cards WHERE reject_reason IS NOT NULL
"""

UNION_SOURCES = f"""
WITH {_VALIDATED_CARDS}
SELECT seq, observed_on, website, listing_id, title, make, model, year, mileage, location, url,
       seller_type, features, price
FROM validated_cards WHERE reject_reason IS NULL
"""

FIELD_COVERAGE_DRIFT = """
WITH once AS (SELECT DISTINCT * FROM cards),
fields AS (
    SELECT website, observed_on, 'title' AS field, coalesce(title, '') = '' AS lacks FROM once
    UNION ALL SELECT website, observed_on, 'href', coalesce(href, '') = '' FROM once
    UNION ALL SELECT website, observed_on, 'price_text', coalesce(price_text, '') = '' FROM once
    UNION ALL SELECT website, observed_on, 'details', len(details) = 0 FROM once
), daily AS (
    SELECT website, observed_on, field, count(*) AS card_count, count(*) FILTER (lacks) AS missing
    FROM fields GROUP BY ALL
)
SELECT d.*, d.missing / d.card_count AS missing_share,
       sum(b.missing) / sum(b.card_count) AS baseline_share,
       coalesce(4 * (d.missing * sum(b.card_count) - sum(b.missing) * d.card_count)
                > d.card_count * sum(b.card_count), false) AS alert
FROM daily d LEFT JOIN daily b
  ON b.website = d.website AND b.field = d.field AND d.observed_on - b.observed_on BETWEEN 1 AND 7
GROUP BY d.website, d.observed_on, d.field, d.card_count, d.missing
"""
