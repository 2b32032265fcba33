"""DuckDB reference queries for the customer analytics, run against the stored tables."""

from __future__ import annotations

from cupel.functions.plain_sql import render_for_each, normalize_text

# Segments

CUSTOMERS_BY_LOCATION = """
SELECT
    CASE grouping(country_name, state_name, city_name)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
    END AS area_level,
    country_name, state_name, city_name, count(*) AS customers, avg(age) AS mean_age
FROM (
    SELECT age, string_split(country, ', ') AS pieces, nullif(pieces[1], 'None') AS country_name,
        nullif(pieces[2], 'None') AS state_name,
        if(len(pieces) > 2, nullif(array_to_string(pieces[3:], ', '), 'None'), NULL) AS city_name
    FROM gold_profiles
)
GROUP BY ROLLUP (country_name, state_name, city_name)
"""

CUSTOMER_DEMOGRAPHICS = """
SELECT nationality, gender, if(age BETWEEN 0 AND 120, age // 10 * 10, NULL) AS age_band,
    count(*) AS customers,
    count(*) FILTER (id_name NOT IN ('', 'NULL') AND id_value <> '') AS with_document,
    count(*) / sum(count(*)) OVER (PARTITION BY nationality) AS share
FROM gold_profiles GROUP BY nationality, gender, age_band
"""

REGISTRATION_GROWTH = r"""
WITH months AS (
    SELECT nationality, registered_date[1:7] AS signup_month, count(*) AS registrations
    FROM gold_profiles WHERE regexp_matches(registered_date, '^\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT m.*,
    CAST(sum(m.registrations) OVER (PARTITION BY m.nationality ORDER BY m.signup_month) AS BIGINT)
        AS running_total,
    coalesce(p.registrations, 0) AS year_before
FROM months m LEFT JOIN months p
    ON p.nationality IS NOT DISTINCT FROM m.nationality
    AND p.signup_month[6:7] = m.signup_month[6:7]
    AND CAST(p.signup_month[1:4] AS INTEGER) + 1 = CAST(m.signup_month[1:4] AS INTEGER)
"""

GOLD_REVIEW_SAMPLE = """
SELECT *, count(*) OVER (PARTITION BY nationality) AS stratum_rows
FROM gold_profiles
QUALIFY row_number() OVER (
    PARTITION BY nationality ORDER BY md5(CAST(customer_tracker AS VARCHAR)), customer_tracker
) <= (stratum_rows + 99) // 100
"""

# Identity

# DuckDB computes edit distance on bytes, so map each pair's characters to ASCII first.
SIMILAR_CUSTOMERS = f"""
WITH named AS (
    SELECT customer_tracker, dob[1:10] AS birth_date,
        {normalize_text("first_name")} || ' ' || {normalize_text("last_name")} AS name
    FROM gold_profiles WHERE first_name <> '' AND last_name <> '' AND dob <> ''
),
pairs AS (
    SELECT a.customer_tracker, b.customer_tracker AS match_tracker,
        array_to_string(list_sort(list_distinct(string_split(a.name || b.name, ''))), '') AS used,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS plain,
        levenshtein(translate(a.name, used, plain), translate(b.name, used, plain)) AS edits
    FROM named a JOIN named b
        ON a.birth_date = b.birth_date AND b.customer_tracker < a.customer_tracker
)
SELECT customer_tracker, first(match_tracker ORDER BY edits, match_tracker) AS match_tracker,
    CAST(min(edits) AS INTEGER) AS name_distance
FROM pairs WHERE edits <= 2
GROUP BY customer_tracker
"""


def _connected_components(nodes: str, edges: str) -> str:
    """Build SQL that labels each `node` with the minimum node reachable over edges (`a`, `b`)."""
    return f"""
    WITH RECURSIVE steps AS (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
    reached AS (
        SELECT node, node AS origin FROM {nodes}
        UNION
        SELECT b, origin FROM reached JOIN steps ON a = node WHERE origin < b
    )
    SELECT node, min(origin) AS component FROM reached GROUP BY node
    """


def _linked_accounts(scope: str) -> str:
    """Build SQL that adds a `component` to gold, linking on shared identifiers within `scope`."""
    trackers = "(SELECT customer_tracker AS node FROM gold_profiles)"
    edges = f"""(
        SELECT b, min(b) OVER (PARTITION BY scope, identifier) AS a
        FROM (
            SELECT customer_tracker AS b, {scope} AS scope, unnest([
                ['email', {normalize_text("email")}], ['phone', phone],
                ['document', nullif(id_name, 'NULL'), id_value]
            ]) AS identifier
            FROM gold_profiles
        )
        WHERE scope IS NOT NULL
            AND list_bool_and([coalesce(trim(part, ' '), '') <> '' FOR part IN identifier])
    )"""
    return f"gold_profiles JOIN ({_connected_components(trackers, edges)}) ON node = customer_tracker"


LINKED_CUSTOMER_GROUPS = f"""
SELECT customer_tracker, component AS group_tracker,
    count(*) OVER (PARTITION BY component) AS group_size
FROM {_linked_accounts(scope="true")}
"""

_LATEST_NON_EMPTY_TEMPLATE = "arg_max(@, customer_tracker) FILTER (@ <> '') AS @"
GOLDEN_RECORDS = f"""
SELECT component AS person_tracker, count(*) AS accounts,
    {render_for_each(_LATEST_NON_EMPTY_TEMPLATE, ("first_name", "last_name", "email", "phone", "nationality"))},
    min(registered_date) AS first_registered
FROM {_linked_accounts(scope="dob[1:10]")}
GROUP BY component
"""

# Geography

CUSTOMER_REGIONS = f"""
WITH cells AS (
    SELECT CAST(floor(4 * latitude) AS INTEGER) AS cell_y,
        CAST(floor(4 * if(longitude = 180, -180, longitude)) AS INTEGER) AS cell_x,
        count(*) AS customers, [cell_y, cell_x] AS node
    FROM gold_profiles WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY cell_y, cell_x HAVING customers > 1
),
touching AS (
    SELECT p.node AS a, q.node AS b
    FROM cells p JOIN cells q
        ON q.cell_y BETWEEN p.cell_y AND p.cell_y + 1 AND abs(p.cell_x - q.cell_x) IN (0, 1, 1439)
)
SELECT cell_y, cell_x, customers, component[1] AS region_y, component[2] AS region_x,
    count(*) OVER region AS region_cells,
    CAST(sum(customers) OVER region AS BIGINT) AS region_customers
FROM cells JOIN ({_connected_components("cells", "touching")}) USING (node)
WINDOW region AS (PARTITION BY component)
"""
