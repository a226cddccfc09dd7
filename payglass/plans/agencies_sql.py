"""DuckDB SQL reference implementation of the unresolved agencies report, used for comparison in tests."""

UNRESOLVED_AGENCIES = """
WITH lacking AS (
    SELECT portal, agency, count(*) AS n_lines, count(DISTINCT staff_name) AS n_names
    FROM pay_lines ANTI JOIN agencies USING (portal, agency) WHERE agency IS NOT NULL GROUP BY ALL
)
SELECT *, replace(replace(replace(agency, '.', '. '), '"', ' ') || ' ' || portal, ' ', '%20') AS search_text, (
    SELECT min(k.agency) FROM agencies k
    WHERE k.portal = l.portal
        AND replace(strip_accents(upper(k.agency)), ' ', '') = replace(strip_accents(upper(l.agency)), ' ', '')
) AS known_as
FROM lacking l
"""
