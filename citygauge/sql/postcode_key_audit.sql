-- Distinct raw postcodes of green spaces and cooling sites with their keys.
WITH g AS (
    SELECT fields.adresse_codepostal AS raw_value, count(*) AS n FROM green_space_records GROUP BY 1
), c AS (
    SELECT fields.arrondissement AS raw_value, count(*) AS n FROM cooling_site_records GROUP BY 1
), ct AS (
    SELECT raw_value, n, regexp_replace(raw_value, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t FROM c
)
SELECT 'green' AS source, raw_value,
       CASE WHEN substr(raw_value, 1, 5) IN (SELECT printf('750%02d', i) FROM range(1, 21) t(i))
            THEN substr(raw_value, 1, 5) END AS arrondissement,
       CAST(n AS BIGINT) AS row_count
FROM g
UNION ALL
SELECT 'cooling', raw_value,
       CASE
           WHEN regexp_matches(t, '^750(0[1-9]|1[0-9]|20)') THEN substr(t, 1, 5)
           WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND trunc(TRY_CAST(t AS DOUBLE)) BETWEEN 75001 AND 75020
               THEN CAST(CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) AS VARCHAR)
       END,
       CAST(n AS BIGINT)
FROM ct
