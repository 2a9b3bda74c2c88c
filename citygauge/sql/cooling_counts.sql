-- Cooling sites per district after lenient postcode cleaning.
WITH s AS (
    SELECT regexp_replace(fields.arrondissement, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t
    FROM cooling_site_records
), k AS (
    SELECT CASE
        WHEN regexp_matches(t, '^750(0[1-9]|1[0-9]|20)') THEN substr(t, 1, 5)
        WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND trunc(TRY_CAST(t AS DOUBLE)) BETWEEN 75001 AND 75020
            THEN CAST(CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) AS VARCHAR)
    END AS k
    FROM s
), counts AS (
    SELECT k, count(*) AS n FROM k WHERE k IS NOT NULL GROUP BY k
), domain AS (
    SELECT printf('750%02d', i) AS k FROM range(1, 21) t(i)
)
SELECT d.k AS arrondissement, CAST(coalesce(c.n, 0) AS BIGINT) AS cooling_space_count
FROM domain d LEFT JOIN counts c ON c.k = d.k
