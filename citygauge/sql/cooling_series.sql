-- Radar series: positive cooling counts in key order with angles and a closing point.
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
    SELECT k AS arrondissement, count(*) AS n FROM k WHERE k IS NOT NULL GROUP BY k
), ranked AS (
    SELECT arrondissement, n, row_number() OVER (ORDER BY arrondissement) - 1 AS i, count(*) OVER () AS total
    FROM counts
)
SELECT CAST(i AS INTEGER) AS position, arrondissement, CAST(n AS BIGINT) AS cooling_space_count,
       2 * pi() * i / total AS angle
FROM ranked
UNION ALL
SELECT CAST(total AS INTEGER), arrondissement, CAST(n AS BIGINT), CAST(0 AS DOUBLE) FROM ranked WHERE i = 0
