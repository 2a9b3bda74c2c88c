-- Pearson correlation of cooling sites and tree density across districts.
WITH s AS (
    SELECT regexp_replace(fields.arrondissement, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t
    FROM cooling_site_records
), ck AS (
    SELECT CASE
        WHEN regexp_matches(t, '^750(0[1-9]|1[0-9]|20)') THEN substr(t, 1, 5)
        WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND trunc(TRY_CAST(t AS DOUBLE)) BETWEEN 75001 AND 75020
            THEN CAST(CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) AS VARCHAR)
    END AS k
    FROM s
), domain AS (
    SELECT printf('750%02d', i) AS k FROM range(1, 21) t(i)
), cooling AS (
    SELECT d.k, CAST(count(ck.k) AS DOUBLE) AS c FROM domain d LEFT JOIN ck ON ck.k = d.k GROUP BY d.k
), tk AS (
    SELECT replace(replace(replace(arrondissement, 'PARIS ', ''), 'E ARRDT', ''), 'ER ARRDT', '') AS rest
    FROM tree_records
), trees AS (
    SELECT '750' || lpad(rest, 2, '0') AS k, count(*) AS n
    FROM tk WHERE regexp_full_match(rest, '(0?[1-9]|1[0-9]|20)') GROUP BY 1
), areas AS (
    SELECT printf('750%02d', fields.c_ar) AS k, CAST(fields.surface AS DOUBLE) / 1e6 AS a
    FROM district_records WHERE fields.c_ar IS NOT NULL
), density AS (
    SELECT d.k, CASE WHEN a.a <> 0 THEN CAST(coalesce(t.n, 0) AS DOUBLE) / a.a END AS td
    FROM domain d LEFT JOIN trees t ON t.k = d.k LEFT JOIN areas a ON a.k = d.k
), pairs AS (
    SELECT c.c AS x, d.td AS y FROM cooling c JOIN density d ON d.k = c.k WHERE d.td IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM pairs
