-- Trees per km2 for each of the twenty districts; empty districts count 0.
WITH cleaned AS (
    SELECT replace(replace(replace(arrondissement, 'PARIS ', ''), 'E ARRDT', ''), 'ER ARRDT', '') AS rest
    FROM tree_records
), keyed AS (
    SELECT CASE WHEN regexp_full_match(rest, '(0?[1-9]|1[0-9]|20)') THEN '750' || lpad(rest, 2, '0') END AS k
    FROM cleaned
), counts AS (
    SELECT k, count(*) AS n FROM keyed WHERE k IS NOT NULL GROUP BY k
), domain AS (
    SELECT printf('750%02d', i) AS k FROM range(1, 21) t(i)
), areas AS (
    SELECT CASE WHEN fields.c_ar IS NOT NULL THEN printf('750%02d', fields.c_ar) END AS k,
           CAST(fields.surface AS DOUBLE) / 1e6 AS area_km2
    FROM district_records
)
SELECT d.k AS arrondissement,
       CAST(coalesce(c.n, 0) AS BIGINT) AS tree_count,
       a.area_km2,
       CASE WHEN a.area_km2 <> 0 THEN CAST(coalesce(c.n, 0) AS DOUBLE) / a.area_km2 END AS tree_density
FROM domain d
LEFT JOIN counts c ON c.k = d.k
LEFT JOIN areas a ON a.k = d.k
