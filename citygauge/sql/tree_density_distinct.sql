-- Tree density counting each tree once per key of its latest records.
WITH rows AS (
    SELECT idbase, coalesce(record_timestamp, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS ts,
           replace(replace(replace(arrondissement, 'PARIS ', ''), 'E ARRDT', ''), 'ER ARRDT', '') AS rest
    FROM tree_records
), latest AS (
    SELECT r.idbase, r.rest
    FROM rows r JOIN (SELECT idbase, max(ts) AS ts FROM rows GROUP BY idbase) m
      ON r.idbase = m.idbase AND r.ts = m.ts
), keyed AS (
    SELECT DISTINCT idbase, '750' || lpad(rest, 2, '0') AS k
    FROM latest WHERE regexp_full_match(rest, '(0?[1-9]|1[0-9]|20)')
), counts AS (
    SELECT k, count(*) AS n FROM keyed GROUP BY k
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
