-- Every cooling-site row with its raw value and lenient key.
WITH s AS (
    SELECT recordid, fields.arrondissement AS raw_value,
           regexp_replace(fields.arrondissement, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t
    FROM cooling_site_records
)
SELECT recordid, raw_value,
       CASE
           WHEN regexp_matches(t, '^750(0[1-9]|1[0-9]|20)') THEN substr(t, 1, 5)
           WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND trunc(TRY_CAST(t AS DOUBLE)) BETWEEN 75001 AND 75020
               THEN CAST(CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) AS VARCHAR)
       END AS arrondissement
FROM s
