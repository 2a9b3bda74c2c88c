-- Distinct raw tree labels with their key and row count.
WITH counts AS (
    SELECT arrondissement AS raw_label, count(*) AS row_count FROM tree_records GROUP BY arrondissement
), cleaned AS (
    SELECT raw_label, row_count,
           replace(replace(replace(raw_label, 'PARIS ', ''), 'E ARRDT', ''), 'ER ARRDT', '') AS rest
    FROM counts
)
SELECT raw_label,
       CASE WHEN regexp_full_match(rest, '(0?[1-9]|1[0-9]|20)') THEN '750' || lpad(rest, 2, '0') END AS arrondissement,
       CAST(row_count AS BIGINT) AS row_count
FROM cleaned
