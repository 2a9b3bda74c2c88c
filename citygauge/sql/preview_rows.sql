-- The three earliest yearly air-quality rows, in year order.
WITH i AS (
    SELECT CAST(fields.annee AS INTEGER) AS year,
           (CAST(1.5 AS DOUBLE) * coalesce(fields.ind_jour_qa_bonne, 0) + 3 * coalesce(fields.ind_jour_qa_moyenne, 0)
            + 4 * coalesce(fields.ind_jour_qa_degradee, 0) + 4 * coalesce(fields.ind_jour_qa_mauvaise, 0)
            + 5 * coalesce(fields.ind_jour_qa_tres_mauvaise, 0) + 5 * coalesce(fields.ind_jour_qa_extremement_mauvaise, 0))
           / nullif(CAST(coalesce(fields.ind_jour_qa_bonne, 0) + coalesce(fields.ind_jour_qa_moyenne, 0)
            + coalesce(fields.ind_jour_qa_degradee, 0) + coalesce(fields.ind_jour_qa_mauvaise, 0)
            + coalesce(fields.ind_jour_qa_tres_mauvaise, 0) + coalesce(fields.ind_jour_qa_extremement_mauvaise, 0) AS DOUBLE), 0)
           AS avg_code_qual
    FROM air_quality_records
), b AS (
    SELECT year, avg_code_qual,
           CASE WHEN avg_code_qual IS NULL THEN 'Inconnu' WHEN avg_code_qual <= 2 THEN 'Bon'
                WHEN avg_code_qual <= 3 THEN 'Moyen' WHEN avg_code_qual <= 4 THEN 'Dégradé' ELSE 'Mauvais' END AS lib_qual,
           row_number() OVER (ORDER BY year ASC, avg_code_qual ASC NULLS LAST) AS position
    FROM i
)
SELECT CAST(position AS INTEGER) AS position, year, avg_code_qual, lib_qual FROM b WHERE position <= 3
