-- Weighted air index and band for every yearly record.
WITH c AS (
    SELECT fields.annee AS year,
           CAST(coalesce(fields.ind_jour_qa_bonne, 0) AS DOUBLE) AS b,
           CAST(coalesce(fields.ind_jour_qa_moyenne, 0) AS DOUBLE) AS m,
           CAST(coalesce(fields.ind_jour_qa_degradee, 0) AS DOUBLE) AS d,
           CAST(coalesce(fields.ind_jour_qa_mauvaise, 0) AS DOUBLE) AS ma,
           CAST(coalesce(fields.ind_jour_qa_tres_mauvaise, 0) AS DOUBLE) AS tm,
           CAST(coalesce(fields.ind_jour_qa_extremement_mauvaise, 0) AS DOUBLE) AS em
    FROM air_quality_records
), i AS (
    SELECT year,
           (CAST(1.5 AS DOUBLE) * b + 3 * m + 4 * d + 4 * ma + 5 * tm + 5 * em)
               / nullif(b + m + d + ma + tm + em, 0) AS avg_code_qual
    FROM c
)
SELECT CAST(year AS INTEGER) AS year, avg_code_qual,
       CASE WHEN avg_code_qual IS NULL THEN 'Inconnu'
            WHEN avg_code_qual <= 2 THEN 'Bon'
            WHEN avg_code_qual <= 3 THEN 'Moyen'
            WHEN avg_code_qual <= 4 THEN 'Dégradé'
            ELSE 'Mauvais' END AS lib_qual
FROM i
