-- Air index by year with the mean of all known indexes.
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
)
SELECT year, avg_code_qual, avg(avg_code_qual) OVER () AS series_mean FROM i
