-- Least-squares trend of the air index by year and next year's forecast.
WITH i AS (
    SELECT CAST(fields.annee AS DOUBLE) AS x,
           (CAST(1.5 AS DOUBLE) * coalesce(fields.ind_jour_qa_bonne, 0) + 3 * coalesce(fields.ind_jour_qa_moyenne, 0)
            + 4 * coalesce(fields.ind_jour_qa_degradee, 0) + 4 * coalesce(fields.ind_jour_qa_mauvaise, 0)
            + 5 * coalesce(fields.ind_jour_qa_tres_mauvaise, 0) + 5 * coalesce(fields.ind_jour_qa_extremement_mauvaise, 0))
           / nullif(CAST(coalesce(fields.ind_jour_qa_bonne, 0) + coalesce(fields.ind_jour_qa_moyenne, 0)
            + coalesce(fields.ind_jour_qa_degradee, 0) + coalesce(fields.ind_jour_qa_mauvaise, 0)
            + coalesce(fields.ind_jour_qa_tres_mauvaise, 0) + coalesce(fields.ind_jour_qa_extremement_mauvaise, 0) AS DOUBLE), 0)
           AS y
    FROM air_quality_records
), t AS (
    SELECT * FROM i WHERE x IS NOT NULL AND y IS NOT NULL
), f AS (
    SELECT count(*) AS n, max(x) AS last, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           var_pop(x) AS vx
    FROM t
)
SELECT CAST(n AS BIGINT) AS n,
       CAST(last + 1 AS INTEGER) AS next_year,
       CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept + slope * (last + 1) END AS forecast
FROM f
