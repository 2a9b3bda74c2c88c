-- Declared record total against what the landed pages hold, per run and dataset.
WITH p AS (
    SELECT run_id, dataset, start_offset, rows_requested, nhits, status_code,
           CASE WHEN status_code = 200 AND json_valid(body)
                     AND json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
                THEN CAST(json_array_length(body, '$.records') AS BIGINT) END AS n_records,
           body
    FROM api_pages
), ids AS (
    SELECT p.run_id, p.dataset, count(DISTINCT json_extract_string(r.value, '$.recordid')) AS distinct_records
    FROM p, json_each(p.body, '$.records') r
    WHERE p.n_records IS NOT NULL AND p.rows_requested > 0
      AND json_extract_string(r.value, '$.recordid') IS NOT NULL
    GROUP BY p.run_id, p.dataset
), agg AS (
    SELECT run_id, dataset,
           max(CASE WHEN status_code = 200 AND rows_requested = 0 THEN nhits END) AS declared_total,
           CAST(coalesce(sum(CASE WHEN n_records IS NOT NULL AND rows_requested > 0 THEN n_records END), 0) AS BIGINT)
               AS records_landed,
           CAST(count(*) FILTER (WHERE n_records IS NULL) AS BIGINT) AS failed_requests,
           CAST(count(DISTINCT CASE WHEN n_records IS NOT NULL AND rows_requested > 0 THEN start_offset END) AS BIGINT)
               AS offsets_ok
    FROM p GROUP BY run_id, dataset
)
SELECT a.run_id, a.dataset, a.declared_total, a.records_landed,
       CAST(coalesce(i.distinct_records, 0) AS BIGINT) AS distinct_records,
       a.failed_requests, a.offsets_ok,
       coalesce(a.declared_total IS NOT NULL AND coalesce(i.distinct_records, 0) = a.declared_total, false) AS complete
FROM agg a LEFT JOIN ids i ON i.run_id = a.run_id AND i.dataset = a.dataset
