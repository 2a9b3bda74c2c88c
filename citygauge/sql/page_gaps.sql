-- Expected page offsets that are missing, short or landed twice.
WITH p AS (
    SELECT run_id, dataset, start_offset, rows_requested, nhits, status_code,
           CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.records') = 'ARRAY'
                THEN CAST(json_array_length(body, '$.records') AS BIGINT) END AS n_records
    FROM api_pages
), plan AS (
    SELECT run_id, dataset,
           max(CASE WHEN status_code = 200 AND rows_requested = 0 THEN nhits END) AS total,
           CAST(max(rows_requested) AS BIGINT) AS page_size
    FROM p GROUP BY run_id, dataset
), expected AS (
    SELECT run_id, dataset, o.start_offset, least(page_size, total - o.start_offset) AS records_expected
    FROM plan, LATERAL (SELECT unnest(range(0, total, page_size)) AS start_offset) o
    WHERE total IS NOT NULL AND page_size > 0 AND total > 0
), landed AS (
    SELECT run_id, dataset, start_offset, count(*) AS n_pages, max(n_records) AS got
    FROM p WHERE n_records IS NOT NULL AND rows_requested > 0
    GROUP BY run_id, dataset, start_offset
), joined AS (
    SELECT e.run_id, e.dataset, e.start_offset, e.records_expected, l.n_pages, l.got,
           CASE WHEN l.n_pages IS NULL THEN 'missing'
                WHEN l.got < e.records_expected THEN 'short'
                WHEN l.n_pages >= 2 THEN 'repeated' END AS kind
    FROM expected e LEFT JOIN landed l
      ON l.run_id = e.run_id AND l.dataset = e.dataset AND l.start_offset = e.start_offset
)
SELECT run_id, dataset, start_offset, kind, CAST(records_expected AS BIGINT) AS records_expected,
       CAST(coalesce(got, 0) AS BIGINT) AS records_got
FROM joined WHERE kind IS NOT NULL
