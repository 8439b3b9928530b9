-- Per batch: whether all four load jobs succeeded, else the first job that did not.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, job_name
               ORDER BY processed_time DESC, row_count DESC NULLS LAST, status ASC NULLS LAST) AS rn
    FROM batch_audit
),
l AS (SELECT batch_id, job_name, status FROM r WHERE rn = 1),
b AS (SELECT batch_id, count(*) AS attempts FROM batch_audit GROUP BY batch_id),
j AS (SELECT * FROM (VALUES (1, 'extract'), (2, 'load'), (3, 'transform'), (4, 'publish')) t(ord, job_name)),
s AS (
    SELECT b.batch_id, j.ord, j.job_name, l.status, coalesce(l.status = 'Success', false) AS ok
    FROM b CROSS JOIN j LEFT JOIN l ON l.batch_id = b.batch_id AND l.job_name = j.job_name
),
f AS (SELECT batch_id, min(ord) FILTER (WHERE NOT ok) AS first_bad FROM s GROUP BY batch_id)
SELECT b.batch_id, f.first_bad IS NULL AS complete, s.job_name AS stopped_at, s.status AS stopped_status,
       CAST(b.attempts AS BIGINT) AS attempts
FROM b JOIN f USING (batch_id) LEFT JOIN s ON s.batch_id = b.batch_id AND s.ord = f.first_bad
