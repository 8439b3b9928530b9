-- Current state of every (batch, job) from the append-only audit log.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, job_name
               ORDER BY processed_time DESC, row_count DESC NULLS LAST, status ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY batch_id, job_name) AS attempts
    FROM batch_audit
)
SELECT batch_id, job_name, processed_time, status, row_count, attempts,
       coalesce(status IN ('Success', 'Failed', 'Pending'), false) AS status_valid
FROM r WHERE rn = 1
