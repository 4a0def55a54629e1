WITH ev AS (
    SELECT DISTINCT lower(request_id) AS request_id, model_id, status_at, logged_at, table_name, partition_name,
           refresh_type, status, message
    FROM refresh_log
), ranked AS (
    SELECT *, list_position(['NotStarted', 'InProgress', 'Unknown', 'Cancelled', 'Failed', 'Completed'], status)
              AS status_rank
    FROM ev
), latest AS (
    SELECT request_id,
           arg_max({'model_id': model_id, 'refresh_type': refresh_type, 'table_name': table_name,
                    'partition_name': partition_name, 'status': status, 'message': message},
                   (status_at, logged_at, status_rank, coalesce(message, ''), coalesce(table_name, ''),
                    coalesce(partition_name, ''), coalesce(model_id, -1), coalesce(refresh_type, ''))) AS l,
           min(status_at) AS first_status_at, max(status_at) AS last_status_at, count(*) AS event_count
    FROM ranked GROUP BY request_id
), status AS (
    SELECT request_id, l.model_id, l.refresh_type, l.table_name, l.partition_name, l.status, l.message,
           first_status_at, last_status_at, event_count
    FROM latest
), loading AS (
    SELECT model_id, table_name, CASE WHEN table_name IS NOT NULL THEN partition_name END AS partition_name,
           status, last_status_at
    FROM status WHERE refresh_type IN ('full', 'automatic', 'dataOnly')
), open AS (
    SELECT * FROM loading f
    WHERE status = 'Failed' AND NOT EXISTS (
        SELECT 1 FROM loading c
        WHERE c.status = 'Completed' AND c.model_id = f.model_id AND c.last_status_at > f.last_status_at
          AND (c.table_name IS NULL OR c.table_name = f.table_name)
          AND (c.partition_name IS NULL OR c.partition_name = f.partition_name))
), scopes AS (
    SELECT DISTINCT model_id, table_name, partition_name FROM open
), widest AS (
    SELECT * FROM scopes s
    WHERE NOT EXISTS (
        SELECT 1 FROM scopes w
        WHERE w.model_id = s.model_id
          AND ((w.table_name IS NULL AND s.table_name IS NOT NULL)
               OR (w.table_name = s.table_name AND w.partition_name IS NULL AND s.partition_name IS NOT NULL)))
)
SELECT w.model_id, w.table_name, w.partition_name,
       (SELECT count(*) FROM open o
        WHERE o.model_id = w.model_id AND (w.table_name IS NULL OR o.table_name = w.table_name)
          AND (w.partition_name IS NULL OR o.partition_name = w.partition_name)) AS open_requests,
       (SELECT max(last_status_at) FROM open o
        WHERE o.model_id = w.model_id AND (w.table_name IS NULL OR o.table_name = w.table_name)
          AND (w.partition_name IS NULL OR o.partition_name = w.partition_name)) AS last_failed_at,
       (SELECT count(*) FROM lakehouse_rows r
        WHERE r.model_id = w.model_id
          AND (w.table_name IS NULL OR r.source_table = 'dbo.' || replace(w.table_name, ' ', '_'))
          AND (w.partition_name IS NULL OR r.partition_name = w.partition_name)) AS rows_reloaded
FROM widest w
