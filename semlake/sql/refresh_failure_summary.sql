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
)
SELECT model_id, CAST(date_trunc('month', timezone('UTC', first_status_at)) AS DATE) AS month,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status IN ('NotStarted', 'InProgress')) AS unfinished,
       CAST(count(*) FILTER (WHERE status = 'Failed') AS DOUBLE) / count(*) AS failure_rate
FROM status GROUP BY ALL
