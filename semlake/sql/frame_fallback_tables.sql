WITH latest AS (
    SELECT model_id, table_name, fallback_reason_id FROM fallback_status
    QUALIFY row_number() OVER (PARTITION BY model_id, table_name
                               ORDER BY captured_at DESC, fallback_reason_id DESC NULLS LAST) = 1
), need AS (
    SELECT DISTINCT model_id, table_name FROM latest WHERE fallback_reason_id IN (1, 4)
)
SELECT model_id, string_agg(table_name, ', ' ORDER BY table_name COLLATE "binary") AS tables_to_frame,
       CAST(count(*) AS INTEGER) AS table_count
FROM need GROUP BY model_id
