SELECT model_id, table_name, captured_at, fallback_reason_id,
       CASE fallback_reason_id
           WHEN 0 THEN 'No reason for fallback'
           WHEN 1 THEN 'This table is not framed'
           WHEN 2 THEN 'This object is a view in the lakehouse'
           WHEN 3 THEN 'The table does not exist in the lakehouse'
           WHEN 4 THEN 'Transient error'
           WHEN 5 THEN 'Using OLS will result in fallback to DQ'
           WHEN 6 THEN 'Using RLS will result in fallback to DQ' END AS fallback_reason
FROM fallback_status
