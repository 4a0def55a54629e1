WITH resident AS (
    SELECT DISTINCT model_id, dimension_name AS table_name, attribute_name AS column_name
    FROM column_dictionaries WHERE column_type = 'BASIC_DATA' AND NOT is_row_number AND is_resident
), source AS (
    SELECT model_id, source_table, count(*) AS n FROM lakehouse_rows GROUP BY ALL
), present AS (
    SELECT DISTINCT model_id, source_table, unnest(cells).name AS column_name FROM lakehouse_rows
), checked AS (
    SELECT r.*, 'dbo.' || replace(table_name, ' ', '_') AS source_table, p.column_name IS NOT NULL AS is_read
    FROM resident r LEFT JOIN present p
      ON p.model_id = r.model_id AND p.source_table = 'dbo.' || replace(r.table_name, ' ', '_')
     AND p.column_name = r.column_name
)
SELECT c.model_id, c.table_name,
       coalesce(string_agg(c.column_name, ', ' ORDER BY c.column_name) FILTER (is_read), '') AS columns_read,
       coalesce(string_agg(c.column_name, ', ' ORDER BY c.column_name) FILTER (NOT is_read), '') AS columns_missed,
       CASE WHEN bool_or(is_read) THEN max(s.n) ELSE 0 END AS rows_read,
       bool_and(is_read) AS covered
FROM checked c LEFT JOIN source s ON s.model_id = c.model_id AND s.source_table = c.source_table
GROUP BY c.model_id, c.table_name
