WITH seg AS (
    SELECT model_id, table_id, column_id, dimension_name, segment_number, used_size,
           CAST(regexp_extract(table_id, '\((\d+)\)[^(]*$', 1) AS BIGINT) AS tid_num,
           TRY_CAST(regexp_extract(column_id, '\((\d+)\)[^(]*$', 1) AS BIGINT) AS cid_num
    FROM storage_segments
), hier AS (
    SELECT model_id, tid_num AS column_id, sum(used_size) AS hierarchy_size
    FROM seg WHERE starts_with(table_id, 'H$') GROUP BY ALL
), data AS (
    SELECT model_id, dimension_name AS table_name, cid_num AS column_id, sum(used_size) AS data_size,
           arg_min(used_size, segment_number) AS first_segment_size
    FROM seg
    WHERE NOT (starts_with(table_id, 'H$') OR starts_with(table_id, 'R$') OR starts_with(table_id, 'U$'))
    GROUP BY ALL
), dict AS (
    SELECT DISTINCT model_id, dimension_name AS table_name, attribute_name AS column_name, dictionary_size,
           is_resident, temperature, last_accessed
    FROM column_dictionaries WHERE column_type = 'BASIC_DATA' AND NOT is_row_number
), sizes AS (
    SELECT c.model_id, c.column_id, c.table_name, c.column_name,
           CAST(coalesce(h.hierarchy_size, 0) AS BIGINT) AS hierarchy_size,
           CAST(coalesce(d.dictionary_size, 0) AS BIGINT) AS dictionary_size,
           CAST(coalesce(s.data_size, 0) AS BIGINT) AS data_size,
           CAST(coalesce(s.first_segment_size, 0) AS BIGINT) AS first_segment_size,
           CAST(coalesce(h.hierarchy_size, 0) + coalesce(d.dictionary_size, 0) + coalesce(s.data_size, 0) AS BIGINT)
               AS total_size,
           d.is_resident, d.temperature, d.last_accessed
    FROM storage_columns c
    LEFT JOIN hier h ON h.model_id = c.model_id AND h.column_id = c.column_id
    LEFT JOIN data s ON s.model_id = c.model_id AND s.table_name = c.table_name AND s.column_id = c.column_id
    LEFT JOIN dict d ON d.model_id = c.model_id AND d.table_name = c.table_name AND d.column_name = c.column_name
    WHERE c.column_type <> 3
), memory AS (
    SELECT model_id, count(*) AS column_count, CAST(sum(total_size) AS BIGINT) AS total_size,
           CAST(coalesce(sum(CASE WHEN is_resident THEN total_size END), 0) AS BIGINT) AS resident_size
    FROM sizes GROUP BY model_id
)
SELECT * FROM memory
