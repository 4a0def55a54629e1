WITH cols AS (
    SELECT DISTINCT model_id, dimension_name AS table_name, attribute_name AS column_name, temperature, is_resident
    FROM column_dictionaries WHERE column_type = 'BASIC_DATA' AND NOT is_row_number
)
SELECT *, CAST(row_number() OVER (PARTITION BY model_id
                                  ORDER BY temperature DESC NULLS LAST, table_name, column_name) AS INTEGER)
          AS temperature_rank
FROM cols
