SELECT model_id, dimension_name AS table_name, attribute_name AS column_name, datatype AS data_type,
       dictionary_size, is_resident, temperature, last_accessed
FROM column_dictionaries
WHERE column_type = 'BASIC_DATA' AND NOT is_row_number
ORDER BY temperature DESC NULLS LAST, model_id, table_name, column_name
