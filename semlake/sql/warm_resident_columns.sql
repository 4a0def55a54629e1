SELECT DISTINCT model_id, dimension_name AS table_name, attribute_name AS column_name, temperature
FROM column_dictionaries
WHERE column_type = 'BASIC_DATA' AND NOT is_row_number AND is_resident
