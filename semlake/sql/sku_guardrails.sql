WITH t AS (
    SELECT page_id, fetched_at, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tbl
    FROM limit_pages WHERE regexp_matches(html, '(?is)<table\b')
), r AS (
    SELECT page_id, fetched_at, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS rows FROM t
), d AS (
    SELECT page_id, fetched_at, rows[1] AS header_row, unnest(rows[2:]) AS row,
           unnest(range(CAST(len(rows) - 1 AS BIGINT))) AS row_index
    FROM r
), cells AS (
    SELECT page_id, fetched_at, CAST(row_index AS INTEGER) AS row_index,
           list_transform(regexp_extract_all(header_row, '(?is)<th\b[^>]*>(.*?)</th>', 1),
                          lambda h: trim(regexp_replace(h, '<[^>]*>', '', 'g'))) AS header,
           list_transform(regexp_extract_all(row, '(?is)<td\b[^>]*>(.*?)</td>', 1),
                          lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'))) AS cells
    FROM d
), limits AS (
    SELECT page_id, fetched_at, row_index, unnest(string_split(cells[1], '/')) AS sku,
           TRY_CAST(cells[2] AS BIGINT) AS files_per_table, TRY_CAST(cells[3] AS BIGINT) AS row_groups_per_table,
           TRY_CAST(cells[4] AS BIGINT) AS rows_per_table_millions, TRY_CAST(cells[5] AS BIGINT) AS max_model_size_gb,
           TRY_CAST(cells[6] AS BIGINT) AS max_memory_gb
    FROM cells
)
SELECT page_id, row_index, sku, files_per_table, row_groups_per_table, rows_per_table_millions, max_model_size_gb,
       max_memory_gb
FROM limits
