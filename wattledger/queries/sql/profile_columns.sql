SELECT table_name, column_name, ordinal_position AS position,
       replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type, true AS nullable,
       count(*) AS row_count, @count(cell IS NULL) AS null_count,
       CAST((20000 * null_count + row_count) // (2 * row_count) * 0.01 AS DECIMAL(5,2)) AS null_percent,
       @count(cell IS NOT NULL AND @text(cell) IS NULL) AS blanks
FROM raw_cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY 1, 2, 3, 4
