SELECT column_index::INTEGER AS position, column_name,
  CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                 WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
    AS data_type,
  (SELECT count(*) FROM taxi_trips) AS row_count
FROM duckdb_columns() WHERE table_name = 'taxi_trips'
