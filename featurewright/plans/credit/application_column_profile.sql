-- Position, name, SQL type, non-null count and row count of every applications column.
WITH counts AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM applications) ON COLUMNS(*) INTO NAME col VALUE non_null
), cols AS (
  SELECT ordinal_position, column_name, data_type FROM information_schema.columns WHERE table_name = 'applications'
)
SELECT CAST(cols.ordinal_position AS INTEGER) AS position, cols.column_name AS "column",
  CASE cols.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
       WHEN 'VARCHAR' THEN 'string' ELSE lower(cols.data_type) END AS type,
  CAST(counts.non_null AS BIGINT) AS non_null, (SELECT count(*) FROM applications) AS rows
FROM cols JOIN counts ON cols.column_name = counts.col
