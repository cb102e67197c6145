-- Class-balanced folds: within a class, applicants ordered by the seeded hash are dealt to 10 folds in turn.
WITH t AS (SELECT DISTINCT SK_ID_CURR, CAST(TARGET AS INTEGER) AS TARGET, CAST(('0x' || substr(md5('1001:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS UBIGINT) AS h FROM applications WHERE TARGET IS NOT NULL)
SELECT SK_ID_CURR, TARGET, CAST((row_number() OVER (PARTITION BY TARGET ORDER BY h, SK_ID_CURR) - 1) % 10 AS INTEGER) AS fold
FROM t
