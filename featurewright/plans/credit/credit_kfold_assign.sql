-- Hash folds (seed 1001, k = 10) of labelled applications.
SELECT DISTINCT SK_ID_CURR, CAST(CAST(('0x' || substr(md5('1001:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS fold
FROM applications WHERE TARGET IS NOT NULL
