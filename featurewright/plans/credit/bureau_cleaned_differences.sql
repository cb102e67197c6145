-- Cleaned bureau credits with eight named differences.
WITH cleaned AS (
  SELECT * REPLACE (
    CASE WHEN AMT_ANNUITY > 8e7 THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN AMT_CREDIT_SUM > 3e8 THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
    CASE WHEN AMT_CREDIT_SUM_DEBT > 1e8 THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT,
    CASE WHEN AMT_CREDIT_MAX_OVERDUE > 8e7 THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE,
    CASE WHEN DAYS_ENDDATE_FACT < -10000 THEN NULL ELSE DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT,
    CASE WHEN DAYS_CREDIT_UPDATE > 0 OR DAYS_CREDIT_UPDATE < -40000 THEN NULL ELSE DAYS_CREDIT_UPDATE END AS DAYS_CREDIT_UPDATE,
    CASE WHEN DAYS_CREDIT_ENDDATE < -10000 THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE)
  FROM bureau
), kept AS (SELECT * FROM cleaned WHERE NOT coalesce(DAYS_ENDDATE_FACT < DAYS_CREDIT, false))
SELECT SK_ID_BUREAU, SK_ID_CURR,
  CAST(AMT_CREDIT_SUM AS DOUBLE) - CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE) AS bureau1,
  CAST(AMT_CREDIT_SUM AS DOUBLE) - CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE) AS bureau2,
  CAST(AMT_CREDIT_SUM AS DOUBLE) - CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE) AS bureau3,
  CAST(DAYS_CREDIT AS DOUBLE) - CAST(CREDIT_DAY_OVERDUE AS DOUBLE) AS bureau4,
  CAST(DAYS_CREDIT AS DOUBLE) - CAST(DAYS_CREDIT_ENDDATE AS DOUBLE) AS bureau5,
  CAST(DAYS_CREDIT AS DOUBLE) - CAST(DAYS_ENDDATE_FACT AS DOUBLE) AS bureau6,
  CAST(DAYS_CREDIT_ENDDATE AS DOUBLE) - CAST(DAYS_ENDDATE_FACT AS DOUBLE) AS bureau7,
  CAST(DAYS_CREDIT_UPDATE AS DOUBLE) - CAST(DAYS_CREDIT_ENDDATE AS DOUBLE) AS bureau8
FROM kept
