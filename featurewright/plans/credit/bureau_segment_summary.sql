-- Active and closed bureau credit statistics per applicant.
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
SELECT SK_ID_CURR,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_COUNT, min(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_DAYS_CREDIT_MIN,
  max(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_DAYS_CREDIT_MAX, avg(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_DAYS_CREDIT_MEAN,
  var_samp(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_DAYS_CREDIT_VAR, avg(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_AMT_CREDIT_SUM_MEAN,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) END AS ACTIVE_AMT_CREDIT_SUM_SUM,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_COUNT, min(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_DAYS_CREDIT_MIN,
  max(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_DAYS_CREDIT_MAX, avg(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_DAYS_CREDIT_MEAN,
  var_samp(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_DAYS_CREDIT_VAR, avg(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_AMT_CREDIT_SUM_MEAN,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0.0) END AS CLOSED_AMT_CREDIT_SUM_SUM
FROM kept GROUP BY SK_ID_CURR
