-- Invalid employment days replaced by an ordinary least-squares line on DAYS_BIRTH.
WITH kept AS (SELECT * FROM applications WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)),
fit AS (
  SELECT regr_slope(DAYS_EMPLOYED, DAYS_BIRTH) AS b, regr_intercept(DAYS_EMPLOYED, DAYS_BIRTH) AS a
  FROM kept WHERE DAYS_EMPLOYED < 0
)
SELECT SK_ID_CURR,
  CASE WHEN DAYS_EMPLOYED >= 0 THEN a + b * DAYS_BIRTH ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS DAYS_EMPLOYED,
  coalesce(DAYS_EMPLOYED >= 0, false) AS imputed
FROM kept, fit
