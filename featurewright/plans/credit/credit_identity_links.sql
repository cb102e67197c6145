-- Labels of the next and preceding application of the same person.
WITH rows AS (
  SELECT SK_ID_CURR, TARGET, DAYS_BIRTH, DAYS_REGISTRATION - DAYS_BIRTH AS REG_TO_BIR,
         DAYS_ID_PUBLISH - DAYS_BIRTH AS ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE
  FROM applications WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)
)
SELECT SK_ID_CURR,
  CAST(lead(TARGET) OVER w AS DOUBLE) AS prev_TARGET,
  CAST(lag(TARGET) OVER w AS DOUBLE) AS succ_TARGET
FROM rows WHERE REG_TO_BIR > 0
WINDOW w AS (PARTITION BY REG_TO_BIR, ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE ORDER BY DAYS_BIRTH, SK_ID_CURR)
