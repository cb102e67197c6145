-- Dense cluster numbers of repeat-applicant groups in ascending key order.
WITH rows AS (
  SELECT SK_ID_CURR, DAYS_REGISTRATION - DAYS_BIRTH AS REG_TO_BIR, DAYS_ID_PUBLISH - DAYS_BIRTH AS ID_TO_BIR,
         CODE_GENDER, REGION_POPULATION_RELATIVE
  FROM applications WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)
), kept AS (SELECT * FROM rows WHERE REG_TO_BIR > 0),
groups AS (
  SELECT REG_TO_BIR, ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE, count(*) AS size
  FROM kept GROUP BY ALL HAVING count(*) >= 2
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY REG_TO_BIR, ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE) - 1 AS cluster
  FROM groups
)
SELECT k.SK_ID_CURR, n.cluster, n.size
FROM kept k JOIN numbered n USING (REG_TO_BIR, ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE)
