-- count, distinct values, most frequent value (smallest on ties) and its frequency per string column.
WITH long AS (
  SELECT 'NAME_CONTRACT_TYPE' AS col, NAME_CONTRACT_TYPE AS v FROM applications
  UNION ALL SELECT 'CODE_GENDER' AS col, CODE_GENDER AS v FROM applications
  UNION ALL SELECT 'FLAG_OWN_CAR' AS col, FLAG_OWN_CAR AS v FROM applications
  UNION ALL SELECT 'FLAG_OWN_REALTY' AS col, FLAG_OWN_REALTY AS v FROM applications
  UNION ALL SELECT 'NAME_TYPE_SUITE' AS col, NAME_TYPE_SUITE AS v FROM applications
  UNION ALL SELECT 'NAME_INCOME_TYPE' AS col, NAME_INCOME_TYPE AS v FROM applications
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS col, NAME_EDUCATION_TYPE AS v FROM applications
  UNION ALL SELECT 'NAME_FAMILY_STATUS' AS col, NAME_FAMILY_STATUS AS v FROM applications
  UNION ALL SELECT 'NAME_HOUSING_TYPE' AS col, NAME_HOUSING_TYPE AS v FROM applications
  UNION ALL SELECT 'OCCUPATION_TYPE' AS col, OCCUPATION_TYPE AS v FROM applications
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START' AS col, WEEKDAY_APPR_PROCESS_START AS v FROM applications
  UNION ALL SELECT 'ORGANIZATION_TYPE' AS col, ORGANIZATION_TYPE AS v FROM applications
  UNION ALL SELECT 'FONDKAPREMONT_MODE' AS col, FONDKAPREMONT_MODE AS v FROM applications
  UNION ALL SELECT 'HOUSETYPE_MODE' AS col, HOUSETYPE_MODE AS v FROM applications
  UNION ALL SELECT 'WALLSMATERIAL_MODE' AS col, WALLSMATERIAL_MODE AS v FROM applications
  UNION ALL SELECT 'EMERGENCYSTATE_MODE' AS col, EMERGENCYSTATE_MODE AS v FROM applications
), counts AS (SELECT col, v, count(*) AS n FROM long GROUP BY col, v)
SELECT col AS "column", CAST(coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS count,
  count(*) FILTER (WHERE v IS NOT NULL) AS unique,
  arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS top, max(n) FILTER (WHERE v IS NOT NULL) AS freq
FROM counts GROUP BY col
