-- Strongest positive and negative Pearson correlations of numeric application columns with the label.
WITH t AS (SELECT * FROM applications WHERE TARGET IS NOT NULL),
c AS (
  SELECT 'CNT_CHILDREN' AS col, CASE WHEN regr_count(TARGET, CAST(CNT_CHILDREN AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(CNT_CHILDREN AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(CNT_CHILDREN AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(CNT_CHILDREN AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(CNT_CHILDREN AS DOUBLE)) * regr_syy(TARGET, CAST(CNT_CHILDREN AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_INCOME_TOTAL' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_INCOME_TOTAL AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_CREDIT' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_CREDIT AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_CREDIT AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_CREDIT AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_CREDIT AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_CREDIT AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_CREDIT AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_ANNUITY' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_ANNUITY AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_ANNUITY AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_ANNUITY AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_ANNUITY AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_ANNUITY AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_ANNUITY AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_GOODS_PRICE' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_GOODS_PRICE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REGION_POPULATION_RELATIVE' AS col, CASE WHEN regr_count(TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) * regr_syy(TARGET, CAST(REGION_POPULATION_RELATIVE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DAYS_BIRTH' AS col, CASE WHEN regr_count(TARGET, CAST(DAYS_BIRTH AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DAYS_BIRTH AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DAYS_BIRTH AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DAYS_BIRTH AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DAYS_BIRTH AS DOUBLE)) * regr_syy(TARGET, CAST(DAYS_BIRTH AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DAYS_EMPLOYED' AS col, CASE WHEN regr_count(TARGET, CAST(DAYS_EMPLOYED AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DAYS_EMPLOYED AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DAYS_EMPLOYED AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DAYS_EMPLOYED AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DAYS_EMPLOYED AS DOUBLE)) * regr_syy(TARGET, CAST(DAYS_EMPLOYED AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DAYS_REGISTRATION' AS col, CASE WHEN regr_count(TARGET, CAST(DAYS_REGISTRATION AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DAYS_REGISTRATION AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DAYS_REGISTRATION AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DAYS_REGISTRATION AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DAYS_REGISTRATION AS DOUBLE)) * regr_syy(TARGET, CAST(DAYS_REGISTRATION AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DAYS_ID_PUBLISH' AS col, CASE WHEN regr_count(TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE)) * regr_syy(TARGET, CAST(DAYS_ID_PUBLISH AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'OWN_CAR_AGE' AS col, CASE WHEN regr_count(TARGET, CAST(OWN_CAR_AGE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(OWN_CAR_AGE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(OWN_CAR_AGE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(OWN_CAR_AGE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(OWN_CAR_AGE AS DOUBLE)) * regr_syy(TARGET, CAST(OWN_CAR_AGE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_MOBIL' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_MOBIL AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_MOBIL AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_MOBIL AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_MOBIL AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_MOBIL AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_MOBIL AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_EMP_PHONE' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_EMP_PHONE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_EMP_PHONE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_EMP_PHONE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_EMP_PHONE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_EMP_PHONE AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_EMP_PHONE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_WORK_PHONE' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_WORK_PHONE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_WORK_PHONE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_WORK_PHONE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_WORK_PHONE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_WORK_PHONE AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_WORK_PHONE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_CONT_MOBILE' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_CONT_MOBILE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_CONT_MOBILE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_CONT_MOBILE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_CONT_MOBILE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_CONT_MOBILE AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_CONT_MOBILE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_PHONE' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_PHONE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_PHONE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_PHONE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_PHONE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_PHONE AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_PHONE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_EMAIL' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_EMAIL AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_EMAIL AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_EMAIL AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_EMAIL AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_EMAIL AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_EMAIL AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'CNT_FAM_MEMBERS' AS col, CASE WHEN regr_count(TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE)) * regr_syy(TARGET, CAST(CNT_FAM_MEMBERS AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REGION_RATING_CLIENT' AS col, CASE WHEN regr_count(TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE)) * regr_syy(TARGET, CAST(REGION_RATING_CLIENT AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REGION_RATING_CLIENT_W_CITY' AS col, CASE WHEN regr_count(TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE)) * regr_syy(TARGET, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'HOUR_APPR_PROCESS_START' AS col, CASE WHEN regr_count(TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) * regr_syy(TARGET, CAST(HOUR_APPR_PROCESS_START AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REG_REGION_NOT_LIVE_REGION' AS col, CASE WHEN regr_count(TARGET, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE)) * regr_syy(TARGET, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REG_REGION_NOT_WORK_REGION' AS col, CASE WHEN regr_count(TARGET, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE)) * regr_syy(TARGET, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'LIVE_REGION_NOT_WORK_REGION' AS col, CASE WHEN regr_count(TARGET, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE)) * regr_syy(TARGET, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REG_CITY_NOT_LIVE_CITY' AS col, CASE WHEN regr_count(TARGET, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE)) * regr_syy(TARGET, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'REG_CITY_NOT_WORK_CITY' AS col, CASE WHEN regr_count(TARGET, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE)) * regr_syy(TARGET, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'LIVE_CITY_NOT_WORK_CITY' AS col, CASE WHEN regr_count(TARGET, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE)) * regr_syy(TARGET, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'EXT_SOURCE_1' AS col, CASE WHEN regr_count(TARGET, CAST(EXT_SOURCE_1 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(EXT_SOURCE_1 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(EXT_SOURCE_1 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(EXT_SOURCE_1 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(EXT_SOURCE_1 AS DOUBLE)) * regr_syy(TARGET, CAST(EXT_SOURCE_1 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'EXT_SOURCE_2' AS col, CASE WHEN regr_count(TARGET, CAST(EXT_SOURCE_2 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(EXT_SOURCE_2 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(EXT_SOURCE_2 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(EXT_SOURCE_2 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(EXT_SOURCE_2 AS DOUBLE)) * regr_syy(TARGET, CAST(EXT_SOURCE_2 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'EXT_SOURCE_3' AS col, CASE WHEN regr_count(TARGET, CAST(EXT_SOURCE_3 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(EXT_SOURCE_3 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(EXT_SOURCE_3 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(EXT_SOURCE_3 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(EXT_SOURCE_3 AS DOUBLE)) * regr_syy(TARGET, CAST(EXT_SOURCE_3 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'APARTMENTS_AVG' AS col, CASE WHEN regr_count(TARGET, CAST(APARTMENTS_AVG AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(APARTMENTS_AVG AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(APARTMENTS_AVG AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(APARTMENTS_AVG AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(APARTMENTS_AVG AS DOUBLE)) * regr_syy(TARGET, CAST(APARTMENTS_AVG AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'BASEMENTAREA_AVG' AS col, CASE WHEN regr_count(TARGET, CAST(BASEMENTAREA_AVG AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(BASEMENTAREA_AVG AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(BASEMENTAREA_AVG AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(BASEMENTAREA_AVG AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(BASEMENTAREA_AVG AS DOUBLE)) * regr_syy(TARGET, CAST(BASEMENTAREA_AVG AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'YEARS_BEGINEXPLUATATION_AVG' AS col, CASE WHEN regr_count(TARGET, CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE)) * regr_syy(TARGET, CAST(YEARS_BEGINEXPLUATATION_AVG AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'LIVINGAREA_AVG' AS col, CASE WHEN regr_count(TARGET, CAST(LIVINGAREA_AVG AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(LIVINGAREA_AVG AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(LIVINGAREA_AVG AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(LIVINGAREA_AVG AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(LIVINGAREA_AVG AS DOUBLE)) * regr_syy(TARGET, CAST(LIVINGAREA_AVG AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'TOTALAREA_MODE' AS col, CASE WHEN regr_count(TARGET, CAST(TOTALAREA_MODE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(TOTALAREA_MODE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(TOTALAREA_MODE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(TOTALAREA_MODE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(TOTALAREA_MODE AS DOUBLE)) * regr_syy(TARGET, CAST(TOTALAREA_MODE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS col, CASE WHEN regr_count(TARGET, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) * regr_syy(TARGET, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS col, CASE WHEN regr_count(TARGET, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE)) * regr_syy(TARGET, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'OBS_60_CNT_SOCIAL_CIRCLE' AS col, CASE WHEN regr_count(TARGET, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) * regr_syy(TARGET, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DEF_60_CNT_SOCIAL_CIRCLE' AS col, CASE WHEN regr_count(TARGET, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE)) * regr_syy(TARGET, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS col, CASE WHEN regr_count(TARGET, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) * regr_syy(TARGET, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_2' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_2 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_2 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_2 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_2 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_2 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_2 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_3' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_3 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_3 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_3 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_3 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_3 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_3 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_4' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_4 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_4 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_4 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_4 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_4 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_4 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_5' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_5 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_5 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_5 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_5 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_5 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_5 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_6' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_6 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_6 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_6 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_6 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_6 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_6 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_7' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_7 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_7 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_7 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_7 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_7 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_7 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_8' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_8 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_8 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_8 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_8 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_8 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_8 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_9' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_9 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_9 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_9 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_9 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_9 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_9 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_10' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_10 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_10 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_10 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_10 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_10 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_10 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_11' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_11 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_11 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_11 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_11 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_11 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_11 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_12' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_12 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_12 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_12 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_12 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_12 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_12 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_13' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_13 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_13 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_13 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_13 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_13 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_13 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_14' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_14 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_14 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_14 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_14 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_14 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_14 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_15' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_15 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_15 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_15 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_15 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_15 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_15 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_16' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_16 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_16 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_16 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_16 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_16 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_16 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_17' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_17 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_17 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_17 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_17 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_17 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_17 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_18' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_18 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_18 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_18 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_18 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_18 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_18 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_19' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_19 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_19 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_19 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_19 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_19 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_19 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_20' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_20 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_20 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_20 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_20 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_20 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_20 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'FLAG_DOCUMENT_21' AS col, CASE WHEN regr_count(TARGET, CAST(FLAG_DOCUMENT_21 AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(FLAG_DOCUMENT_21 AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(FLAG_DOCUMENT_21 AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(FLAG_DOCUMENT_21 AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(FLAG_DOCUMENT_21 AS DOUBLE)) * regr_syy(TARGET, CAST(FLAG_DOCUMENT_21 AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE))) END AS corr FROM t
  UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS col, CASE WHEN regr_count(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) >= 2 AND regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) > 0 AND regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) > 0 THEN regr_sxy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) / sqrt(regr_sxx(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) * regr_syy(TARGET, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE))) END AS corr FROM t
), r AS (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY corr DESC, col) AS INTEGER) AS rank, col, corr FROM c WHERE corr IS NOT NULL
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY corr ASC, col) AS INTEGER), col, corr FROM c WHERE corr IS NOT NULL
)
SELECT side, rank, col AS "column", corr FROM r WHERE rank <= 15
