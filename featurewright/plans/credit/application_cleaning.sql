-- Cleaned application columns and the missing-cell count of each kept application.
WITH kept AS (
  SELECT * REPLACE (CASE WHEN FLAG_OWN_CAR = 'N' THEN 0.0 ELSE OWN_CAR_AGE END AS OWN_CAR_AGE)
  FROM applications
  WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)
), counted AS (
  SELECT *, CAST(CAST(SK_ID_CURR IS NULL AS INTEGER) + CAST(NAME_CONTRACT_TYPE IS NULL AS INTEGER) + CAST(CODE_GENDER IS NULL AS INTEGER) + CAST(FLAG_OWN_CAR IS NULL AS INTEGER) + CAST(FLAG_OWN_REALTY IS NULL AS INTEGER) + CAST(CNT_CHILDREN IS NULL AS INTEGER) + CAST(AMT_INCOME_TOTAL IS NULL AS INTEGER) + CAST(AMT_CREDIT IS NULL AS INTEGER) + CAST(AMT_ANNUITY IS NULL AS INTEGER) + CAST(AMT_GOODS_PRICE IS NULL AS INTEGER) + CAST(NAME_TYPE_SUITE IS NULL AS INTEGER) + CAST(NAME_INCOME_TYPE IS NULL AS INTEGER) + CAST(NAME_EDUCATION_TYPE IS NULL AS INTEGER) + CAST(NAME_FAMILY_STATUS IS NULL AS INTEGER) + CAST(NAME_HOUSING_TYPE IS NULL AS INTEGER) + CAST(REGION_POPULATION_RELATIVE IS NULL AS INTEGER) + CAST(DAYS_BIRTH IS NULL AS INTEGER) + CAST(DAYS_EMPLOYED IS NULL AS INTEGER) + CAST(DAYS_REGISTRATION IS NULL AS INTEGER) + CAST(DAYS_ID_PUBLISH IS NULL AS INTEGER) + CAST(OWN_CAR_AGE IS NULL AS INTEGER) + CAST(FLAG_MOBIL IS NULL AS INTEGER) + CAST(FLAG_EMP_PHONE IS NULL AS INTEGER) + CAST(FLAG_WORK_PHONE IS NULL AS INTEGER) + CAST(FLAG_CONT_MOBILE IS NULL AS INTEGER) + CAST(FLAG_PHONE IS NULL AS INTEGER) + CAST(FLAG_EMAIL IS NULL AS INTEGER) + CAST(OCCUPATION_TYPE IS NULL AS INTEGER) + CAST(CNT_FAM_MEMBERS IS NULL AS INTEGER) + CAST(REGION_RATING_CLIENT IS NULL AS INTEGER) + CAST(REGION_RATING_CLIENT_W_CITY IS NULL AS INTEGER) + CAST(WEEKDAY_APPR_PROCESS_START IS NULL AS INTEGER) + CAST(HOUR_APPR_PROCESS_START IS NULL AS INTEGER) + CAST(REG_REGION_NOT_LIVE_REGION IS NULL AS INTEGER) + CAST(REG_REGION_NOT_WORK_REGION IS NULL AS INTEGER) + CAST(LIVE_REGION_NOT_WORK_REGION IS NULL AS INTEGER) + CAST(REG_CITY_NOT_LIVE_CITY IS NULL AS INTEGER) + CAST(REG_CITY_NOT_WORK_CITY IS NULL AS INTEGER) + CAST(LIVE_CITY_NOT_WORK_CITY IS NULL AS INTEGER) + CAST(ORGANIZATION_TYPE IS NULL AS INTEGER) + CAST(EXT_SOURCE_1 IS NULL AS INTEGER) + CAST(EXT_SOURCE_2 IS NULL AS INTEGER) + CAST(EXT_SOURCE_3 IS NULL AS INTEGER) + CAST(APARTMENTS_AVG IS NULL AS INTEGER) + CAST(BASEMENTAREA_AVG IS NULL AS INTEGER) + CAST(YEARS_BEGINEXPLUATATION_AVG IS NULL AS INTEGER) + CAST(LIVINGAREA_AVG IS NULL AS INTEGER) + CAST(TOTALAREA_MODE IS NULL AS INTEGER) + CAST(FONDKAPREMONT_MODE IS NULL AS INTEGER) + CAST(HOUSETYPE_MODE IS NULL AS INTEGER) + CAST(WALLSMATERIAL_MODE IS NULL AS INTEGER) + CAST(EMERGENCYSTATE_MODE IS NULL AS INTEGER) + CAST(OBS_30_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(DEF_30_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(OBS_60_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(DEF_60_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(DAYS_LAST_PHONE_CHANGE IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_2 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_3 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_4 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_5 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_6 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_7 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_8 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_9 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_10 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_11 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_12 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_13 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_14 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_15 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_16 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_17 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_18 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_19 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_20 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_21 IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_HOUR IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_DAY IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_WEEK IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_MON IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_QRT IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_YEAR IS NULL AS INTEGER) AS INTEGER) AS num_missing FROM kept
), cleaned AS (
  SELECT * REPLACE (
    CASE WHEN OWN_CAR_AGE > 80 THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
    CASE WHEN REGION_RATING_CLIENT_W_CITY < 0 THEN NULL ELSE REGION_RATING_CLIENT_W_CITY END AS REGION_RATING_CLIENT_W_CITY,
    CASE WHEN AMT_INCOME_TOTAL > 1e8 THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
    CASE WHEN AMT_REQ_CREDIT_BUREAU_QRT > 10 THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END AS AMT_REQ_CREDIT_BUREAU_QRT,
    CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE > 40 THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE)
  FROM counted
)
SELECT SK_ID_CURR, TARGET, OWN_CAR_AGE, DAYS_EMPLOYED, REGION_RATING_CLIENT_W_CITY, AMT_INCOME_TOTAL,
       AMT_REQ_CREDIT_BUREAU_QRT, OBS_30_CNT_SOCIAL_CIRCLE, num_missing
FROM cleaned
