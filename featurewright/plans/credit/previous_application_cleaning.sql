-- Cleaned previous applications: credit ratio, missing count over numeric columns and derived features.
WITH cleaned AS (
  SELECT * REPLACE (
    CASE WHEN DAYS_FIRST_DRAWING = 365243 THEN NULL ELSE DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
    CASE WHEN DAYS_FIRST_DUE = 365243 THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
    CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
    CASE WHEN DAYS_LAST_DUE = 365243 THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE,
    CASE WHEN DAYS_TERMINATION = 365243 THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION,
    CASE WHEN AMT_CREDIT > 6e6 THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
    CASE WHEN SELLERPLACE_AREA > 3.5e6 THEN NULL ELSE SELLERPLACE_AREA END AS SELLERPLACE_AREA)
  FROM previous_application
)
SELECT SK_ID_PREV, SK_ID_CURR,
  CASE WHEN AMT_CREDIT = 0 THEN NULL ELSE AMT_APPLICATION / AMT_CREDIT END AS APP_CREDIT_PERC,
  CAST(CAST(SK_ID_PREV IS NULL AS INTEGER) + CAST(SK_ID_CURR IS NULL AS INTEGER) + CAST(AMT_ANNUITY IS NULL AS INTEGER) + CAST(AMT_APPLICATION IS NULL AS INTEGER) + CAST(AMT_CREDIT IS NULL AS INTEGER) + CAST(AMT_DOWN_PAYMENT IS NULL AS INTEGER) + CAST(AMT_GOODS_PRICE IS NULL AS INTEGER) + CAST(HOUR_APPR_PROCESS_START IS NULL AS INTEGER) + CAST(NFLAG_LAST_APPL_IN_DAY IS NULL AS INTEGER) + CAST(RATE_DOWN_PAYMENT IS NULL AS INTEGER) + CAST(DAYS_DECISION IS NULL AS INTEGER) + CAST(SELLERPLACE_AREA IS NULL AS INTEGER) + CAST(CNT_PAYMENT IS NULL AS INTEGER) + CAST(DAYS_FIRST_DRAWING IS NULL AS INTEGER) + CAST(DAYS_FIRST_DUE IS NULL AS INTEGER) + CAST(DAYS_LAST_DUE_1ST_VERSION IS NULL AS INTEGER) + CAST(DAYS_LAST_DUE IS NULL AS INTEGER) + CAST(DAYS_TERMINATION IS NULL AS INTEGER) + CAST(NFLAG_INSURED_ON_APPROVAL IS NULL AS INTEGER) AS INTEGER) AS prev1,
  AMT_APPLICATION - AMT_CREDIT AS prev2, AMT_APPLICATION - AMT_GOODS_PRICE AS prev3,
  AMT_GOODS_PRICE - AMT_CREDIT AS prev4, DAYS_FIRST_DRAWING - DAYS_FIRST_DUE AS prev5,
  CASE WHEN DAYS_TERMINATION < -500 THEN 1 ELSE 0 END AS prev6
FROM cleaned
