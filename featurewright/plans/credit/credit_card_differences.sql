-- Card statements: missing count over numeric columns and twelve differences.
WITH cleaned AS (
  SELECT * REPLACE (
    CASE WHEN AMT_PAYMENT_CURRENT > 4e6 THEN NULL ELSE AMT_PAYMENT_CURRENT END AS AMT_PAYMENT_CURRENT,
    CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 1e6 THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END AS AMT_CREDIT_LIMIT_ACTUAL)
  FROM credit_card_balance
)
SELECT SK_ID_PREV, MONTHS_BALANCE, CAST(CAST(SK_ID_PREV IS NULL AS INTEGER) + CAST(SK_ID_CURR IS NULL AS INTEGER) + CAST(MONTHS_BALANCE IS NULL AS INTEGER) + CAST(AMT_BALANCE IS NULL AS INTEGER) + CAST(AMT_CREDIT_LIMIT_ACTUAL IS NULL AS INTEGER) + CAST(AMT_DRAWINGS_ATM_CURRENT IS NULL AS INTEGER) + CAST(AMT_DRAWINGS_CURRENT IS NULL AS INTEGER) + CAST(AMT_DRAWINGS_OTHER_CURRENT IS NULL AS INTEGER) + CAST(AMT_DRAWINGS_POS_CURRENT IS NULL AS INTEGER) + CAST(AMT_INST_MIN_REGULARITY IS NULL AS INTEGER) + CAST(AMT_PAYMENT_CURRENT IS NULL AS INTEGER) + CAST(AMT_PAYMENT_TOTAL_CURRENT IS NULL AS INTEGER) + CAST(AMT_RECEIVABLE_PRINCIPAL IS NULL AS INTEGER) + CAST(AMT_RECIVABLE IS NULL AS INTEGER) + CAST(AMT_TOTAL_RECEIVABLE IS NULL AS INTEGER) + CAST(CNT_DRAWINGS_ATM_CURRENT IS NULL AS INTEGER) + CAST(CNT_DRAWINGS_CURRENT IS NULL AS INTEGER) + CAST(CNT_DRAWINGS_OTHER_CURRENT IS NULL AS INTEGER) + CAST(CNT_DRAWINGS_POS_CURRENT IS NULL AS INTEGER) + CAST(CNT_INSTALMENT_MATURE_CUM IS NULL AS INTEGER) + CAST(SK_DPD IS NULL AS INTEGER) + CAST(SK_DPD_DEF IS NULL AS INTEGER) AS INTEGER) AS cc1,
  SK_DPD - MONTHS_BALANCE AS cc2,
  SK_DPD_DEF - MONTHS_BALANCE AS cc3,
  SK_DPD - SK_DPD_DEF AS cc4,
  AMT_TOTAL_RECEIVABLE - AMT_RECIVABLE AS cc5,
  AMT_TOTAL_RECEIVABLE - AMT_RECEIVABLE_PRINCIPAL AS cc6,
  AMT_RECIVABLE - AMT_RECEIVABLE_PRINCIPAL AS cc7,
  AMT_BALANCE - AMT_RECIVABLE AS cc8,
  AMT_BALANCE - AMT_RECEIVABLE_PRINCIPAL AS cc9,
  AMT_BALANCE - AMT_TOTAL_RECEIVABLE AS cc10,
  AMT_DRAWINGS_CURRENT - AMT_DRAWINGS_ATM_CURRENT AS cc11,
  AMT_DRAWINGS_CURRENT - AMT_DRAWINGS_OTHER_CURRENT AS cc12,
  AMT_DRAWINGS_CURRENT - AMT_DRAWINGS_POS_CURRENT AS cc13
FROM cleaned
