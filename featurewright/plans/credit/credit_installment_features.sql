-- Instalment payment aggregates per applicant.
WITH cleaned AS (
  SELECT * REPLACE (
    CASE WHEN NUM_INSTALMENT_VERSION > 70 THEN NULL ELSE NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION,
    CASE WHEN DAYS_ENTRY_PAYMENT < -4000 THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT)
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
), d AS (
  SELECT *,
    CASE WHEN AMT_INSTALMENT = 0 THEN NULL ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_PERC,
    AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
    DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS ins1,
    CASE WHEN NUM_INSTALMENT_NUMBER = 100 THEN 1 ELSE 0 END AS ins2,
    CASE WHEN DAYS_INSTALMENT > NUM_INSTALMENT_NUMBER * 50 / 3 - 11500 / 3 THEN 1 ELSE 0 END AS ins3,
    CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS DPD,
    CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS DBD
  FROM cleaned
)
SELECT SK_ID_CURR,
  count(DISTINCT NUM_INSTALMENT_VERSION) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
  max(DPD) AS INSTAL_DPD_MAX, avg(DPD) AS INSTAL_DPD_MEAN, coalesce(sum(DPD), 0) AS INSTAL_DPD_SUM,
  max(DBD) AS INSTAL_DBD_MAX, avg(DBD) AS INSTAL_DBD_MEAN, coalesce(sum(DBD), 0) AS INSTAL_DBD_SUM,
  avg(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MEAN, var_samp(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_VAR,
  avg(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MEAN, var_samp(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_VAR,
  max(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MAX, avg(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MEAN,
  coalesce(sum(AMT_INSTALMENT), 0) AS INSTAL_AMT_INSTALMENT_SUM,
  min(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MAX,
  avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN, coalesce(sum(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM,
  max(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX, avg(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
  coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
  max(ins1) AS INSTAL_ins1_MAX, avg(ins1) AS INSTAL_ins1_MEAN,
  max(ins2) AS INSTAL_ins2_MAX, avg(ins2) AS INSTAL_ins2_MEAN,
  max(ins3) AS INSTAL_ins3_MAX, avg(ins3) AS INSTAL_ins3_MEAN,
  count(*) AS INSTAL_COUNT
FROM d GROUP BY SK_ID_CURR
