-- Per bureau credit: month range and count, status counts and shares, latest status, closing month, delinquency.
WITH a AS (
  SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
  count(*) AS MONTHS_BALANCE_SIZE, min(MONTHS_BALANCE) AS MONTHS_BALANCE_LAST,
  CAST(sum(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_0_SUM, avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS STATUS_0_MEAN,
  CAST(sum(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_1_SUM, avg(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0.0 END) AS STATUS_1_MEAN,
  CAST(sum(CASE WHEN STATUS = '2' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_2_SUM, avg(CASE WHEN STATUS = '2' THEN 1.0 ELSE 0.0 END) AS STATUS_2_MEAN,
  CAST(sum(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_3_SUM, avg(CASE WHEN STATUS = '3' THEN 1.0 ELSE 0.0 END) AS STATUS_3_MEAN,
  CAST(sum(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_4_SUM, avg(CASE WHEN STATUS = '4' THEN 1.0 ELSE 0.0 END) AS STATUS_4_MEAN,
  CAST(sum(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_5_SUM, avg(CASE WHEN STATUS = '5' THEN 1.0 ELSE 0.0 END) AS STATUS_5_MEAN,
  CAST(sum(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_C_SUM, avg(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS STATUS_C_MEAN,
  CAST(sum(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS BIGINT) AS STATUS_X_SUM, avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS STATUS_X_MEAN,
  min(CASE WHEN STATUS = 'C' THEN MONTHS_BALANCE END) AS Closed_Balance,
  arg_min(STATUS, (-MONTHS_BALANCE, STATUS)) FILTER (WHERE STATUS IS NOT NULL) AS latest
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
)
SELECT SK_ID_BUREAU, MONTHS_BALANCE_MIN, MONTHS_BALANCE_MAX, MONTHS_BALANCE_SIZE, MONTHS_BALANCE_LAST, STATUS_0_SUM, STATUS_0_MEAN, STATUS_1_SUM, STATUS_1_MEAN, STATUS_2_SUM, STATUS_2_MEAN, STATUS_3_SUM, STATUS_3_MEAN, STATUS_4_SUM, STATUS_4_MEAN, STATUS_5_SUM, STATUS_5_MEAN, STATUS_C_SUM, STATUS_C_MEAN, STATUS_X_SUM, STATUS_X_MEAN,
  Closed_Balance, MONTHS_BALANCE_LAST - Closed_Balance AS Month_closed_to_end,
  STATUS_1_SUM + STATUS_2_SUM + STATUS_3_SUM + STATUS_4_SUM + STATUS_5_SUM AS Non_zero_DPD_cnt,
  (STATUS_1_MEAN + STATUS_2_MEAN + STATUS_3_MEAN + STATUS_4_MEAN + STATUS_5_MEAN) / 5.0 AS Non_zero_DPD_ratio,
  CASE WHEN latest = '0' THEN 1 ELSE 0 END AS Latest_Status_0,
  CASE WHEN latest = '1' THEN 1 ELSE 0 END AS Latest_Status_1,
  CASE WHEN latest = '2' THEN 1 ELSE 0 END AS Latest_Status_2,
  CASE WHEN latest = '3' THEN 1 ELSE 0 END AS Latest_Status_3,
  CASE WHEN latest = '4' THEN 1 ELSE 0 END AS Latest_Status_4,
  CASE WHEN latest = '5' THEN 1 ELSE 0 END AS Latest_Status_5,
  CASE WHEN latest = 'C' THEN 1 ELSE 0 END AS Latest_Status_C,
  CASE WHEN latest = 'X' THEN 1 ELSE 0 END AS Latest_Status_X
FROM a
