-- Default rate by the label of the same person's next and preceding application.
WITH rows AS (
  SELECT SK_ID_CURR, TARGET, DAYS_BIRTH, DAYS_REGISTRATION - DAYS_BIRTH AS REG_TO_BIR,
         DAYS_ID_PUBLISH - DAYS_BIRTH AS ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE
  FROM applications WHERE DAYS_REGISTRATION - DAYS_BIRTH > 0
), links AS (
  SELECT TARGET, lead(TARGET) OVER w AS next_label, lag(TARGET) OVER w AS preceding_label FROM rows
  WINDOW w AS (PARTITION BY REG_TO_BIR, ID_TO_BIR, CODE_GENDER, REGION_POPULATION_RELATIVE ORDER BY DAYS_BIRTH, SK_ID_CURR)
), named AS (
  SELECT 'prev_TARGET' AS link, next_label AS neighbour_target, TARGET FROM links
  UNION ALL SELECT 'succ_TARGET', preceding_label, TARGET FROM links
)
SELECT link, CAST(neighbour_target AS INTEGER) AS neighbour_target, avg(TARGET) AS rate,
       count(*) FILTER (WHERE TARGET IS NULL) AS unlabeled
FROM named WHERE neighbour_target IS NOT NULL GROUP BY 1, 2
