-- Exact AUC of each external score against the label, ties counting half.
WITH long AS (
  SELECT 'EXT_SOURCE_1' AS feature, EXT_SOURCE_1 AS v, TARGET FROM applications WHERE TARGET IS NOT NULL
  UNION ALL SELECT 'EXT_SOURCE_2', EXT_SOURCE_2, TARGET FROM applications WHERE TARGET IS NOT NULL
  UNION ALL SELECT 'EXT_SOURCE_3', EXT_SOURCE_3, TARGET FROM applications WHERE TARGET IS NOT NULL
), per AS (
  SELECT feature, v, sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN TARGET = 1 THEN 0 ELSE 1 END) AS neg
  FROM long WHERE v IS NOT NULL GROUP BY feature, v
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per
)
SELECT feature, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY feature
