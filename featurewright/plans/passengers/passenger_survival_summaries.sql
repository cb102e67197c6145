-- Class-by-outcome counts of train passengers and survival by regex title.
SELECT 'crosstab' AS part, CAST(Pclass AS VARCHAR) AS key,
  count(*) FILTER (WHERE Survived = 0) AS died, count(*) FILTER (WHERE Survived = 1) AS survived,
  CAST(NULL AS DOUBLE) AS rate, CAST(NULL AS BIGINT) AS unlabeled
FROM passengers WHERE Survived IS NOT NULL GROUP BY Pclass
UNION ALL
SELECT 'title', nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), ''),
  count(*) FILTER (WHERE Survived = 0), count(*) FILTER (WHERE Survived = 1),
  avg(Survived), count(*) FILTER (WHERE Survived IS NULL)
FROM passengers GROUP BY 2
