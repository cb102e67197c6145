-- Missing ages filled by the median age of the same merged title and class.
WITH t AS (
  SELECT *, CASE WHEN title IN ('Don', 'Dona', 'Major', 'Capt', 'Jonkheer', 'Rev', 'Col', 'Sir', 'Dr') THEN 'Mr'
       WHEN title IN ('Mlle', 'Ms') THEN 'Miss' WHEN title IN ('the Countess', 'Mme', 'Lady') THEN 'Mrs'
       ELSE title END AS tm
  FROM (SELECT *, CASE WHEN strpos(Name, ', ') > 0 THEN split_part(split_part(Name, ', ', 2), '.', 1) END AS title FROM passengers)
), med AS (SELECT tm, Pclass, quantile_cont(Age, 0.5) AS m FROM t WHERE tm IS NOT NULL GROUP BY tm, Pclass),
f AS (
  SELECT t.PassengerId, coalesce(t.Age, med.m) AS Age, (t.Age IS NULL AND med.m IS NOT NULL) AS imputed
  FROM t LEFT JOIN med ON t.tm = med.tm AND t.Pclass = med.Pclass
)
SELECT PassengerId, Age, imputed, CASE WHEN Age <= 12 THEN 1 ELSE 0 END AS IsChild FROM f
