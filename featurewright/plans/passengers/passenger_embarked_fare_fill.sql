-- Port filled by the train mode (smallest on ties), fare by the global median, fare flags.
WITH mode AS (
  SELECT arg_min(Embarked, (-n, Embarked)) AS e
  FROM (SELECT Embarked, count(*) AS n FROM passengers WHERE Survived IS NOT NULL AND Embarked IS NOT NULL GROUP BY Embarked)
), med AS (SELECT quantile_cont(Fare, 0.5) AS f FROM passengers),
x AS (SELECT PassengerId, coalesce(Embarked, mode.e) AS Embarked, coalesce(Fare, med.f) AS Fare FROM passengers, mode, med)
SELECT PassengerId, Embarked, Fare, CASE WHEN Fare <= 8.662 THEN 1 ELSE 0 END AS Low_Fare,
  CASE WHEN Fare >= 26 THEN 1 ELSE 0 END AS High_Fare
FROM x
