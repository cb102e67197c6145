-- Ordinal passenger features: title, sex, banded imputed age, alone flag, port and banded fare.
WITH p AS (SELECT *, CASE WHEN Survived IS NOT NULL THEN 'train' ELSE 'test' END AS split,
                  nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS rt FROM passengers),
am AS (SELECT split, Sex, Pclass, quantile_cont(Age, 0.5) AS m FROM p GROUP BY ALL),
fm AS (SELECT split, quantile_cont(Fare, 0.5) AS f FROM p GROUP BY split),
mode AS (SELECT arg_min(Embarked, (-n, Embarked)) AS e FROM (SELECT Embarked, count(*) AS n FROM passengers
         WHERE Survived IS NOT NULL AND Embarked IS NOT NULL GROUP BY Embarked)),
x AS (
  SELECT p.*, coalesce(p.Age, floor(am.m)) AS age2, coalesce(p.Fare, fm.f) AS fare2, coalesce(p.Embarked, mode.e) AS port
  FROM p LEFT JOIN am ON p.split = am.split AND p.Sex = am.Sex AND p.Pclass = am.Pclass
  LEFT JOIN fm ON p.split = fm.split, mode
)
SELECT PassengerId, Survived, Pclass,
  CASE CASE WHEN rt IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona') THEN 'Other'
            WHEN rt IN ('Mlle', 'Ms') THEN 'Miss' WHEN rt = 'Mme' THEN 'Mrs' ELSE rt END
    WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mrs' THEN 3 WHEN 'Master' THEN 4 WHEN 'Other' THEN 5 ELSE 0 END AS Title,
  CASE Sex WHEN 'female' THEN 1 WHEN 'male' THEN 0 END AS Sex,
  CASE WHEN age2 > 0 AND age2 <= 6 THEN 0 WHEN age2 > 6 AND age2 <= 12 THEN 1 WHEN age2 > 12 AND age2 <= 18 THEN 2
       WHEN age2 > 18 AND age2 <= 25 THEN 3 WHEN age2 > 25 AND age2 <= 35 THEN 4 WHEN age2 > 35 AND age2 <= 60 THEN 5
       WHEN age2 > 60 AND age2 <= 100 THEN 6 END AS Age,
  CASE WHEN SibSp = 0 AND Parch = 0 THEN 1 ELSE 0 END AS isAlone,
  CASE port WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS Embarked,
  CASE WHEN fare2 > -0.05 AND fare2 <= 7.854 THEN 0 WHEN fare2 > 7.854 AND fare2 <= 10.5 THEN 1
       WHEN fare2 > 10.5 AND fare2 <= 21.679 THEN 2 WHEN fare2 > 21.679 AND fare2 <= 39.688 THEN 3
       WHEN fare2 > 39.688 AND fare2 <= 512.33 THEN 4 END AS Fare
FROM x
