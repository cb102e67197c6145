-- Family-outcome flags by surname, family band, ticket and cabin flags.
WITH p AS (SELECT *, split_part(Name, ',', 1) AS surname, SibSp + Parch AS fam FROM passengers),
dead AS (SELECT DISTINCT surname FROM p WHERE Sex = 'female' AND Age >= 12 AND Survived = 0 AND fam > 0),
alive AS (SELECT DISTINCT surname FROM p WHERE Sex = 'male' AND Age >= 12 AND Survived = 1 AND fam > 0)
SELECT PassengerId,
  CASE WHEN p.surname IN (SELECT surname FROM dead) THEN 0 ELSE 1 END AS Dead_female_family,
  CASE WHEN p.surname IN (SELECT surname FROM alive) THEN 0 ELSE 1 END AS Survive_male_family,
  CASE WHEN fam = 0 THEN 'Alone' WHEN fam <= 3 THEN 'Small' ELSE 'Big' END AS FamilySize,
  CASE WHEN substr(Ticket, 1, 1) IN ('1', '2', 'P') THEN 1 ELSE 0 END AS High_Survival_Ticket,
  CASE WHEN substr(Ticket, 1, 1) IN ('A', 'W', '3', '7') THEN 1 ELSE 0 END AS Low_Survival_Ticket,
  CASE WHEN Cabin IS NOT NULL THEN 1 ELSE 0 END AS Cabin_isNull
FROM p
