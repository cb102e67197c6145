-- Sex, port and ticket coded by binary sort order of their distinct values.
WITH s AS (SELECT Sex AS v, CAST(row_number() OVER (ORDER BY Sex) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT Sex FROM passengers WHERE Sex IS NOT NULL)),
e AS (SELECT Embarked AS v, CAST(row_number() OVER (ORDER BY Embarked) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT Embarked FROM passengers WHERE Embarked IS NOT NULL)),
t AS (SELECT Ticket AS v, CAST(row_number() OVER (ORDER BY Ticket) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT Ticket FROM passengers WHERE Ticket IS NOT NULL))
SELECT p.PassengerId, s.c AS Sex, e.c AS Embarked, t.c AS Ticket
FROM passengers p LEFT JOIN s ON p.Sex = s.v LEFT JOIN e ON p.Embarked = e.v LEFT JOIN t ON p.Ticket = t.v
