-- Survival rate with a normal 95% interval by port, class and sex.
SELECT Embarked, Pclass, Sex, count(*) AS n, avg(Survived) AS rate, stddev_samp(Survived) AS sd,
  avg(Survived) - 1.96 * stddev_samp(Survived) / sqrt(count(*)) AS low,
  avg(Survived) + 1.96 * stddev_samp(Survived) / sqrt(count(*)) AS high
FROM passengers WHERE Survived IS NOT NULL GROUP BY Embarked, Pclass, Sex
