-- Twenty-bin age histogram per survival outcome; the last bin is closed at the maximum.
WITH p AS (SELECT Survived, Age FROM passengers WHERE Survived IS NOT NULL AND Age IS NOT NULL),
r AS (SELECT Survived, min(Age) AS lo, max(Age) AS hi FROM p GROUP BY Survived),
grid AS (
  SELECT r.*, b.bin FROM r, range(0, 20) AS b(bin) WHERE r.hi > r.lo OR b.bin = 0
),
c AS (
  SELECT p.Survived, CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((p.Age - r.lo) / ((r.hi - r.lo) / 20)), 19) END AS bin,
    count(*) AS n
  FROM p JOIN r USING (Survived) GROUP BY ALL
)
SELECT g.Survived, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 20) END AS lower,
  CASE WHEN g.hi = g.lo THEN g.lo WHEN g.bin = 19 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20) END AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN c ON g.Survived = c.Survived AND g.bin = c.bin
