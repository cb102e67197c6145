-- Fixed right-closed age bands, five equal-width age bins and five name-length quantile bins.
WITH s AS (SELECT min(Age) AS m, max(Age) AS mx,
  list_distinct(quantile_cont(length(Name), [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS q FROM passengers)
SELECT PassengerId,
  CASE WHEN Age > 0 AND Age <= 6 THEN 0 WHEN Age > 6 AND Age <= 12 THEN 1 WHEN Age > 12 AND Age <= 18 THEN 2
       WHEN Age > 18 AND Age <= 25 THEN 3 WHEN Age > 25 AND Age <= 35 THEN 4 WHEN Age > 35 AND Age <= 60 THEN 5
       WHEN Age > 60 AND Age <= 100 THEN 6 END AS age_band,
  CASE WHEN s.mx = s.m OR Age IS NULL THEN NULL
       WHEN Age <= s.m + (s.mx - s.m) / 5 THEN 0 WHEN Age <= s.m + 2 * (s.mx - s.m) / 5 THEN 1
       WHEN Age <= s.m + 3 * (s.mx - s.m) / 5 THEN 2 WHEN Age <= s.m + 4 * (s.mx - s.m) / 5 THEN 3
       WHEN Age <= s.mx THEN 4 END AS age_width_bin,
  CAST(greatest(0, len(list_filter(s.q, lambda e: e < length(Name))) - 1) AS INTEGER) AS name_len_bin
FROM passengers, s
