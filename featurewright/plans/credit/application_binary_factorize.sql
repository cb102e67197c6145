-- Two-level fields coded in order of first appearance by ascending SK_ID_CURR; NULL is -1.
WITH kept AS (SELECT * FROM applications WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true)),
code_gender_codes AS (
  SELECT v, CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS code
  FROM (SELECT CODE_GENDER AS v, min(SK_ID_CURR) AS first_id FROM kept WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER)
), flag_own_car_codes AS (
  SELECT v, CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS code
  FROM (SELECT FLAG_OWN_CAR AS v, min(SK_ID_CURR) AS first_id FROM kept WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR)
), flag_own_realty_codes AS (
  SELECT v, CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS code
  FROM (SELECT FLAG_OWN_REALTY AS v, min(SK_ID_CURR) AS first_id FROM kept WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY)
)
SELECT k.SK_ID_CURR,
       coalesce(g.code, -1) AS CODE_GENDER, coalesce(c.code, -1) AS FLAG_OWN_CAR, coalesce(r.code, -1) AS FLAG_OWN_REALTY
FROM kept k
LEFT JOIN code_gender_codes g ON k.CODE_GENDER = g.v
LEFT JOIN flag_own_car_codes c ON k.FLAG_OWN_CAR = c.v
LEFT JOIN flag_own_realty_codes r ON k.FLAG_OWN_REALTY = r.v
