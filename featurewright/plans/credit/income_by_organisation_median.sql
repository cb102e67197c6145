-- Exact median cleaned income per organisation type.
WITH kept AS (SELECT * FROM applications WHERE coalesce(CODE_GENDER <> 'XNA', true) AND coalesce(NAME_INCOME_TYPE <> 'Maternity leave', true) AND coalesce(NAME_FAMILY_STATUS <> 'Unknown', true))
SELECT ORGANIZATION_TYPE,
       count(CASE WHEN AMT_INCOME_TOTAL > 1e8 THEN NULL ELSE AMT_INCOME_TOTAL END) AS n_income,
       quantile_cont(CASE WHEN AMT_INCOME_TOTAL > 1e8 THEN NULL ELSE AMT_INCOME_TOTAL END, 0.5) AS median_income
FROM kept WHERE ORGANIZATION_TYPE IS NOT NULL
GROUP BY ORGANIZATION_TYPE
