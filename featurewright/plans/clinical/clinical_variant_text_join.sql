-- Variants with their texts by (split, ID), variants without text kept.
WITH parsed AS (
  SELECT CASE source WHEN 'training_text' THEN 'train' WHEN 'test_text' THEN 'test' END AS split,
    TRY_CAST(split_part(line, '||', 1) AS BIGINT) AS ID,
    CASE WHEN substr(line, strpos(line, '||') + 2) IN ('', 'null') THEN NULL ELSE substr(line, strpos(line, '||') + 2) END AS Text
  FROM clinical_texts
  WHERE line <> 'ID,Text' AND strpos(line, '||') > 0 AND regexp_full_match(split_part(line, '||', 1), '[+-]?[0-9]+')
)
SELECT v.split, v.ID, v.Gene, v.Variation, v.Class, p.Text
FROM clinical_variants v LEFT JOIN parsed p ON v.split = p.split AND v.ID = p.ID
