-- Train variants per gene and class with the class share within the gene.
WITH t AS (SELECT * FROM clinical_variants WHERE split = 'train' AND Class IS NOT NULL)
SELECT Gene, Class, count(*) AS n, gene_n, count(*) / gene_n AS share
FROM t JOIN (SELECT Gene, count(*) AS gene_n FROM t GROUP BY Gene) USING (Gene)
GROUP BY Gene, Class, gene_n
