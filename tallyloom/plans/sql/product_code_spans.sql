-- Every description of a product code with the time from which and until which it held.
WITH r AS (SELECT product_code, revised_at, max(product_desc) AS product_desc FROM product_codes GROUP BY ALL)
SELECT product_code, product_desc, revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY product_code ORDER BY revised_at) AS valid_to FROM r
