-- Products with the latest description of their code, '' on a miss.
WITH cur AS (SELECT product_code, product_desc FROM (
  SELECT product_code, product_desc, row_number() OVER (PARTITION BY product_code
         ORDER BY revised_at DESC, product_desc DESC NULLS LAST) AS rn FROM product_codes) WHERE rn = 1)
SELECT p.product_id, p.product_price, coalesce(cur.product_desc, '') AS product_desc
FROM products p LEFT JOIN cur ON p.product_code = cur.product_code
