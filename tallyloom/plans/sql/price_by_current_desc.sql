-- Products and total price per current description.
WITH cur AS (SELECT product_code, product_desc FROM (
  SELECT product_code, product_desc, row_number() OVER (PARTITION BY product_code
         ORDER BY revised_at DESC, product_desc DESC NULLS LAST) AS rn FROM product_codes) WHERE rn = 1)
SELECT cur.product_desc, COUNT(*) AS n_products, CAST(SUM(p.product_price) AS BIGINT) AS price_total
FROM products p LEFT JOIN cur ON p.product_code = cur.product_code GROUP BY 1
