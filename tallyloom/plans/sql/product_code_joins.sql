-- Inner, left, right and full joins of products and product codes, tagged by kind.
WITH i AS (SELECT p.product_code, p.product_id, p.product_price, c.product_desc, c.revised_at
           FROM products p JOIN product_codes c ON p.product_code = c.product_code),
lo AS (SELECT p.product_code, p.product_id, p.product_price, NULL::VARCHAR AS product_desc, NULL::TIMESTAMP AS revised_at
       FROM products p WHERE p.product_code IS NULL OR NOT EXISTS (
         SELECT 1 FROM product_codes c WHERE c.product_code = p.product_code)),
ro AS (SELECT c.product_code, NULL::BIGINT AS product_id, NULL::INTEGER AS product_price, c.product_desc, c.revised_at
       FROM product_codes c WHERE c.product_code IS NULL OR NOT EXISTS (
         SELECT 1 FROM products p WHERE p.product_code = c.product_code))
SELECT 'inner' AS join_kind, * FROM i
UNION ALL SELECT 'left', * FROM i UNION ALL SELECT 'left', * FROM lo
UNION ALL SELECT 'right', * FROM i UNION ALL SELECT 'right', * FROM ro
UNION ALL SELECT 'full', * FROM i UNION ALL SELECT 'full', * FROM lo UNION ALL SELECT 'full', * FROM ro
