-- Products whose code is null or absent from the code table.
SELECT product_id, product_price, product_code FROM products p
WHERE product_code IS NULL OR NOT EXISTS (SELECT 1 FROM product_codes c WHERE c.product_code = p.product_code)
