-- Latest revision per code, ties to the greatest description with null lowest.
SELECT product_code, product_desc, revised_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY revised_at DESC, product_desc DESC NULLS LAST) AS rn
  FROM product_codes) WHERE rn = 1
