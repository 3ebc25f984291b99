-- Without extraction_time, which is the run's clock.
WITH hits AS $product_hits
SELECT c.*, e.*
FROM $classified_hits c
LEFT JOIN $product_entity e ON e.product_id = if(ct_operation = 'D', NULL, ct_key)
WHERE ct_operation <> 'U' OR e.product_id IS NOT NULL
