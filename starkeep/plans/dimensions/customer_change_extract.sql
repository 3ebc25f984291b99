-- Without extraction_time, which is the run's clock.
WITH hits AS $customer_hits
SELECT c.*, e.*
FROM $classified_hits c
LEFT JOIN $customer_entity e ON e.customer_id = if(ct_operation = 'D', NULL, ct_key)
WHERE ct_operation <> 'U' OR e.customer_id IS NOT NULL
