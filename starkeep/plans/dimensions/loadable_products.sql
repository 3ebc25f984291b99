-- The complete and unambiguous products, with their text as the warehouse stores it.
SELECT * REPLACE (
    product_name[:50] AS product_name, product_number[:25] AS product_number,
    color[:15] AS color, product_size[:5] AS product_size, product_model[:50] AS product_model,
    product_model_description[:400] AS product_model_description,
    product_subcategory[:50] AS product_subcategory, product_category[:50] AS product_category)
FROM $product_entity
WHERE product_model IS NOT NULL AND product_category IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY product_id) = 1
