SELECT m.product_model_id, m.culture, d.product_description_id, m.model_name,
       coalesce(d.description_text, 'Not Available') AS description_text
FROM (SELECT *, unnest(['en', 'de', 'es', 'ja']) AS culture FROM src_model) m
LEFT JOIN src_description d
    ON d.product_model_id = m.product_model_id AND lower(rtrim(d.culture, ' ')) = m.culture
