SELECT c.* EXCLUDE (password_hash, password_salt),
       o.address_line1 AS main_office_address_line1,
       o.address_line2 AS main_office_address_line2,
       o.city AS main_office_city,
       o.state_province AS main_office_state_province,
       o.country_region AS main_office_country_region,
       o.postal_code AS main_office_postal_code
FROM src_customer c
LEFT JOIN $main_offices o ON o.customer_id = c.customer_id
