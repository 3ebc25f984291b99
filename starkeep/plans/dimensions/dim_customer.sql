SELECT h.* REPLACE (
           l.name_style AS name_style, l.title AS title, l.first_name AS first_name,
           l.middle_name AS middle_name, l.last_name AS last_name, l.suffix AS suffix,
           l.company_name AS company_name, l.email_address AS email_address, l.phone AS phone,
           nullif(h.row_expiration_date, TIMESTAMP '9999-12-31') AS row_expiration_date),
       l.deleted AS row_deleted_flag
FROM customer_history h JOIN $latest_customers l ON l.customer_id = h.customer_id
