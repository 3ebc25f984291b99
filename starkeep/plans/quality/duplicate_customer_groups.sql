WITH RECURSIVE contacts AS (
    SELECT customer_id, translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM src_customer WHERE contains(email_address, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM src_customer WHERE length(digits) >= 7
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT customer_id AS origin, customer_id FROM src_customer
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
