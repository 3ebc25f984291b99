WITH marked AS (
    SELECT *, row_number() OVER w AS place,
           lag(row_expiration_date) OVER w IS DISTINCT FROM row_effective_date
               OR lag(sales_person) OVER w IS DISTINCT FROM sales_person AS starts
    FROM customer_history
    WINDOW w AS (PARTITION BY customer_id ORDER BY row_effective_date, surrogate_key)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY place)::INT AS tenure_number
    FROM marked
)
SELECT customer_id, tenure_number, sales_person, min(row_effective_date) AS started_at,
       nullif(arg_max(row_expiration_date, place), TIMESTAMP '9999-12-31') AS ended_at,
       count(*) AS version_count,
       lead(sales_person) OVER (PARTITION BY customer_id ORDER BY tenure_number)
           AS next_sales_person
FROM numbered GROUP BY customer_id, tenure_number, sales_person
