-- The shipped orders with the customer's version at the order date.
SELECT o.*, (SELECT max(surrogate_key) FROM customer_history h
             WHERE h.customer_id = o.customer_id
               AND o.order_date BETWEEN row_effective_date AND row_expiration_date) AS customer_sk
FROM $shipped_orders o
