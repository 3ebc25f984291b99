-- The shipped lines with the customer's and the product's version at the order date.
SELECT *, (SELECT max(surrogate_key) FROM product_history h
           WHERE h.product_id = d.product_id
             AND o.order_date BETWEEN row_effective_date AND row_expiration_date) AS product_sk
FROM order_detail d JOIN $keyed_orders o USING (sales_order_id)
