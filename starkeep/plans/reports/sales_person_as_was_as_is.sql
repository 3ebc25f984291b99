WITH sales AS (
    SELECT line_total, h.sales_person AS as_was, n.sales_person AS as_is
    FROM $keyed_lines l
    JOIN customer_history h ON h.surrogate_key = customer_sk
    JOIN $latest_customers n ON n.customer_id = l.customer_id
), credits (sales_person, then_amount, now_amount, kept_amount) AS (
    SELECT as_was, line_total, 0, if(as_was IS NOT DISTINCT FROM as_is, line_total, 0) FROM sales
    UNION ALL
    SELECT as_is, 0, line_total, 0 FROM sales
)
SELECT sales_person, sum(then_amount) AS revenue_as_was, sum(now_amount) AS revenue_as_is,
       sum(kept_amount) AS revenue_kept
FROM credits GROUP BY ALL
