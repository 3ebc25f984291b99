SELECT sales_order_detail_id, sales_order_id, f.customer_id, f.product_id, order_date, order_qty,
       line_total, line_total_due, company_name, sales_person, main_office_city,
       main_office_country_region, c.row_deleted_flag AS customer_deleted, product_name,
       standard_cost, list_price, product_model, product_subcategory, product_category,
       p.row_deleted_flag AS product_deleted
FROM $sales_facts f
JOIN $dim_customer c ON c.surrogate_key = customer_sk
JOIN $dim_product p ON p.surrogate_key = product_sk
