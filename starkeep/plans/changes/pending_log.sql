-- The log rows above the last synced version, with the columns that their table's target uses.
SELECT *,
       CASE source_table
           WHEN 'category' THEN product_category_id
           WHEN 'model' THEN product_model_id
           ELSE product_description_id
       END AS changed_id,
       CASE source_table
           WHEN 'customer' THEN [
               'customer_id', 'name_style', 'title', 'first_name', 'middle_name', 'last_name',
               'suffix', 'company_name', 'sales_person', 'email_address', 'phone']
           WHEN 'product' THEN [
               'product_id', 'product_name', 'product_number', 'color', 'standard_cost',
               'list_price', 'product_size', 'weight', 'sell_start_date', 'sell_end_date',
               'discontinued_date', 'product_category_id', 'product_model_id']
       END AS tracked
FROM change_log WHERE change_version > 5000000000
