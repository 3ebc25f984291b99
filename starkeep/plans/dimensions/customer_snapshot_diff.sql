WITH stored AS (
    SELECT * FROM customer_history WHERE row_current_flag
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY customer_id)
), compared AS (
    SELECT customer_id,
           CASE WHEN o.last_name IS NULL THEN 'I' WHEN n.last_name IS NULL THEN 'D' ELSE 'U' END
               AS change_operation,
           list_sort(list_distinct([
               if(o.name_style IS DISTINCT FROM n.name_style, 'name_style', NULL),
               if(o.title IS DISTINCT FROM n.title, 'title', NULL),
               if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
               if(o.middle_name IS DISTINCT FROM n.middle_name, 'middle_name', NULL),
               if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
               if(o.suffix IS DISTINCT FROM n.suffix, 'suffix', NULL),
               if(o.company_name IS DISTINCT FROM n.company_name, 'company_name', NULL),
               if(o.sales_person IS DISTINCT FROM n.sales_person, 'sales_person', NULL),
               if(o.email_address IS DISTINCT FROM n.email_address, 'email_address', NULL),
               if(o.phone IS DISTINCT FROM n.phone, 'phone', NULL)])) AS differing
    FROM stored o FULL JOIN src_customer n USING (customer_id)
)
SELECT customer_id, change_operation,
       if(change_operation = 'U', differing, NULL) AS changed_columns
FROM compared WHERE len(differing) > 0
