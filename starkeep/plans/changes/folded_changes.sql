SELECT source_table, customer_id, address_id, product_id, product_category_id, product_model_id,
       product_description_id, tracked,
       CASE WHEN arg_min(change_operation, change_version) = 'I'
            THEN if(arg_max(change_operation, change_version) = 'D', 'none', 'I')
            ELSE if(arg_max(change_operation, change_version) = 'D', 'D', 'U')
       END AS net_operation,
       min(change_version) AS first_version, max(change_version) AS last_version,
       if(count(changed_columns) = count(*),
          list_sort(list_distinct(flatten(list(changed_columns)))), NULL) AS changed_columns
FROM $pending_log
GROUP BY ALL
