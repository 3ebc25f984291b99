SELECT source_table, customer_id, address_id, product_id, product_category_id, product_model_id,
       product_description_id, net_operation,
       if(net_operation = 'I', first_version, NULL) AS creation_version, last_version,
       changed_columns,
       if(tracked IS NULL, NULL,
          len(list_intersect(tracked, coalesce(changed_columns, tracked))))::INT
           AS tracked_column_count
FROM $folded_changes
WHERE net_operation <> 'none'
