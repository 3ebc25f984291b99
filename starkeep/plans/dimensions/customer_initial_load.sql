-- New surrogate keys may come in any order, so they are left null.
SELECT NULL::BIGINT AS surrogate_key, *, TIMESTAMP '1900-01-01' AS row_effective_date,
       NULL::TIMESTAMP AS row_expiration_date, true AS row_current_flag
FROM $loadable_customers
