-- The customers with exactly one main office, with their text as the warehouse stores it.
SELECT * REPLACE (
    title[:8] AS title, first_name[:50] AS first_name, middle_name[:50] AS middle_name,
    last_name[:50] AS last_name, suffix[:10] AS suffix, company_name[:128] AS company_name,
    sales_person[:256] AS sales_person, email_address[:50] AS email_address, phone[:25] AS phone,
    main_office_address_line1[:60] AS main_office_address_line1,
    main_office_address_line2[:60] AS main_office_address_line2,
    main_office_city[:30] AS main_office_city,
    main_office_state_province[:50] AS main_office_state_province,
    main_office_country_region[:50] AS main_office_country_region,
    main_office_postal_code[:15] AS main_office_postal_code)
FROM $customer_entity
QUALIFY count(main_office_city) OVER (PARTITION BY customer_id) = 1
