-- region_rule_addresses: DuckDB statement of the same result, used as a test oracle.
SELECT * FROM customer_address
WHERE ((lower(trim(customer_city)) LIKE '%concord%' OR lower(trim(customer_city)) LIKE '%georgetown%'
        OR lower(trim(customer_city)) LIKE '%ashland%') AND customer_state = 'KY')
   OR (customer_state = 'CA' AND (lower(trim(customer_city)) LIKE '%oakland%'
        OR lower(trim(customer_city)) LIKE '%pleasant hill%'))
   OR (customer_state = 'TX' AND lower(trim(customer_city)) LIKE '%arlington%')
   OR lower(trim(customer_city)) LIKE '%brownsville%'
