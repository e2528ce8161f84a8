WITH verdicts AS (
    SELECT _id.oid, customer_id,
           coalesce(customer_id, '') = '' AS missing_customer_id,
           concat(first_name, last_name) = '' AS missing_name,
           email IS NULL OR email LIKE '% %' OR email LIKE '%@%@%' OR email NOT LIKE '_%@%_'
               AS bad_email,
           address IS NULL AS missing_address,
           address IS NOT NULL AND region IS NULL AS unknown_state,
           address IS NOT NULL
               AND NOT regexp_full_match(coalesce(address.zip, ''), '\d{5}(-\d{4})?') AS bad_zip,
           read_date(registration_date) IS NULL AS bad_registration_date,
           read_date(registration_date) > DATE '2025-01-01' AS future_registration
    FROM customer_docs LEFT JOIN state_regions ON state_regions.state = address.state
)
SELECT oid, customer_id, rule_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (oid, customer_id)) INTO NAME rule_name VALUE broken)
WHERE broken
