WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM customer_docs
    WHERE email LIKE '%@%' AND customer_id IS NOT NULL
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_docs
    WHERE len(digits) >= 7 AND trim(digits, '0') <> '' AND customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM contacts a JOIN contacts b USING (contact)
),
reach AS (
    SELECT customer_id, customer_id AS here FROM current_customers
    UNION
    SELECT customer_id, there FROM reach JOIN links USING (here)
)
SELECT customer_id, min(here) AS person_id, count(*) AS group_size FROM reach GROUP BY ALL
