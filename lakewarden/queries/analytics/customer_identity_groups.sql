WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person
    FROM raw_customers
    WHERE customer_id <> '' AND customer_unique_id <> ''
),
neighbours AS (
    SELECT DISTINCT a.person, b.person AS other FROM links a JOIN links b USING (customer_id)
),
reach (person, other) AS (
    SELECT person, other FROM neighbours
    UNION
    SELECT reach.person, neighbours.other
    FROM reach JOIN neighbours ON neighbours.person = reach.other
),
grouped AS (
    SELECT * FROM links
    JOIN (SELECT person, min(other) AS root FROM reach GROUP BY person) USING (person)
),
sizes AS (
    SELECT root, min(customer_id) AS group_id, count(DISTINCT customer_id) AS group_accounts,
           count(DISTINCT person) AS group_person_ids
    FROM grouped
    GROUP BY root
)
SELECT DISTINCT customer_id, group_id, group_accounts, group_person_ids
FROM grouped JOIN sizes USING (root)
