-- uses: comparable_names
-- A name with a gap where one character is cut out, or where one could go in.
WITH gaps AS (
    SELECT customer_id, name, substr(name, 1, kept) AS head, substr(name, kept + 1 + cut) AS tail
    FROM (
        SELECT *, unnest([0, 1]) AS cut
        FROM (SELECT *, unnest(range(length(name) + 1)) AS kept FROM comparable_names)
    )
)
SELECT DISTINCT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    (a.name <> b.name)::INTEGER AS distance
FROM gaps AS a
JOIN gaps AS b USING (head, tail)
WHERE a.customer_id < b.customer_id
