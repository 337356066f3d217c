-- uses: similar_customer_names
SELECT DISTINCT
    least(a.name, b.name) AS name_a,
    greatest(a.name, b.name) AS name_b,
    (SELECT count(*) FROM comparable_names WHERE name = name_a) AS customers_a,
    (SELECT count(*) FROM comparable_names WHERE name = name_b) AS customers_b
FROM similar_customer_names
JOIN comparable_names AS a ON a.customer_id = customer_id_a
JOIN comparable_names AS b ON b.customer_id = customer_id_b
