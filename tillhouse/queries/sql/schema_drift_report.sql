-- uses: landed_documents, profile_cast_failures
WITH members AS (
    SELECT dataset, load_ts, member.key AS json_key, CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(member.type)
    END AS json_type
    FROM landed_documents, LATERAL json_each(doc) AS member
)
SELECT dataset, json_key, json_type, count(*) AS row_count,
    min(load_ts) AS first_loaded_at, max(load_ts) AS last_loaded_at,
    good_rows IS NOT NULL AS is_staged
FROM members
LEFT JOIN profile_cast_failures USING (dataset, json_key)
GROUP BY ALL
