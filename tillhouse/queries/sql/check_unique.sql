-- uses: staged_events
SELECT 'stg_' || dataset AS relation, key_name AS column_name, business_key AS key_value,
    count(*) AS occurrences, count(DISTINCT loaded_at) AS loads
FROM staged_events
WHERE business_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
