-- What an export must hold, however it is cut into files.
-- uses: staged_events
SELECT dataset, loaded_at::DATE AS batch_date, count(*) AS records,
    count(DISTINCT business_key) AS distinct_keys, max(event_time) AS latest_event_time
FROM staged_events
GROUP BY ALL
