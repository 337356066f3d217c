-- uses: staged_events
SELECT *,
    CASE WHEN days_late IS NOT NULL
        THEN sum(row_count) OVER (PARTITION BY dataset ORDER BY days_late NULLS LAST)
            / sum(row_count) FILTER (days_late IS NOT NULL) OVER (PARTITION BY dataset)
    END AS cumulative_share
FROM (
    SELECT dataset, (loaded_at::DATE - event_time::DATE)::INTEGER AS days_late,
        count(*) AS row_count
    FROM staged_events
    GROUP BY ALL
)
