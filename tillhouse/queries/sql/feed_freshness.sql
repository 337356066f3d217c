-- uses: landed_documents
WITH loads AS (SELECT dataset, load_ts, count(*) AS row_count FROM landed_documents GROUP BY ALL),
calendar AS (
    SELECT dataset, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT min(load_ts)::DATE AS first_day, max(load_ts)::DATE AS last_day FROM loads),
        (VALUES ('customers'), ('orders'), ('inventory')) AS feeds (dataset)
),
days AS (
    SELECT
        calendar.dataset, load_date,
        count(*) FILTER (load_ts::DATE = load_date) AS loads,
        coalesce(sum(row_count) FILTER (load_ts::DATE = load_date), 0)::BIGINT AS row_count,
        max(load_ts) AS last_load
    FROM calendar
    LEFT JOIN loads ON loads.dataset = calendar.dataset AND load_ts::DATE <= load_date
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT median(row_count) FROM days
        WHERE dataset = this.dataset AND this.load_date - load_date IN (7, 14, 21, 28)
    ) AS usual_rows
    FROM days AS this
)
SELECT
    * EXCLUDE (last_load),
    (epoch_us(load_date + INTERVAL 1 DAY) - epoch_us(last_load)) / 3.6e9 AS hours_stale,
    CASE
        WHEN row_count = 0 THEN 'silent'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'ok'
    END AS verdict
FROM compared
