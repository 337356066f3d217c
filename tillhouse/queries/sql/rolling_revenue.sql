-- uses: mart_daily_revenue
WITH pairs AS (
    SELECT
        day.report_date,
        day.report_date - other.report_date AS age,
        coalesce(other.daily_revenue, 0) AS booked,
        coalesce(other.delivered_revenue, 0) AS delivered
    FROM mart_daily_revenue AS day
    JOIN mart_daily_revenue AS other ON day.report_date - other.report_date BETWEEN 0 AND 30
),
sums AS (
    SELECT
        report_date,
        sum(booked) FILTER (age = 0) AS daily_revenue,
        sum(booked) FILTER (age < 7) AS revenue_7d,
        sum(booked) FILTER (age < 28) AS revenue_28d,
        sum(booked) FILTER (age < dayofmonth(report_date)) AS revenue_month_to_date,
        sum(booked) FILTER (age = 7) AS revenue_week_before,
        sum(delivered) FILTER (age < 7) AS delivered_7d
    FROM pairs
    GROUP BY report_date
)
SELECT
    * EXCLUDE (delivered_7d),
    (sign(delivered_7d) * sign(revenue_7d) * 0.0001 * (
        (abs(delivered_7d) * 2000000 + abs(revenue_7d) * 100)::HUGEINT
        // nullif(abs(revenue_7d) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS realization_rate_7d
FROM sums
