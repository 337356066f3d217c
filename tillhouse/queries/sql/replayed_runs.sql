-- The runs of a replay, and the load time before which each one sees rows.
SELECT * FROM (
    VALUES (1, TIMESTAMP '2026-06-01'), (2, TIMESTAMP '2026-06-16'), (3, TIMESTAMP 'infinity')
) AS runs (run, sees_before)
