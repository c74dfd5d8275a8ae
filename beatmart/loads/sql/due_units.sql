SELECT force_name, strftime(month, '%Y-%m') AS batch_month
FROM (
    SELECT
        force_name,
        unnest(range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS month
    FROM police_forces
)
