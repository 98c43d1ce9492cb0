WITH issued AS (
    SELECT DISTINCT billing_id, pix_id, create_at FROM cleaned_instant_payments
    WHERE billing_id IS NOT NULL AND pix_id IS NOT NULL AND create_at IS NOT NULL
), paused AS (
    SELECT *, create_at > lag(create_at) OVER (PARTITION BY billing_id ORDER BY create_at) + INTERVAL 24 HOUR AS pause
    FROM issued
)
SELECT billing_id, min(create_at) AS first_created, max(create_at) AS last_created, count(*) AS issues
FROM (SELECT *, @count(pause) OVER (PARTITION BY billing_id ORDER BY create_at) AS burst FROM paused)
GROUP BY billing_id, burst HAVING issues > 1
