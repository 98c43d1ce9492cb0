WITH stored AS (SELECT * FROM publish_payouts_once WHERE origin = 'stored'),
prepared AS (
    SELECT * FROM dated_payouts
    JOIN run_dates USING (as_of)
    ANTI JOIN stored USING (generator, plant, utility, accrual_month)
    WHERE as_of IN (DATE '2025-04-01', DATE 'infinity')
)
SELECT *, false AS contested, NULL AS discarded_payout FROM stored
UNION ALL
SELECT generator, plant, utility, accrual_month, close_date, close_status, rate, revenue, grid_fee, generator_payout,
       platform_share, run_date + INTERVAL 12 HOUR, if(isfinite(as_of), 'first', 'second'),
       lead(as_of) OVER runs IS NOT NULL, lead(generator_payout) OVER runs
FROM prepared
WINDOW runs AS (PARTITION BY generator, plant, utility, accrual_month ORDER BY as_of)
QUALIFY row_number() OVER runs = 1
