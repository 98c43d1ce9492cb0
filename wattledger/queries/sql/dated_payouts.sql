-- The payout report, as of each run date.
SELECT as_of, generator, try_cast(regexp_extract(generator, '[0-9]+$') AS BIGINT) AS generator_id,
       plant, try_cast(regexp_extract(plant, '[0-9]+$') AS BIGINT) AS plant_id, utility, accrual_month, close_date,
       CAST(60 AS BIGINT) AS grace_days, 'fechado' AS close_status, installations, injected, credits, credits_on_time,
       eligible, performance, schedule_id, band_min, band_max, rate, gross_issued, settled_on_time AS revenue,
       settled_late, greatest(gross - revenue, 0) AS unsettled, penalties,
       @product(revenue, 1 - rate) AS payout_before_fee, if(fee IS NULL, NULL, accrual_month) AS fee_month,
       coalesce(fee, 0) AS grid_fee, payout_before_fee - grid_fee AS generator_payout,
       @product(revenue, rate) AS platform_share, @product(penalties, 1 - rate) AS generator_penalties,
       @product(penalties, rate) AS platform_penalties
FROM dated_band_matches
LEFT JOIN (
    SELECT as_of, generator, plant, utility, fee_month AS accrual_month, @total(grid_fee) AS fee
    FROM dated_plants GROUP BY ALL
) USING (as_of, generator, plant, utility, accrual_month)
WHERE closed AND bands = 1
