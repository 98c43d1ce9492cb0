SELECT generator, plant, utility, accrual_month, as_of AS published_on, close_date, installations, performance, rate,
       revenue, settled_late, grid_fee, generator_payout, platform_share
FROM dated_payouts WHERE isfinite(as_of)
QUALIFY row_number() OVER (PARTITION BY generator, plant, utility, accrual_month ORDER BY as_of) = 1
