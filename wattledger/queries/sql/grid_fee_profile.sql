SELECT generator, accrual_month, fee_month, date_diff('month', accrual_month, fee_month) AS month_shift,
       count(*) AS plants, @count(abs(fee_incurred - grid_fee) <= 0.01) AS fully_deducted, sum(grid_fee) AS deducted,
       min(@float_ratio(fee_incurred, injected)) AS min_fee_per_kwh,
       max(@float_ratio(fee_incurred, injected)) AS max_fee_per_kwh,
       min(@float_ratio(grid_fee, fee_incurred)) AS min_share, max(@float_ratio(grid_fee, fee_incurred)) AS max_share
FROM plant_records GROUP BY ALL
