SELECT generator, plant, utility, fee_month, @total(grid_fee) AS grid_fee
FROM plant_records WHERE fee_month IS NOT NULL GROUP BY ALL
