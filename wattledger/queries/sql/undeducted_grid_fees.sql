SELECT generator, plant, utility, accrual_month, fee_month, grid_fee,
       CASE WHEN fee_month IS NULL THEN 'no_fee_month' WHEN closed IS NULL THEN 'no_plant_record'
            WHEN NOT closed THEN 'not_closed' ELSE 'band_problem' END AS reason
FROM plant_records
LEFT JOIN (SELECT generator, plant, utility, accrual_month AS fee_month, closed FROM plant_performance)
    USING (generator, plant, utility, fee_month)
ANTI JOIN (SELECT generator, plant, utility, accrual_month AS fee_month FROM payout_report)
    USING (generator, plant, utility, fee_month)
WHERE grid_fee <> 0
