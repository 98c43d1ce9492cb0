SELECT accrual_month, @count(shared) AS both_keys, @count(old_revenue IS NULL) AS close_only,
       @count(revenue IS NULL) AS cutoff_only, @count(revenue IS NOT NULL AND fee_month IS NULL) AS close_without_fee,
       @total(if(shared, revenue, 0)) AS close_revenue, @total(if(shared, old_revenue, 0)) AS cutoff_revenue,
       @total(if(shared, generator_payout, 0)) AS close_payout, @total(if(shared, old_payout, 0)) AS cutoff_payout
FROM (
    SELECT *, revenue IS NOT NULL AND old_revenue IS NOT NULL AS shared
    FROM payout_report
    FULL JOIN (
        SELECT generator, plant, utility, report_month AS accrual_month, max(revenue) AS old_revenue,
               max(generator_payout) AS old_payout
        FROM cutoff_report_corrected GROUP BY ALL
    ) USING (generator, plant, utility, accrual_month)
)
GROUP BY ALL
