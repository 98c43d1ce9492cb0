SELECT accrual_month,
       CASE WHEN generator IS NULL OR plant IS NULL OR utility IS NULL THEN 'no_plant_key'
            WHEN p.closed IS NULL THEN 'no_plant_record' WHEN close_date IS NULL THEN 'no_close_date'
            WHEN NOT p.closed THEN 'still_open' WHEN bands IS NOT NULL THEN 'band_problem'
                ELSE 'reported' END AS outcome,
       count(*) AS installations, @total(s.gross) AS gross, @total(s.settled_on_time) AS settled_on_time
FROM customer_settlement s
LEFT JOIN plant_performance p USING (generator, plant, utility, accrual_month)
LEFT JOIN band_coverage_check USING (generator, plant, utility, accrual_month)
GROUP BY ALL
