WITH earlier AS (SELECT * EXCLUDE (as_of) FROM dated_performance WHERE as_of = DATE '2025-08-01'),
frozen AS (
    SELECT gerador AS generator, usina AS plant, cod_distribuidora AS utility, dt_mes_referencia AS accrual_month
    FROM stored_closes WHERE status_fechamento IS NOT NULL
    UNION
    SELECT generator, plant, utility, accrual_month FROM dated_payouts WHERE as_of = DATE '2025-08-01'
),
booked AS (SELECT generator, plant, utility, accrual_month, sum(settled) AS settled FROM cash_ledger GROUP BY ALL)
SELECT generator, plant, utility, accrual_month,
       CASE WHEN earlier.plant IS NULL THEN 'inserted' WHEN later.plant IS NULL THEN 'removed'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS action,
       later.installations, later.credits_on_time, later.gross, later.settled_on_time, later.settled_late,
       later.penalties, later.performance, later.close_date, later.closed,
       coalesce(booked.settled, 0) AS ledger_settled,
       CASE WHEN frozen.plant IS NOT NULL THEN 'earlier' WHEN due.plant IS NOT NULL THEN 'now' ELSE 'none' END
           AS publication,
       if(publication = 'now', due.generator_payout, NULL) AS generator_payout
FROM plant_performance later
FULL JOIN earlier USING (generator, plant, utility, accrual_month)
LEFT JOIN booked USING (generator, plant, utility, accrual_month)
LEFT JOIN frozen USING (generator, plant, utility, accrual_month)
LEFT JOIN payout_report due USING (generator, plant, utility, accrual_month)
