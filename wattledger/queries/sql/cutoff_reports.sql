-- All four versions of the cut-off report.
WITH measured AS (
    SELECT version, r.plant, report_month, p.generator, p.utility,
           r.generator = p.generator AND r.utility = p.utility AS same_owner,
           @float_ratio(credits_paid, eligible) AS exact,
           if(version = 'original' AND injected < contracted, trunc(exact), exact) AS performance
    FROM cutoff_sums r JOIN plant_records p ON p.plant = r.plant AND p.accrual_month = report_month
), ratings AS (
    SELECT measured.*, tr_percentual AS rate, data_inicio, desempenho_min, id_tr
    FROM measured
    JOIN load_rate_bands ON gerador = generator AND disco = utility AND report_month BETWEEN data_inicio AND data_final
        AND coalesce(performance, 0) >= @float_ratio(desempenho_min, 1)
        AND coalesce(performance, 0) < @float_ratio(desempenho_max, 1)
), rated AS (
    SELECT r.* REPLACE (billed_ever AS billed_current, 0 AS billed_prior), grid_fee, performance, rate
    FROM cutoff_sums r
    JOIN (SELECT plant, fee_month AS report_month, sum(grid_fee) AS grid_fee FROM plant_records GROUP BY ALL)
        USING (plant, report_month)
    LEFT JOIN ratings USING (version, plant, report_month)
    WHERE version <> 'candidate'
    UNION ALL
    SELECT r.*, grid_fee, performance, rate
    FROM cutoff_sums r
    LEFT JOIN (SELECT * FROM ratings WHERE same_owner) USING (version, generator, plant, utility, report_month)
    JOIN plant_records p ON p.plant = r.plant AND p.accrual_month = report_month AND fee_month = report_month
    WHERE version = 'candidate'
    QUALIFY row_number() OVER (
        PARTITION BY r.generator, r.plant, r.utility ORDER BY data_inicio DESC, desempenho_min DESC, id_tr
    ) = 1
)
SELECT * EXCLUDE (credits_current, credits_prior, credits_paid, billed_ever, grid_fee),
       @product(revenue, 1 - rate) AS payout_before_fee, grid_fee, payout_before_fee - grid_fee AS generator_payout,
       @product(penalties, rate) AS platform_penalties, @product(penalties, 1 - rate) AS generator_penalties,
       @product(revenue, rate) AS platform_share
FROM rated WHERE generator IS NOT NULL
