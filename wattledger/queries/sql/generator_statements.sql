SELECT *, sum(generator_total) OVER (PARTITION BY generator ORDER BY accrual_month) AS generator_to_date
FROM (
    SELECT generator, accrual_month, count(*) AS plants, @count(generator_payout < 0) AS negative_plants,
           sum(COLUMNS('^(gross_issued|revenue|settled_late|unsettled|penalties|grid_fee)$')) AS "\0",
           sum(generator_payout + generator_penalties) AS generator_total,
           sum(platform_share + platform_penalties) AS platform_total
    FROM payout_report GROUP BY ALL
)
