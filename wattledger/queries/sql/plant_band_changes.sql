SELECT generator, plant, utility, accrual_month, performance, rate,
       rank() OVER (PARTITION BY accrual_month ORDER BY coalesce(performance, 0) DESC) AS month_rank,
       lag(accrual_month) OVER months AS previous_month,
       coalesce(performance, 0) - lag(coalesce(performance, 0)) OVER months AS performance_change,
       rate - lag(rate) OVER months AS rate_change,
       CASE WHEN previous_month IS NULL THEN 'first'
            WHEN schedule_id != lag(schedule_id) OVER months THEN 'new_schedule'
            WHEN band_min > lag(band_min) OVER months THEN 'up'
            WHEN band_min < lag(band_min) OVER months THEN 'down' ELSE 'same' END AS movement,
       if(eligible > 0, credits_on_time - @product(band_min, eligible), NULL) AS kwh_above_band_min,
       if(eligible > 0, @product(band_max, eligible) - credits_on_time, NULL) AS kwh_below_band_max
FROM payout_report
WINDOW months AS (PARTITION BY generator, plant, utility ORDER BY accrual_month)
