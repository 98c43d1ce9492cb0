-- Plant performance, as of each run date.
SELECT * EXCLUDE (close_date, run_date),
       @ratio(injected, contracted) AS injected_vs_contracted, @ratio(injected, "generated") AS injected_vs_generated,
       @ratio(credits_received, injected) AS received_vs_injected,
       @ratio(credits, credits_received) AS billed_vs_received, @ratio(credits, eligible) AS fill_ratio,
       @ratio(credits_on_time, eligible) AS performance, close_date, (close_date <= run_date) IS TRUE AS closed
FROM (
    SELECT as_of, generator, plant, utility, accrual_month,
           coalesce(COLUMNS('^(installations|issued_count|on_time_count|late_count)$'), 0) AS "\0",
           injected, contracted, "generated", eligible,
           coalesce(COLUMNS('^(credits_received|credits|credits_on_time|gross.*|settled_.*|penalties)$'), 0) AS "\0",
           close_date, run_date
    FROM dated_plants
    LEFT JOIN dated_rollup USING (as_of, generator, plant, utility, accrual_month)
    JOIN run_dates USING (as_of)
)
