-- The plant totals, as of each run date.
SELECT s.as_of, generator, plant, utility, accrual_month, count(*) AS installations,
       @count(issued) AS issued_count, @count(paid) AS paid_count, @count(on_time) AS on_time_count,
       @count(late) AS late_count, @count(paid_instruments > 1) AS multi_paid_count,
       @total(creditos_recebidos_no_mes_k_wh) AS credits_received, @total(COLUMNS('^credits.*')) AS "\0",
       @total(gmv_real_oficial_brl) AS official_gross, @total(gross) AS gross,
       @total(if(issued, gross, 0)) AS gross_issued,
       @total(COLUMNS('^(charge_amount|billing_amount|paid_total|principal|settled.*)$')) AS "\0",
       @total(interest) AS interest, @total(fine) AS fine,
       @total(if(on_time, coalesce(interest, 0) + coalesce(fine, 0), 0)) AS penalties,
       if(@count(issued AND deadline IS NULL) = 0, max(deadline), NULL) AS close_date
FROM dated_settlement s
JOIN dated_customer_months c
    ON c.as_of = s.as_of AND numero_instalacao = installation AND mes_referencia = accrual_month
GROUP BY ALL
