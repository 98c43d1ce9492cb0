SELECT p.generator, p.plant, p.utility, p.accrual_month AS report_month,
       r.generator AS revenue_generator, r.utility AS revenue_utility,
       injected, contracted, "generated", eligible, received, billed, credits_paid,
       @float_ratio(injected, contracted) AS injected_vs_contracted,
       @float_ratio(injected, "generated") AS injected_vs_generated,
       @float_ratio(received, injected) AS received_vs_injected, @float_ratio(billed, received) AS billed_vs_received,
       @float_ratio(billed, eligible) AS fill_ratio, @float_ratio(credits_paid, eligible) AS performance
FROM plant_records p
LEFT JOIN (
    SELECT usina, mes_referencia, sum(creditos_recebidos_no_mes_k_wh) AS received,
           sum(creditos_faturados_k_wh) AS billed
    FROM load_customer_months GROUP BY ALL
) c ON c.usina = p.plant AND c.mes_referencia = p.accrual_month
LEFT JOIN cutoff_revenue r ON r.plant = p.plant AND r.report_month = p.accrual_month
