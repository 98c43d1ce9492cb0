SELECT generator, plant, utility, accrual_month, contracted, "generated", injected,
       "generated" - injected AS generated_minus_injected, injected - contracted AS injected_minus_contracted,
       installations, received, billed, @ratio(injected, "generated") AS injected_vs_generated,
       @ratio(received, injected) AS received_vs_injected, @ratio(billed, received) AS billed_vs_received
FROM plant_records
LEFT JOIN (
    SELECT gerador, usina, disco, mes_referencia, count(*) AS installations,
           sum(creditos_recebidos_no_mes_k_wh) AS received, sum(creditos_faturados_k_wh) AS billed
    FROM load_customer_months GROUP BY ALL
) ON gerador = generator AND usina = plant AND disco = utility AND mes_referencia = accrual_month
