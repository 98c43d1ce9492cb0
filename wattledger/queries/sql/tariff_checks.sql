-- The values that the tariff implies for each customer month, and whether the stated ones are off.
SELECT numero_instalacao AS installation, mes_referencia AS accrual_month,
       tariff * desconto_gerador_percentage AS expected_discount,
       credits * (tariff * (1 - desconto_cliente_percentage) - taxes) AS expected_official,
       credits * (tariff - unit_discount - taxes) + ajuste_custo_disp_gerador_brl AS expected_gross,
       abs(unit_discount - expected_discount) > 0.000001 AS discount_off,
       if(credits > 0, abs(official - expected_official) > 0.02, NULL) AS official_off,
       if(credits > 0, abs(gross - expected_gross) > 0.02, NULL) AS gross_off,
       if(credits > 0, abs(take_rate_plataforma_brl - official + gross) > 0.02, NULL) AS fee_off
FROM (
    SELECT *, tarifa_de_saida_brl_per_k_wh AS tariff, CAST(creditos_faturados_k_wh AS BIGINT) AS credits,
           add(*COLUMNS('.*_nao_compensado_.*')) AS taxes, desconto_gerador_brl_per_k_wh AS unit_discount,
           gmv_real_oficial_brl AS official, gmv_gerador_brl AS gross
    FROM load_customer_months
)
