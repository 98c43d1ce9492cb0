-- How far the credit movements of each customer month are from adding up.
SELECT numero_instalacao AS installation, mes_referencia AS accrual_month,
       saldo_eop_k_wh - saldo_bop_k_wh - received + offsets AS balance_gap,
       creditos_faturados_k_wh - offsets AS billing_gap,
       (creditos_compensados_do_mes_k_wh < 0) IS TRUE AS negative_offset,
       (churn_k_wh > 0 AND abs(churn_k_wh - saldo_eop_k_wh) <= 0.000001) IS TRUE AS churn_is_balance
FROM (
    SELECT *, add(*COLUMNS('creditos_recebidos_.*')) AS received, add(*COLUMNS('creditos_compensados_.*')) AS offsets
    FROM load_customer_months
)
