SELECT mes_referencia AS accrual_month, count(*) AS transitions, @count(difference <= 0.000001) AS matching,
       @count(difference > 0.000001) AS broken, @count(difference IS NULL) AS undecided,
       max(difference) AS max_difference
FROM (
    SELECT c.mes_referencia, abs(c.saldo_bop_k_wh - p.saldo_eop_k_wh) AS difference
    FROM load_customer_months c
    ASOF JOIN load_customer_months p
        ON p.numero_instalacao = c.numero_instalacao AND p.mes_referencia < c.mes_referencia
    WHERE date_diff('month', p.mes_referencia, c.mes_referencia) = 1
)
GROUP BY ALL
