SELECT accrual_month, coalesce(COLUMNS(* EXCLUDE accrual_month), 0)
FROM (
    SELECT mes_referencia AS accrual_month, count(DISTINCT numero_instalacao) AS installations,
           count(DISTINCT usina) AS plants, count(DISTINCT gerador) AS generators
    FROM load_customer_months GROUP BY ALL
) FULL JOIN (
    SELECT reference_month AS accrual_month, count(*) AS charges,
           count(DISTINCT disco_consumer_unit_id) AS charged_installations,
           @count(status = 'paid') AS paid_charges, @count(status = 'waitingPayment') AS waiting_charges
    FROM load_charges GROUP BY ALL
) USING (accrual_month)
