SELECT charge_id, b.billing_id, e.source AS billing_node, numero_instalacao AS installation,
       mes_referencia AS accrual_month, gerador AS generator, usina AS plant, disco AS utility,
       @month(b.create_at) AS issue_month, @month(b.due_date) AS due_month, @month(h.payment_date) AS cash_month,
       gmv_gerador_brl AS gross, creditos_faturados_k_wh AS credits, h.amount AS charge_amount, net_paid, penalties,
       @product(@ratio(net_paid, h.amount), gross) AS settled
FROM load_charges h
JOIN load_edges e ON e.target = h.source AND starts_with(e.target, 'charge#') AND starts_with(e.source, 'billing#')
JOIN load_billings b ON b.source = e.source
JOIN load_customer_months ON numero_instalacao = disco_consumer_unit_id AND mes_referencia = reference_month
LEFT JOIN select_instrument i ON i.billing_node = e.source
WHERE h.status IN ('paid', 'waitingPayment')
