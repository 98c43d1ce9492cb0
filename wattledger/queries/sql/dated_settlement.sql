-- The customer settlement, as of each run date.
SELECT c.as_of, numero_instalacao AS installation, mes_referencia AS accrual_month,
       gerador AS generator, usina AS plant, disco AS utility, charge_id, h.billing_id,
       due_on, deadline, paid_on, cash_month, days_to_pay, coalesce(a.bucket, 'pendente') AS bucket,
       a.issued IS TRUE AS issued, a.paid IS TRUE AS paid, a.on_time IS TRUE AS on_time, a.late IS TRUE AS late,
       gmv_gerador_brl AS gross, h.amount AS charge_amount, billing_amount, paid_total, interest, fine, principal,
       @product(paid_share, gmv_gerador_brl) AS settled,
       if(a.on_time, settled, 0) AS settled_on_time, if(a.late, settled, 0) AS settled_late,
       creditos_faturados_k_wh AS credits, if(a.paid, credits, 0) AS credits_paid,
       if(a.on_time, credits, 0) AS credits_on_time,
       coalesce(i.slips, 0) AS slips, coalesce(i.pixs, 0) AS pixs, coalesce(i.paid_instruments, 0) AS paid_instruments,
       greatest(c._ingested_at, h._ingested_at, a._ingested_at, i.newest) AS ingested_at
FROM dated_customer_months c
LEFT JOIN dated_charges h
    ON h.as_of = c.as_of AND disco_consumer_unit_id = numero_instalacao AND reference_month = mes_referencia
LEFT JOIN (SELECT *, @ratio(principal, billing_amount) AS paid_share FROM dated_aging) a
    ON a.as_of = h.as_of AND a.billing_id = h.billing_id
LEFT JOIN (
    SELECT as_of, billing_id, @count(instrument_type = 'boleto') AS slips, @count(instrument_type = 'pix') AS pixs,
           @count(lower(status) = 'paid') AS paid_instruments, max(_ingested_at) AS newest
    FROM dated_instruments GROUP BY ALL
) i ON i.as_of = h.as_of AND i.billing_id = h.billing_id
QUALIFY row_number() OVER (PARTITION BY c.as_of, installation, accrual_month
    ORDER BY ingested_at DESC, charge_id DESC) = 1
