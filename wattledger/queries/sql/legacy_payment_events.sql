SELECT charge_id, billing_id, branch, target AS instrument_node, accrual_month, generator, plant, utility, issue_month,
       cash_month, gross, credits, CAST(trunc(charge_amount) AS DECIMAL(38,9)) AS charge_amount,
       CAST(trunc(paid_total - paid_interest - paid_fine) AS DECIMAL(38,9)) AS net_paid,
       CAST(trunc(paid_interest + paid_fine) AS DECIMAL(38,9)) AS penalties, gross AS settled
FROM (SELECT *, unnest(['boleto', 'pix']) AS branch FROM cutoff_payment_events)
LEFT JOIN load_edges ON source = billing_node AND starts_with(target, branch || '#')
LEFT JOIN instrument_nodes i ON i.instrument_node = target AND kind = branch
