SELECT generator, plant, accrual_month, count(*) AS events, max(legacy_rows) AS max_legacy_rows,
       sum(gross) AS gross_once, sum(gross * legacy_rows) AS gross_repeated,
       gross_repeated - gross_once AS overstatement
FROM cutoff_payment_events
JOIN (SELECT DISTINCT billing_node, legacy_rows FROM fanout_multiplicity) USING (billing_node)
WHERE issue_month IS NOT NULL
GROUP BY generator, plant, accrual_month HAVING overstatement <> 0
