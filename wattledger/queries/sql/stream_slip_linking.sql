SELECT bank_slip_id, max(source_id) AS billing_id, count(DISTINCT source_id) AS parents, status, due_date, amount
FROM load_bank_slips s
LEFT JOIN load_edges ON target = s.source AND source_type = 'billing' AND target_type = 'boleto'
GROUP BY ALL
