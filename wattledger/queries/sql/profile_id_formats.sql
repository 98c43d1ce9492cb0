SELECT rule, count(*) AS row_count, @count(holds) AS matching, @count(NOT holds) AS differing,
       @count(holds IS NULL) AS undecided
FROM (
    SELECT 'billing_node' AS rule, source = 'billing#' || billing_id AS holds FROM finance_billings
    UNION ALL SELECT 'charge_node', source = 'charge#' || charge_id FROM finance_charges
    UNION ALL SELECT 'boleto_node', source = 'boleto#' || bank_slip_id FROM finance_boletos
    UNION ALL SELECT 'pix_node', source = 'pix#' || pix_id FROM finance_pixs
    UNION ALL SELECT 'billing_id', billing_id = billing_plan_id || '#' || reference_month FROM finance_charges
    UNION ALL SELECT 'tx_id', tx_id = pix_id FROM finance_pixs
)
GROUP BY ALL
