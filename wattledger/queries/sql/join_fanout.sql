WITH lefts AS (
    SELECT 'customer_charge' AS join_name, numero_instalacao AS key, mes_referencia AS month FROM energy_clients
    UNION ALL SELECT 'charge_billing', billing_id, '' FROM finance_charges
    UNION ALL SELECT 'billing_edge', source, '' FROM finance_billings
    UNION ALL SELECT 'slip_pix', place_id, '' FROM finance_boletos
    UNION ALL SELECT 'slip_edge_pix_edge', source, '' FROM finance_relations WHERE starts_with(target, 'boleto#')
), rights(join_name, key, month) AS (
    SELECT 'customer_charge', disco_consumer_unit_id, reference_month FROM finance_charges
    UNION ALL SELECT 'charge_billing', billing_id, '' FROM finance_billings
    UNION ALL SELECT 'billing_edge', source, '' FROM finance_relations
    UNION ALL SELECT 'slip_pix', place_id, '' FROM finance_pixs
    UNION ALL SELECT 'slip_edge_pix_edge', source, '' FROM finance_relations WHERE starts_with(target, 'pix#')
)
SELECT join_name, CAST(sum(l) AS BIGINT) AS left_rows, coalesce(any_value(right_rows), 0) AS right_rows,
       CAST(sum(l * coalesce(r, 0)) AS BIGINT) AS inner_rows, CAST(sum(l * coalesce(r, 1)) AS BIGINT) AS left_join_rows,
       left_join_rows - left_rows AS added_rows, max(l * coalesce(r, 0)) AS largest_key_rows
FROM (SELECT *, count(*) AS l FROM lefts GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS r FROM rights GROUP BY ALL) USING (join_name, key, month)
LEFT JOIN (SELECT join_name, count(*) AS right_rows FROM rights GROUP BY ALL) USING (join_name)
GROUP BY join_name
