WITH candidates(table_name, key_columns, parts) AS (
    SELECT 'energy_clients', unnest(['numero_instalacao', 'numero_instalacao+mes_referencia']),
           unnest([[numero_instalacao], [numero_instalacao, mes_referencia]]) FROM energy_clients
    UNION ALL SELECT 'energy_farms', unnest(['usina', 'usina+mes_referencia']),
           unnest([[usina], [usina, mes_referencia]]) FROM energy_farms
    UNION ALL SELECT 'energy_generator_take_rates', unnest(['id_tr', 'id_tr+desempenho_min']),
           unnest([[id_tr], [id_tr, CAST(if(desempenho_min = 0, 0, desempenho_min) AS VARCHAR)]])
    FROM energy_generator_take_rates
    UNION ALL SELECT 'finance_billings', unnest(['source', 'billing_id', 'place_id']),
           unnest([[source], [billing_id], [place_id]]) FROM finance_billings
    UNION ALL SELECT 'finance_charges', unnest(['charge_id', 'billing_id', 'disco_consumer_unit_id+reference_month']),
           unnest([[charge_id], [billing_id], [disco_consumer_unit_id, reference_month]]) FROM finance_charges
    UNION ALL SELECT 'finance_boletos', unnest(['bank_slip_id', 'our_number']),
           unnest(CAST([[bank_slip_id], [our_number]] AS VARCHAR[][])) FROM finance_boletos
    UNION ALL SELECT 'finance_pixs', unnest(['pix_id', 'tx_id', 'billing_id']),
           unnest([[pix_id], [tx_id], [billing_id]]) FROM finance_pixs
    UNION ALL SELECT 'finance_relations', unnest(['source', 'target', 'source+target']),
           unnest([[source], [target], [source, target]]) FROM finance_relations
)
SELECT table_name, key_columns, count(*) AS row_count, @count(NOT whole) AS null_rows,
       count(DISTINCT parts) FILTER (whole) AS distinct_keys,
       count(DISTINCT parts) FILTER (whole AND copies > 1) AS repeated_keys, max(if(whole, copies, 0)) AS max_rows
FROM (
    SELECT *, list_count(parts) = len(parts) AS whole,
           count(*) OVER (PARTITION BY table_name, key_columns, parts) AS copies
    FROM candidates
)
GROUP BY ALL
