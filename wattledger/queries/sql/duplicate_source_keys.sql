SELECT *, count(*) AS row_count
FROM (
    SELECT 'energy_clients' AS table_name, numero_instalacao || '|' || mes_referencia AS key_value
    FROM cleaned_customer_months
    UNION ALL SELECT 'energy_farms', usina || '|' || mes_referencia FROM cleaned_plant_months
    UNION ALL SELECT 'energy_generator_take_rates', id_tr || '|' || desempenho_min FROM cleaned_rate_bands
    UNION ALL SELECT 'finance_billings', billing_id FROM cleaned_billings
    UNION ALL SELECT 'finance_charges', charge_id FROM cleaned_charges
    UNION ALL SELECT 'finance_boletos', CAST(bank_slip_id AS VARCHAR) FROM cleaned_bank_slips
    UNION ALL SELECT 'finance_pixs', pix_id FROM cleaned_instant_payments
    UNION ALL SELECT 'finance_relations', source || '|' || target FROM cleaned_edges
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
