-- Every value of the eight raw tables as text, with its table and column.
SELECT 'energy_clients' AS table_name, @cells(energy_clients)
UNION ALL SELECT 'energy_farms', @cells(energy_farms)
UNION ALL SELECT 'energy_generator_take_rates', @cells(energy_generator_take_rates)
UNION ALL SELECT 'finance_billings', @cells(finance_billings)
UNION ALL SELECT 'finance_charges', @cells(finance_charges)
UNION ALL SELECT 'finance_boletos', @cells(finance_boletos)
UNION ALL SELECT 'finance_pixs', @cells(finance_pixs)
UNION ALL SELECT 'finance_relations', @cells(finance_relations)
