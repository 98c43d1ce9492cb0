SELECT table_name, column_name, @count(missing) AS missing_rows, @count(missing AND wins) AS rejected_keys
FROM (
    SELECT 'energy_clients' AS table_name, * FROM (
        SELECT numero_instalacao IS NOT NULL AND mes_referencia IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY numero_instalacao, mes_referencia) AS wins,
               COLUMNS('^(numero_instalacao|mes_referencia)$') IS NULL AS "\0"
        FROM ranked_customer_months
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'energy_farms' AS table_name, * FROM (
        SELECT usina IS NOT NULL AND mes_referencia IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY usina, mes_referencia) AS wins,
               COLUMNS('^(usina|mes_referencia|gerador|disco)$') IS NULL AS "\0"
        FROM ranked_plant_months
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'energy_generator_take_rates' AS table_name, * FROM (
        SELECT id_tr IS NOT NULL AND desempenho_min IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY id_tr, desempenho_min) AS wins,
               COLUMNS('^(id_tr|desempenho_min|desempenho_max|tr_percentual|gerador|disco|data_inicio|data_final)$')
                   IS NULL AS "\0"
        FROM ranked_rate_bands
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'finance_billings' AS table_name, * FROM (
        SELECT billing_id IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY billing_id) AS wins,
               COLUMNS('^(billing_id|source|place_id)$') IS NULL AS "\0"
        FROM ranked_billings
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'finance_charges' AS table_name, * FROM (
        SELECT charge_id IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY charge_id) AS wins,
               COLUMNS('^(charge_id|source|billing_id|place_id|disco_consumer_unit_id|reference_month)$')
                   IS NULL AS "\0"
        FROM ranked_charges
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'finance_boletos' AS table_name, * FROM (
        SELECT bank_slip_id IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY bank_slip_id) AS wins,
               COLUMNS('^(bank_slip_id|source|place_id)$') IS NULL AS "\0"
        FROM ranked_bank_slips
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'finance_pixs' AS table_name, * FROM (
        SELECT pix_id IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY pix_id) AS wins,
               COLUMNS('^(pix_id|source|billing_id|place_id)$') IS NULL AS "\0"
        FROM ranked_instant_payments
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
    UNION ALL SELECT 'finance_relations' AS table_name, * FROM (
        SELECT source IS NOT NULL AND target IS NOT NULL
                   AND standing = min(standing) OVER (PARTITION BY source, target) AS wins,
               COLUMNS('^(source|target)$') IS NULL AS "\0"
        FROM ranked_edges
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (wins))))
)
GROUP BY ALL
