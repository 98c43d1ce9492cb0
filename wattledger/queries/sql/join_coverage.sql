WITH c AS (SELECT gerador, usina, disco, mes_referencia, numero_instalacao FROM load_customer_months),
     p AS (SELECT gerador, usina, disco, mes_referencia, true AS found FROM load_plant_months),
     h AS (SELECT charge_id, billing_id, disco_consumer_unit_id AS numero_instalacao, reference_month AS mes_referencia
           FROM load_charges),
     b AS (SELECT billing_id, true AS found FROM load_billings),
     x AS (SELECT billing_id, pix_id FROM load_instant_payments)
SELECT *, count(*) AS left_rows
FROM (
    SELECT 'customer_plant' AS join_name, count(found) AS matches
    FROM c NATURAL LEFT JOIN p GROUP BY numero_instalacao, mes_referencia
    UNION ALL SELECT 'plant_customer', count(numero_instalacao)
        FROM p NATURAL LEFT JOIN c GROUP BY usina, mes_referencia
    UNION ALL SELECT 'customer_charge', count(charge_id)
        FROM c NATURAL LEFT JOIN h GROUP BY numero_instalacao, mes_referencia
    UNION ALL SELECT 'charge_customer', count(c.numero_instalacao) FROM h NATURAL LEFT JOIN c GROUP BY charge_id
    UNION ALL SELECT 'charge_billing', count(found) FROM h NATURAL LEFT JOIN b GROUP BY charge_id
    UNION ALL SELECT 'billing_pix', count(pix_id) FROM b NATURAL LEFT JOIN x GROUP BY billing_id
)
GROUP BY ALL
