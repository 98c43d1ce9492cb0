SELECT dt_mes_referencia AS accrual_month, count(*) AS row_count,
       count(DISTINCT (gerador, usina, cod_distribuidora)) AS distinct_keys,
       count(dt_mes_desconto_tusd_gerador) AS with_fee_month, row_count - with_fee_month AS without_fee_month
FROM stored_closes GROUP BY 1
