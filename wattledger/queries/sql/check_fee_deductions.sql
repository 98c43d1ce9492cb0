SELECT gerador, usina, cod_distribuidora, dt_mes_referencia, vlr_tusd_descontada_gerador_brl AS stored_fee,
       coalesce(grid_fee, 0) AS expected_fee, stored_fee - expected_fee AS difference
FROM stored_closes
LEFT JOIN grid_fee_deductions
    ON generator = gerador AND plant = usina AND utility = cod_distribuidora AND fee_month = dt_mes_referencia
WHERE abs(difference) > 0.01
