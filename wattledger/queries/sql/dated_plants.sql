-- The plant records in business names, as of each run date.
SELECT as_of, gerador AS generator, usina AS plant, disco AS utility, mes_referencia AS accrual_month,
       creditos_injetados_k_wh AS injected, geracao_prevista_no_contrato_k_wh AS contracted,
       geracao_realizada_gerador_k_wh AS "generated",
       if(injected IS NULL OR contracted IS NULL, NULL, least(injected, contracted)) AS eligible,
       tusd_brl AS fee_incurred, mes_de_desconto_tusd_gerador AS fee_month, tusd_descontada_gerador AS grid_fee
FROM dated_plant_months
