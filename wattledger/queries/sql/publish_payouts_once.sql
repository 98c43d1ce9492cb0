SELECT gerador AS generator, usina AS plant, cod_distribuidora AS utility, dt_mes_referencia AS accrual_month,
       dt_fechamento_competencia AS close_date, status_fechamento AS close_status, perc_take_rate_aplicado AS rate,
       vlr_receita_bruta_gerador_brl AS revenue, vlr_tusd_descontada_gerador_brl AS grid_fee,
       vlr_repasse_gerador_brl AS generator_payout, vlr_repasse_plataforma_brl AS platform_share,
       @utc(processado_em) AS processed_at, 'stored' AS origin
FROM stored_closes WHERE status_fechamento IS NOT NULL
UNION ALL
SELECT generator, plant, utility, accrual_month, close_date, close_status, rate, revenue, grid_fee, generator_payout,
       platform_share, TIMESTAMP '2025-09-01 12:00:00', 'new'
FROM payout_report
ANTI JOIN stored_closes ON status_fechamento IS NOT NULL AND gerador = generator AND usina = plant
    AND cod_distribuidora = utility AND dt_mes_referencia = accrual_month
