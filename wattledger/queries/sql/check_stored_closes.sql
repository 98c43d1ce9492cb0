WITH verdicts AS (
    SELECT gerador, usina, cod_distribuidora, dt_mes_referencia,
           count(*) OVER (PARTITION BY gerador, usina, cod_distribuidora, dt_mes_referencia) > 1 AS repeated_key,
           status_fechamento <> 'fechado' AS status, dias_maturacao <> 60 AS grace_days,
           dt_fechamento_competencia > DATE '2025-09-01' AS future_close,
           abs(before_fee - @product(revenue, 1 - rate)) > 0.01 AS payout_before_fee,
           abs(vlr_repasse_gerador_brl - before_fee + vlr_tusd_descontada_gerador_brl) > 0.01 AS generator_payout,
           abs(vlr_repasse_plataforma_brl - @product(revenue, rate)) > 0.01 AS platform_share
    FROM (
        SELECT *, vlr_receita_bruta_gerador_brl AS revenue, perc_take_rate_aplicado AS rate,
               vlr_repasse_pre_tusd_gerador_brl AS before_fee
        FROM stored_closes
    )
)
SELECT * EXCLUDE (broken), count(*) AS offending_rows
FROM (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (gerador, usina, cod_distribuidora, dt_mes_referencia))
    INTO NAME rule VALUE broken
)
WHERE broken GROUP BY ALL
