SELECT id_gerador, gerador, id_usina, usina, dt_mes_referencia, dt_fechamento_competencia, status_fechamento,
       round(perc_desempenho_plataforma * 100, 4) AS perc_desempenho_plataforma,
       round(perc_take_rate_aplicado * 100, 2) AS perc_take_rate_aplicado,
       vlr_cobranca_gerador_brl, vlr_receita_bruta_gerador_brl, vlr_liquidado_gerador_apos_d60_brl,
       vlr_saldo_nao_liquidado_d60_brl, vlr_receita_multas_brl, dt_mes_desconto_tusd_gerador,
       vlr_tusd_descontada_gerador_brl,
       vlr_repasse_gerador_brl + vlr_repasse_multas_gerador_brl AS vlr_repasse_total_gerador_brl,
       vlr_repasse_plataforma_brl + vlr_repasse_multas_plataforma_brl AS vlr_repasse_total_plataforma_brl
FROM stored_closes
