SELECT gerador, usina, cod_distribuidora, dt_mes_referencia, perc_desempenho_plataforma, perc_take_rate_aplicado,
       vlr_receita_bruta_gerador_brl,
       if(vlr_receita_bruta_gerador_brl = 0, 'sem_receita_liquidada_d60',
          if(perc_take_rate_aplicado = 0, 'faixa_take_rate_zero', 'revisar_arredondamento_ou_regra')) AS reason
FROM stored_closes WHERE vlr_repasse_plataforma_brl = 0
