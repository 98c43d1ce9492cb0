-- Every raw row of the customer months, cleaned and typed.
SELECT @text(numero_instalacao) AS numero_instalacao, @date(mes_referencia) AS mes_referencia,
       @text(usina) AS usina, @text(gerador) AS gerador, upper(@text(disco)) AS disco,
       @number(COLUMNS('.*_(k_wh|brl|percentage)$')) AS "\0",
       @text(etapa) AS etapa, @text(status) AS status, nullif(@text(excecoes), '-') AS excecoes,
       @utc(_ingested_at) AS _ingested_at
FROM energy_clients
